"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from medsift.operators.skew import lookup_join, materialize_with_size
from medsift.workspace import materialize, materialize_with_metrics, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its component's smallest node and size.

    Uses randomised contraction (Bögeholz et al., 2020): each node merges into the minimum of itself
    and its neighbours under a hash ordering that changes every step. The graph shrinks by a
    constant fraction per step regardless of topology, so a long chain takes O(log n) steps. Using
    only min aggregates and :func:`lookup_join` keeps high-degree nodes from causing task skew.
    """
    edges = materialize(edge_list.toDF("node", "other").filter("node != other"))
    mappings = []
    for step in count():
        mappings.append(materialize_with_size(_find_min_neighbours(edges, step)))
        previous_df = edges
        edges, metrics = materialize_with_metrics(
            _contract_edges(edges, *mappings[-1]), edges=F.count("*")
        )
        release(previous_df)
        if not metrics["edges"]:
            break
    release(edges)

    roots, size_bytes = mappings.pop()
    for mapping, _ in reversed(mappings):
        previous_df = roots
        joined_df = lookup_join(
            mapping, roots.toDF("into", "root"), ["into"], "node", size_bytes
        )
        roots, size_bytes = materialize_with_size(
            joined_df.selectExpr("node", "ifnull(root, into) AS into")
        )
        release(previous_df, mapping)
    components = roots.groupBy("into").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    # Every component has at least two nodes, so ``components`` is no larger than ``roots``.
    return lookup_join(roots, components, ["into"], "node", size_bytes).drop("into")


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # The first step orders by node id, which collapses any star centred on its smallest node.
    ranks = {
        endpoint: f"xxhash64({endpoint}, {step})" if step else "0"
        for endpoint in edges.columns
    }
    sort_keys = [
        f"struct({rank} AS place, {endpoint} AS name)"
        for endpoint, rank in ranks.items()
    ]
    return symmetric_edges.groupBy("node").agg(
        expr(f"min(least({', '.join(sort_keys)})).name AS into")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame, size_bytes: int) -> DataFrame:
    source_mapped = lookup_join(
        edges, mapping.toDF("node", "one"), ["node"], "other", size_bytes
    )
    return (
        lookup_join(
            source_mapped, mapping.toDF("other", "two"), ["other"], "node", size_bytes
        )
        .filter("one != two")
        .selectExpr("least(one, two) AS node", "greatest(one, two) AS other")
        .distinct()
    )

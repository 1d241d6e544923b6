"""Exact Jaccard self-join on word shingles, using rare-first prefix filtering (Xiao et al., 2008).

1. Count shingles across the corpus and sort each document's set by ascending frequency. Two sets
   can only reach the threshold if their short prefixes overlap.
2. A shingle that occurs once only affects the size of its set. Documents with the same set size and
   shared shingles therefore form an equivalence class (``kind``), such as exact duplicates or
   copies of a template with unique dates. Each class is compared once, regardless of its size.
3. Block the classes on a common prefix shingle (``family``), pack them into *tiles* of bounded
   size, and join the tiles on their prefix shingles. Two classes are compared in exactly one tile
   pair, which applies the length, positional and suffix filters and verifies the candidates left.
4. Each tile pair emits per-class link counts and a spanning forest instead of the matching pairs.
5. If only the groups are needed, first compare the tiles of each oversized family along a tree.
   Each large connected component becomes a *cluster*, whose tiles need no pairwise comparison.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, lit, struct, xxhash64

from medsift.llm.arrays import (
    run_start_mask,
    flatten_binary,
    flatten_list,
    to_list_array,
    lengths_to_offsets,
    sum_by_row,
)
from medsift.llm.hashing import find_words, ngram_hashes, non_whitespace_mask
from medsift.llm.set_filters import OrderedSets, prefix_length
from medsift.llm.shards import Answers, store_blocks, with_repeat_counts
from medsift.llm.tasks import map_slices, staged, text_hash, select_texts
from medsift.operators.components import connected_components
from medsift.operators.skew import (
    lookup_join,
    materialize_with_size,
    salted_lookup_join,
)
from medsift.session import task_slots
from medsift.workspace import release

TILE_KINDS = 256
SHINGLES_PER_TILE = 250_000

# A shingle's sort key is one integer: floor(log2(count)) followed by this many hash bits.
_HASH_BITS = 57
_BYTES_PER_WORD = 6
_NODE_TYPE = "struct<without_id: boolean, doc_id: long, kind: binary>"


def find_jaccard_groups(
    docs: DataFrame, shingle_size: int = 5, percent: int = 80, count_links: bool = True
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    shingles of ``shingle_size`` words, or its whole word sequence if that is shorter.

    Returns, for each row, ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its
    connected component), ``n_links`` (the number of other rows it matches), ``group_key``
    (identifies the component even with null or duplicate IDs; null without links) and
    ``text_hash``. Disabling ``count_links`` yields the same groups but omits ``n_links``, which
    avoids all-pairs comparison within large groups of near-duplicates.

    Null, empty or blank text has no shingles and no links. Duplicate rows are treated like any
    other copies. Rows with a null ID are linked as usual but never supply the component ID. Empty
    input produces an empty result.
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100.")
    shingle_sets = _build_ordered_sets(
        select_texts(docs, text_hash()), shingle_size, percent
    )
    set_classes = staged(
        shingle_sets.filter("kind IS NOT NULL")
        .groupBy("kind", "n_shingles", "family")
        .agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("id"),
            expr("first(shared) shared"),
        )
        .selectExpr("struct(id IS NULL AS without_id, id AS doc_id, kind) AS node", "*")
        .withColumn("n_shared", F.size("shared").cast("long"))
    )
    forests = _link_similar_sets(set_classes, percent, count_links)
    forest = reduce(DataFrame.union, forests)

    matches_within_class = f"100 * n_shared >= {percent} * (2 * n_shingles - n_shared)"
    class_components = staged(
        set_classes.join(
            forest.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(forest.select("node", "root")), "node", "left")
        .selectExpr(
            "kind",
            "ifnull(smallest, node).doc_id AS component_id",
            "ifnull(smallest, node).kind AS group_key",
            f"ifnull(links, 0) + if({matches_within_class}, copies - 1, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    release(set_classes, *forests)
    candidate_docs = salted_lookup_join(
        shingle_sets.filter("kind IS NOT NULL"), class_components, ["kind"], "doc_id"
    )
    return candidate_docs.unionByName(
        shingle_sets.filter("kind IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "ifnull(component_id, doc_id) AS component_id",
        *(["ifnull(n_links, 0) AS n_links"] if count_links else []),
        "group_key",
        "text_hash",
    )


def _shingle_sets(
    batch: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(pc.ascii_lower(batch["text"]))
    words = find_words(data, offsets, non_whitespace_mask(data))
    hashes, is_shingle = ngram_hashes(words, shingle_size)
    is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    shingles = (hashes[is_shingle] >> 64 - _HASH_BITS).view(np.int64)
    bounds = lengths_to_offsets(is_shingle)[words.offsets]
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles)
    is_first[bounds[bounds < len(shingles)]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[bounds]


def _build_ordered_sets(rows: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """Return each document's set size, plus its sorted shared shingles if its prefix has any."""
    blocks = store_blocks(rows)
    estimated_shingles = blocks.text_bytes // _BYTES_PER_WORD
    # Counts only determine the sort order, so rare collisions from a truncated hash are harmless.
    hash_shift = max(_HASH_BITS - estimated_shingles.bit_length() - 16, 0)

    def order_sets(batch: pa.RecordBatch, lookup: Answers) -> list:
        shingles, offsets = _shingle_sets(batch, shingle_size)
        (counts,) = lookup.values(shingles >> hash_shift, "count")
        sizes = np.diff(offsets)
        n_shared = sum_by_row(counts > 0, offsets)
        prefix_lengths = prefix_length(sizes, n_shared, percent)
        is_candidate = (prefix_lengths > 0) & (sizes > 0)
        shared_mask = (counts > 0) & np.repeat(is_candidate, sizes)
        shared = (
            np.log2(counts[shared_mask]).astype(np.int64) << _HASH_BITS
            | shingles[shared_mask]
        )
        bounds = lengths_to_offsets(n_shared * is_candidate)
        class_keys = [None] * len(sizes)
        blocking_keys = np.zeros(len(sizes), np.int64)
        for row in np.flatnonzero(is_candidate):
            row_shingles = shared[bounds[row] : bounds[row + 1]]
            row_shingles.sort()
            class_keys[row] = xxhash.xxh3_128_digest(
                row_shingles.tobytes(), seed=int(sizes[row])
            )
            # Near-duplicates usually share the first shingle in the prefix's top frequency bucket.
            top_bucket_start = (
                row_shingles[prefix_lengths[row] - 1] >> _HASH_BITS << _HASH_BITS
            )
            blocking_keys[row] = row_shingles[
                np.searchsorted(row_shingles, top_bucket_start)
            ]
        columns = [sizes, class_keys, blocking_keys, to_list_array(shared, bounds)]
        return [batch["doc_id"], batch["text_hash"], *columns]

    def get_truncated_hashes(batch: pa.RecordBatch) -> np.ndarray:
        return _shingle_sets(batch, shingle_size)[0] >> hash_shift

    schema = "doc_id long, text_hash long, n_shingles long, kind binary, family long, shared array<long>"
    shingle_sets = with_repeat_counts(
        blocks, estimated_shingles, get_truncated_hashes, order_sets, schema
    )
    release(blocks.table)
    return shingle_sets


def _link_similar_sets(
    set_classes: DataFrame, percent: int, count_links: bool
) -> list[DataFrame]:
    """Return spanning forests with ``node``, a connected ``root`` and a partial ``links`` count."""
    tiled, has_oversized_family = _assign_tiles(
        set_classes.withColumn("cluster", lit(None).cast("binary"))
    )
    if count_links or not has_oversized_family:
        return [_compared(tiled, _find_candidate_tile_pairs(tiled, percent), percent)]
    oversized = tiled.filter("tiles IS NOT NULL")
    initial_forest = _compared(
        oversized, _build_tile_trees(oversized, percent), percent
    )
    clusters, size = materialize_with_size(
        connected_components(initial_forest.select("node", "root"))
        .filter(col("size") > TILE_KINDS)
        .selectExpr("node.kind", "smallest.kind AS cluster")
    )
    blocking_key = expr("if(cluster IS NULL, family, xxhash64(cluster))")
    tiled, _ = _assign_tiles(
        lookup_join(set_classes, clusters, ["kind"], "id", size).withColumn(
            "family", blocking_key
        )
    )
    remaining_forest = _compared(
        tiled, _find_candidate_tile_pairs(tiled, percent), percent
    )
    release(clusters)
    return [initial_forest, remaining_forest]


def _assign_tiles(set_classes: DataFrame) -> tuple[DataFrame, bool]:
    """Assign a ``tile`` to each class and report whether any family needs multiple tiles.

    Classes in an oversized family also get its tile count (``tiles``) and a tile index (``place``).
    """
    tile_count_expr = f"ceil(greatest(count(*) / {TILE_KINDS}, sum(n_shared) / {SHINGLES_PER_TILE})) AS tiles"
    oversized, size = materialize_with_size(
        set_classes.groupBy("family").agg(expr(tile_count_expr)).filter("tiles > 1")
    )
    tiled = (
        lookup_join(set_classes, oversized, ["family"], "kind", size)
        .withColumn("place", expr("pmod(xxhash64(kind), ifnull(tiles, 1))"))
        .withColumn("tile", xxhash64("family", "place"))
    )
    return tiled, size > 0


def _build_tile_trees(crowded: DataFrame, percent: int) -> DataFrame:
    """Return tile pairs that form a binary tree per family, plus candidate pairs of root tiles."""
    parent_edge_exprs = ("tile AS one", "xxhash64(family, (place - 1) DIV 2) AS two")
    tree_edges = crowded.filter("place > 0").selectExpr(*parent_edge_exprs).distinct()
    return tree_edges.union(
        _find_candidate_tile_pairs(crowded.filter("place = 0"), percent)
    )


def _find_candidate_tile_pairs(tiled: DataFrame, percent: int) -> DataFrame:
    """Find pairs of distinct tiles that share a prefix shingle in sets of compatible sizes.

    Pairs within the same cluster are excluded and never generated by the joins.
    """
    prefix_expr = (
        f"slice(shared, 1, int(n_shared - (n_shingles * {percent} + 99) DIV 100 + 1))"
    )
    postings = (
        tiled.selectExpr(
            "tile", "cluster", "n_shingles", f"explode({prefix_expr}) AS shingle"
        )
        .groupBy("shingle", "tile", "cluster")
        .agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    )

    def join_postings(
        probing: DataFrame, indexed: DataFrame, *join_keys: str
    ) -> DataFrame:
        return (
            probing.alias("a")
            .join(indexed.alias("b"), list(join_keys))
            .filter(
                f"100 * a.most >= {percent} * b.least AND 100 * b.most >= {percent} * a.least"
            )
        )

    clustered = postings.filter("cluster IS NOT NULL")
    cross_cluster_probes = (
        clustered.withColumnRenamed("cluster", "own")
        .join(clustered.select("shingle", "cluster").distinct(), "shingle")
        .filter("own < cluster")
    )
    pair_exprs = ("a.tile AS one", "b.tile AS two")
    return (
        join_postings(postings.filter("cluster IS NULL"), postings, "shingle")
        .filter("a.tile < b.tile OR b.cluster IS NOT NULL")
        .selectExpr(*pair_exprs)
        .union(
            join_postings(
                cross_cluster_probes, clustered, "shingle", "cluster"
            ).selectExpr(*pair_exprs)
        )
        .distinct()
    )


def _compared(tiled: DataFrame, tile_pairs: DataFrame, percent: int) -> DataFrame:
    """Compute and materialize the links across ``tile_pairs`` and within each unclustered tile."""
    member = struct("node", "copies", "n_shingles", "shared")
    tiles = staged(
        tiled.groupBy("tile", "cluster").agg(collect_list(member).alias("members"))
    )
    cross_tile = (
        tile_pairs.join(
            tiles.selectExpr("tile AS one", "members AS probing").hint("merge"), "one"
        )
        .join(
            tiles.selectExpr("tile AS two", "members AS indexed").hint("merge"), "two"
        )
        .repartition(task_slots(tiled.sparkSession), "one", "two")
        .selectExpr(
            "concat(probing, indexed) AS members", "size(probing) AS first_indexed"
        )
    )
    within_tile = tiles.filter("size(members) > 1 AND cluster IS NULL").selectExpr(
        "members", "0"
    )
    schema = f"node {_NODE_TYPE}, root {_NODE_TYPE}, links long"
    compare = partial(_compare_tiles, percent=percent)
    forest = staged(
        map_slices(
            cross_tile.union(within_tile), compare, schema, "members", 8 * TILE_KINDS
        )
    )
    release(tiles)
    return forest


def _compare_tiles(batch: pa.RecordBatch, percent: int) -> list:
    members = batch["members"].flatten()
    copies = members.field("copies").to_numpy()
    link_counts = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for tile, probe, matches in _tile_links(batch, percent):
        link_counts[tile][probe] += copies[tile][matches].sum()
        link_counts[tile][matches] += copies[tile][probe]
        roots_to_merge = np.append(roots[tile][matches], roots[tile][probe])
        roots[tile][np.isin(roots[tile], roots_to_merge)] = roots_to_merge.min()
    linked_indices = np.flatnonzero(link_counts)
    nodes = members.field("node")
    return [
        nodes.take(linked_indices),
        nodes.take(roots[linked_indices]),
        link_counts[linked_indices],
    ]


def _tile_links(
    batch: pa.RecordBatch, percent: int
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield each row's slice of the flattened members, with each probe index and its matches."""
    members = batch["members"].flatten()
    sizes = members.field("n_shingles").to_numpy()
    shared, offsets = flatten_list(members.field("shared"))
    bounds = lengths_to_offsets(batch["members"].value_lengths()).tolist()
    for start, end, first_indexed in zip(
        bounds, bounds[1:], batch["first_indexed"].to_pylist()
    ):
        set_offsets = offsets[start : end + 1]
        shingle_sets = OrderedSets(
            shared[set_offsets[0] : set_offsets[-1]],
            set_offsets - set_offsets[0],
            sizes[start:end],
            percent,
        )
        for probe, matches in shingle_sets.links(first_indexed):
            yield slice(start, end), probe, matches

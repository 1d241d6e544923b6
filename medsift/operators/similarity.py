"""Exact nearest-neighbour search over the adverse event profiles of drugs.

Event vectors are hash-partitioned into tiles, and each pair of tiles is processed as one group.
Within a group, an inverted index finds the drugs that share an event, and only each drug's top
candidates are emitted. This shuffles the vectors but never the full set of drug pairs.
"""

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, row_number, xxhash64

from medsift.functions.statistics import round_for_ranking
from medsift.operators.skew import lookup_join, index_distinct_values
from medsift.operators.tallies import MIN_REPORTS
from medsift.session import task_slots
from medsift.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    distribute_package,
)

DRUGS_PER_TILE = 4096

# Similarities that are further apart than this cannot tie after rounding.
_SIMILARITY_TOLERANCE = 2e-8
_SIMILARITY_SCHEMA = (
    "drug_name string, similar_drug string, similarity double, shared_events long"
)


def find_nearest_drugs(
    counts: DataFrame, neighbours: int = 5, drugs_per_tile: int = DRUGS_PER_TILE
) -> DataFrame:
    """Find each drug's exact nearest neighbours by cosine similarity of event counts.

    Only drugs with more than ``MIN_REPORTS`` reports are included.
    """
    rank_window = Window.partitionBy("drug_name").orderBy(
        round_for_ranking("similarity").desc(), "similar_drug"
    )
    return (
        score_candidate_neighbours(counts, neighbours, drugs_per_tile)
        .withColumn("similarity_rank", row_number().over(rank_window))
        .filter(col("similarity_rank") <= neighbours)
        .select(
            "drug_name",
            "similarity_rank",
            "similar_drug",
            "similarity",
            "shared_events",
        )
    )


def score_candidate_neighbours(
    counts: DataFrame, neighbours: int, drugs_per_tile: int = DRUGS_PER_TILE
) -> DataFrame:
    """Return scored candidate pairs, a superset of every drug's nearest ``neighbours``."""

    def score_tile_pair(group: pa.Table) -> pa.Table:
        is_query = group["asks"].to_numpy()
        queries = group.filter(is_query)
        candidates = group.filter(~is_query).sort_by("drug_name")
        results = [
            (np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64))
        ]
        for query_idx, (match_idx, similarity, num_shared) in enumerate(
            _compute_cosine_similarities(queries, candidates)
        ):
            top_k = _best(similarity, neighbours)
            results.append(
                (
                    np.full(len(top_k), query_idx),
                    match_idx[top_k],
                    similarity[top_k],
                    num_shared[top_k],
                )
            )
        query_idx, match_idx, *scores = map(np.concatenate, zip(*results))
        return pa.table(
            [
                queries["drug_name"].take(query_idx),
                candidates["drug_name"].take(match_idx),
                *scores,
            ],
            ["drug_name", "similar_drug", "similarity", "shared_events"],
        )

    distribute_package(counts.sparkSession)
    vectors, num_drugs = _build_event_vectors(counts)
    num_slots = task_slots(counts.sparkSession)
    num_tiles = max(ceil(num_drugs / drugs_per_tile), ceil(sqrt(num_slots)))
    return (
        vectors.withColumn("tile", pmod(xxhash64("drug_name"), lit(num_tiles)))
        .withColumn("other", expr(f"explode(sequence(0L, {num_tiles - 1}))"))
        .withColumn("asks", expr("explode(array(true, false))"))
        .withColumn(
            "group",
            expr(f"if(asks, tile * {num_tiles} + other, other * {num_tiles} + tile)"),
        )
        .drop("tile", "other")
        .repartition(max(num_slots, num_tiles * num_tiles), "group")
        .groupBy("group")
        .applyInArrow(score_tile_pair, _SIMILARITY_SCHEMA)
    )


def _build_event_vectors(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return a sparse event vector for each drug above ``MIN_REPORTS``, and the vector count."""
    counts = materialize(counts)
    event_index, index_size = index_distinct_values(counts, "adverse_event", "event")
    vectors, metrics = materialize_with_metrics(
        lookup_join(counts, event_index, ["adverse_event"], "drug_name", index_size)
        .groupBy("drug_name")
        .agg(
            expr(
                "collect_list(struct(event, a)) FILTER (WHERE event IS NOT NULL) AS entries"
            ),
            F.sqrt(F.sum(F.pow("a", 2))).alias("norm"),
            F.sum("a").alias("total"),
        )
        .filter(f"drug_name IS NOT NULL AND total > {MIN_REPORTS}")
        .drop("total"),
        drugs=count("*"),
    )
    release(counts, event_index)
    return vectors, metrics["drugs"]


def _compute_cosine_similarities(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate indices, cosine similarities and shared event counts for each query drug.

    Excludes the query drug itself and candidates that share no event with it.
    """
    events, counts, offsets = _entries(candidates)
    event_order = np.argsort(events, kind="stable")
    postings = np.repeat(np.arange(len(candidates)), np.diff(offsets))[event_order]
    events, counts, norms = (
        events[event_order],
        counts[event_order],
        candidates["norm"].to_numpy(),
    )

    query_events, query_counts, offsets = _entries(queries)
    starts, ends = (
        np.searchsorted(events, query_events, side) for side in ("left", "right")
    )
    self_indices = (
        pc.index_in(queries["drug_name"], candidates["drug_name"])
        .fill_null(-1)
        .to_numpy()
    )
    for span, norm, self_idx in zip(
        map(slice, offsets, offsets[1:]), queries["norm"].to_numpy(), self_indices
    ):
        sizes = ends[span] - starts[span]
        posting_idx = np.repeat(ends[span] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        candidate_idx = postings[posting_idx]
        num_shared = np.bincount(candidate_idx)
        dot_products = np.bincount(
            candidate_idx, counts[posting_idx] * np.repeat(query_counts[span], sizes)
        )
        match_idx = np.flatnonzero(num_shared)
        match_idx = match_idx[match_idx != self_idx]
        yield match_idx, np.minimum(
            dot_products[match_idx] / (norm * norms[match_idx]), 1
        ), num_shared[match_idx]


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the vectors into CSR-style arrays of event indices, counts and row offsets."""
    entries = vectors["entries"].combine_chunks()
    events, counts = (column.to_numpy() for column in entries.flatten().flatten())
    return (
        events,
        counts.astype(float),
        np.append(0, np.cumsum(entries.value_lengths().to_numpy())),
    )


def _best(similarity: np.ndarray, k: int) -> np.ndarray:
    """Return the indices that may rank in the top ``k`` after rounding. Lower indices win ties."""
    if len(similarity) <= k:
        return np.arange(len(similarity))
    indices = np.flatnonzero(
        similarity >= np.partition(similarity, -k)[-k] - _SIMILARITY_TOLERANCE
    )
    indices = indices[np.argsort(similarity[indices], kind="stable")]
    values = similarity[indices]
    return indices[np.arange(len(indices)) - np.searchsorted(values, values) < k]

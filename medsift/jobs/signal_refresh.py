"""Incrementally update stored drug-event scores without rereading historical reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from medsift.operators.frame import to_frame
from medsift.operators.tallies import (
    PAIR,
    SCORE_TALLIES,
    tally_aggregates,
    measure_columns,
    merge_aggregates,
)
from medsift.sources.store import FolderStore

log = logging.getLogger(__name__)

PAIR_SCORES = "pair_scores"


def initialize_scores(history: DataFrame, store: FolderStore) -> None:
    """Save historical scores to ``PAIR_SCORES``, with the aggregates that later loads update."""
    counts_df = _aggregate_pair_counts(history).withColumn(
        "added_reports", lit(0).cast("bigint")
    )
    store.save(PAIR_SCORES, _with_scores(counts_df), {"loads": []})


def merge_load(reports: DataFrame, store: FolderStore, load_id: str) -> bool:
    """Merge a load into the scores. Return True if merged, False if it was already applied.

    The applied load ids are committed atomically with the scores, so a crash cannot leave a load
    counted but unrecorded.
    """
    existing_df = store.load(PAIR_SCORES)
    applied_load_ids = store.note(PAIR_SCORES)["loads"]
    if load_id in applied_load_ids:
        log.info("load %s was already applied", load_id)
        return False
    incoming_df = _aggregate_pair_counts(reports).withColumn(
        "added_reports", col("num_reports")
    )
    combined_df = incoming_df.union(existing_df.select(*incoming_df.columns))
    merged_df = combined_df.groupBy(*PAIR).agg(
        *merge_aggregates(*SCORE_TALLIES, "added_reports")
    )
    store.save(
        PAIR_SCORES, _with_scores(merged_df), {"loads": [*applied_load_ids, load_id]}
    )
    return True


def _aggregate_pair_counts(reports: DataFrame) -> DataFrame:
    return to_frame(reports).groupBy(*PAIR).agg(*tally_aggregates(*SCORE_TALLIES))


def _with_scores(counts_df: DataFrame) -> DataFrame:
    return counts_df.select("*", *measure_columns("mean_severity", "signal_score"))

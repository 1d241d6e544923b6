"""Append-only archives of all incoming reports and published metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lead, row_number, sequence
from pyspark.sql.streaming import StreamingQuery

from medsift.operators.frame import to_frame
from medsift.operators.tallies import SCORE_TALLIES, tally_aggregates, measure_columns
from medsift.sources.store import FolderStore
from medsift.streaming.runner import (
    LIVE,
    StreamSettings,
    append_once,
    is_batch_applied,
    start,
    start_appending,
)
from medsift.workspace import cached

REPORT_ARCHIVE = "report_archive"
AGE_GROUP_HISTORY = "age_group_history"


def start_report_archive(
    arrivals: DataFrame, store: FolderStore, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Append each incoming report to ``REPORT_ARCHIVE`` as a report frame row, exactly once.

    The archive is partitioned by arrival date.
    """
    reports_df = to_frame(
        arrivals, "arrival_id", col("arrived_at").cast("date").alias("arrival_date")
    )
    return start_appending(reports_df, store, REPORT_ARCHIVE, settings, "arrival_date")


def start_age_group_history(
    arrivals: DataFrame, store: FolderStore, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Append a snapshot of each age group's totals to ``AGE_GROUP_HISTORY`` after every chunk.

    A micro-batch may contain any number of chunks, but they must arrive complete and in
    ``chunk_id`` order. Otherwise the stream fails, since existing snapshots would be incorrect.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(store, AGE_GROUP_HISTORY, batch_id):
            return
        last_saved_chunk = store.note(AGE_GROUP_HISTORY).get("chunk_id")
        with cached(
            batch_df.groupBy("chunk_id", "age_group").agg(
                *tally_aggregates(*SCORE_TALLIES)
            )
        ) as deltas_df:
            min_chunk, max_chunk = deltas_df.agg(
                F.min("chunk_id"), F.max("chunk_id")
            ).first()
            if last_saved_chunk is None:
                snapshots_df = build_age_group_snapshots(deltas_df)
            elif min_chunk is None:
                return
            elif min_chunk > last_saved_chunk:
                latest_df = store.load(AGE_GROUP_HISTORY, last_parts=1)
                baseline_df = latest_df.filter(
                    col("chunk_id") == last_saved_chunk
                ).select(*deltas_df.columns)
                snapshots_df = build_age_group_snapshots(deltas_df.union(baseline_df))
                snapshots_df = snapshots_df.filter(col("chunk_id") > last_saved_chunk)
            else:
                raise ValueError(
                    f"Chunk {min_chunk} arrived after chunk {last_saved_chunk}."
                )
            append_once(
                store, AGE_GROUP_HISTORY, snapshots_df, batch_id, chunk_id=max_chunk
            )

    reports_df = to_frame(arrivals, "chunk_id")
    reports_df = reports_df.select(
        "chunk_id", "age_group", "report_id", "seriousness_score"
    )
    return start(
        reports_df.writeStream.foreachBatch(process_batch),
        store,
        AGE_GROUP_HISTORY,
        settings,
    )


def age_group_history(store: FolderStore) -> DataFrame:
    """Read the snapshots written so far by :func:`start_age_group_history`."""
    return store.load(AGE_GROUP_HISTORY).drop("num_rows", "score_sum")


def build_age_group_snapshots(deltas_df: DataFrame) -> DataFrame:
    """Compute running totals from per-chunk tallies, forward-filling groups missing from a chunk.

    The windows process one aggregated row per chunk of a single micro-batch, not the raw reports.
    """
    reverse_rank = row_number().over(Window.orderBy(desc("chunk_id")))
    chunks_df = (
        deltas_df.select("chunk_id").distinct().withColumn("from_end", reverse_rank)
    )
    group_window = Window.partitionBy("age_group").orderBy("chunk_id")
    fill_range = sequence(lead("from_end", 1, 0).over(group_window) + 1, "from_end")
    running_totals = (
        F.sum(name).over(group_window).alias(name) for name in SCORE_TALLIES
    )
    return (
        deltas_df.join(chunks_df, "chunk_id")
        .select("age_group", *running_totals, fill_range.alias("holds_for"))
        .withColumn("from_end", explode("holds_for"))
        .join(chunks_df, "from_end")
        .select(
            "chunk_id", "age_group", *SCORE_TALLIES, *measure_columns("mean_severity")
        )
    )

"""Replay a recorded feed through a streaming job, to backfill its output or test a change."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from medsift.sources.store import FolderStore, temporary_store
from medsift.streaming.runner import CATCH_UP, StreamSettings, await_queries
from medsift.workspace import create_work_folder

StreamJob = Callable[
    [DataFrame, FolderStore, StreamSettings], StreamingQuery | Sequence[StreamingQuery]
]

MIN_DELIVERIES = 2
ROWS_PER_DELIVERY = 500_000_000


def catch_up(
    stream_df: DataFrame, job: StreamJob, store: FolderStore | None = None
) -> FolderStore:
    """Start or resume a job, process all available input, then stop it and return its store."""
    store = store or temporary_store(stream_df.sparkSession)
    queries = job(stream_df, store, CATCH_UP)
    await_queries(*(queries if isinstance(queries, Sequence) else [queries]))
    return store


class Replay:
    """A streaming file source populated from a recorded feed, and a store for a job's output."""

    def __init__(self, feed_df: DataFrame, store: FolderStore | None = None):
        spark = feed_df.sparkSession
        self._feed = feed_df
        self._watched = create_work_folder(spark, "arrivals")
        self.arrivals = spark.readStream.schema(feed_df.schema).parquet(self._watched)
        self.store = store or temporary_store(spark)

    def deliver(self, condition: Column) -> None:
        """Append the feed rows matching ``condition`` to the stream's source folder."""
        self._feed.filter(condition).write.mode("append").parquet(self._watched)

    def catch_up(self, job: StreamJob) -> None:
        """Run a job until it has processed all rows delivered so far."""
        catch_up(self.arrivals, job, self.store)


def replay(
    feed_df: DataFrame,
    job: StreamJob,
    order_by: str = "chunk_id",
    deliveries: int | None = None,
    store: FolderStore | None = None,
) -> FolderStore:
    """Replay the whole feed in ordered ranges, restarting the job for each, and return its store.

    Use this for jobs that depend on arrival order, which a table's files do not preserve. By
    default each range, and so each micro-batch, has at most about ``ROWS_PER_DELIVERY`` rows.
    """
    replayer = Replay(feed_df, store)
    deliveries = deliveries or max(
        MIN_DELIVERIES, math.ceil(feed_df.count() / ROWS_PER_DELIVERY)
    )
    percentiles = [step / deliveries for step in range(1, deliveries + 1)]
    (upper_bounds,) = feed_df.agg(percentile_approx(order_by, percentiles)).first()
    order_col = col(order_by)
    is_pending = lit(True)
    # The last range has no upper bound, so approximate percentiles cannot cause rows to be missed.
    for upper_bound in sorted(set(upper_bounds[:-1])) if upper_bounds else []:
        replayer.deliver(is_pending & (order_col <= upper_bound))
        replayer.catch_up(job)
        is_pending = order_col > upper_bound
    replayer.deliver(is_pending)
    replayer.catch_up(job)
    return replayer.store

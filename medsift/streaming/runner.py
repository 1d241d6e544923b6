"""Start streaming queries and write their micro-batches with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from medsift.session import overridden, task_slots
from medsift.sources.store import FolderStore, Store

BatchHandler = Callable[[DataFrame, int], None]

COMPACT_EVERY = 50

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and partitioning settings for a streaming query.

    ``interval`` is the trigger interval; with ``None`` the query processes all available input and
    stops. ``partitions`` is the number of shuffle and state partitions, by default the number of
    task slots. It is fixed on the first run for the lifetime of the checkpoint.
    """

    interval: str | None = "30 seconds"
    partitions: int | None = None


LIVE = StreamSettings()
CATCH_UP = StreamSettings(interval=None)


def start(
    writer: DataStreamWriter, store: Store, job_name: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint in the store, with off-heap RocksDB state."""
    spark = store.spark
    if settings.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=settings.interval)
    num_partitions = settings.partitions or task_slots(spark)
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": str(num_partitions), **_ROCKSDB_STATE_CONF},
    ):
        return writer.option("checkpointLocation", store.checkpoint(job_name)).start()


def start_appending(
    rows: DataFrame,
    store: FolderStore,
    name: str,
    settings: StreamSettings,
    *partition_by: str,
) -> StreamingQuery:
    """Append a stream's rows to a collection exactly once, using Spark's built-in file sink."""
    writer = rows.writeStream.format(store.file_format).options(**store.options)
    writer = writer.option("path", store.stream_folder(name, rows.schema))
    return start(writer.partitionBy(*partition_by), store, name, settings)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def is_batch_applied(store: FolderStore, name: str, batch_id: int) -> bool:
    """Return whether a collection already has a micro-batch, as Spark may retry one on restart."""
    return store.note(name).get("batch_id", -1) >= batch_id


def append_once(
    store: FolderStore,
    name: str,
    rows: DataFrame,
    batch_id: int,
    squeeze: Callable[[DataFrame], DataFrame] | None = None,
    **metadata: object,
) -> None:
    """Idempotently append a micro-batch to a collection.

    Compaction is tiered: every ``COMPACT_EVERY`` parts in a tier are merged into one part in the
    next. This keeps the part count low while rewriting each row only a few times. ``squeeze``
    optionally reduces the rows of consecutive parts to a smaller, equivalent set.
    """
    if is_batch_applied(store, name, batch_id):
        return
    metadata["batch_id"] = batch_id
    parts_to_compact, batch_count = 0, batch_id + 1
    while batch_count % COMPACT_EVERY == 0:
        parts_to_compact = parts_to_compact + COMPACT_EVERY - 1
        batch_count = batch_count // COMPACT_EVERY
    if parts_to_compact and name in store:
        rows = rows.unionByName(store.load(name, last_parts=parts_to_compact))
        rows = squeeze(rows) if squeeze else rows
    store.append(name, rows, metadata, replacing=parts_to_compact)


def check_arrival_order(
    store: FolderStore, name: str, batch_df: DataFrame
) -> int | None:
    """Validate arrival order and return the ``arrival_id`` high-water mark to save as metadata.

    Raises a ValueError if any row is at or below the collection's current high-water mark.
    """
    high_water_mark = store.note(name).get("arrival_id")
    min_id, max_id = batch_df.agg(F.min("arrival_id"), F.max("arrival_id")).first()
    if min_id is not None and high_water_mark is not None and min_id <= high_water_mark:
        raise ValueError(
            f"Arrival {min_id} came after arrival {high_water_mark}; replay the feed in order."
        )
    return high_water_mark if max_id is None else max_id


def union_with_stored(store: FolderStore, name: str, rows: DataFrame) -> DataFrame:
    """Union ``rows`` with the matching columns of a stored collection, if it exists."""
    return rows.union(store.load(name).select(*rows.columns)) if name in store else rows


def advance_state(batch: DataFrame) -> None:
    """Write a micro-batch to the noop sink; Spark commits state only if the batch is evaluated."""
    batch.write.format("noop").mode("append").save()


def change_log_sink(store: FolderStore, name: str, keys: Sequence[str]) -> BatchHandler:
    """Create a sink for an update-mode aggregation that writes only each batch's changed groups.

    Read the collection with :func:`read_current_rows`.
    """

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        versioned_df = changes_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if is_batch_applied(store, name, batch_id):
            advance_state(changes_df)
        else:
            append_once(
                store,
                name,
                versioned_df,
                batch_id,
                squeeze=partial(_get_latest_per_key, keys=keys),
            )

    return write_batch


def read_current_rows(store: FolderStore, name: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a collection written by :func:`change_log_sink`."""
    return _get_latest_per_key(store.load(name), keys).drop("batch_id")


def _get_latest_per_key(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_cols = (name for name in changes_df.columns if name not in keys)
    return changes_df.groupBy(*keys).agg(
        *(max_by(name, "batch_id").alias(name) for name in value_cols)
    )

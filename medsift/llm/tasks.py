"""Running array code inside Spark tasks, on batches of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medsift.llm.arrays import lengths_to_offsets, run_offsets
from medsift.session import overridden
from medsift.workspace import materialize, materialize_with_metrics, distribute_package

BATCH_BYTES = 2 * 1024 * 1024

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "23m",
}


def select_texts(docs: DataFrame, *more: Column | str) -> DataFrame:
    """``doc_id`` and ``text``, which is empty for null and has U+FFFD for bytes outside UTF-8."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *more)


def text_hash() -> Column:
    """Tells apart rows that share a ``doc_id`` or have none, so that results can be joined back."""
    return xxhash64("text").alias("text_hash")


def staged(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and free the disk that the shuffles before them took."""
    with overridden(rows.sparkSession, _STAGING_CONF):
        return materialize(rows)


def stage_with_metrics(rows: DataFrame, **totals: Column) -> tuple[DataFrame, dict]:
    """Like :func:`staged`, also evaluating aggregates over all rows in the same pass."""
    with overridden(rows.sparkSession, _STAGING_CONF):
        return materialize_with_metrics(rows, **totals)


def slice_batch(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows into even parts of about ``size`` bytes or items of ``column``."""
    values = batch[column]
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(measure(values).fill_null(0).to_numpy() + 1)
    parts = -(-offsets[-1] // size)
    bounds = run_offsets(offsets[:-1] * parts // max(offsets[-1], 1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], list],
    schema: str | StructType,
    by: str = "text",
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function from a slice of rows to the columns of ``schema``, in their order.

    A task's memory follows ``size`` and the longest single value, not its partition.
    """
    layout = prepare_arrow_schema(rows.sparkSession, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch, by, size):
                yield pa.record_batch(function(part), schema=layout)
            # Workers outlive their tasks, and Arrow would hold on to what they have freed.
            pa.default_memory_pool().release_unused()

    apply.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(apply, schema)


def prepare_arrow_schema(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    """The Arrow form of a task's result. Also makes sure that executors can run the task."""
    distribute_package(spark)
    large = spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(fields, prefers_large_types=large)

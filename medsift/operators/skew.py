"""Skew-resistant joins and rankings for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import NumericType

from medsift.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALTS = 1024

# Conservative estimate of the memory overhead per value, excluding string content.
_BYTES_PER_VALUE = 24


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df


def materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and return it with its estimated in-memory size in bytes."""
    non_numeric_cols = (
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    )
    length_exprs = (
        f"ifnull(octet_length(string({name})), 0)" for name in non_numeric_cols
    )
    row_bytes = " + ".join([f"{_BYTES_PER_VALUE * len(table.columns)}L", *length_exprs])
    table, metrics = materialize_with_metrics(
        table, size=expr(f"ifnull(sum({row_bytes}), 0)")
    )
    return table, metrics["size"]


def index_distinct_values(
    rows: DataFrame, value_col: str, index_col: str
) -> tuple[DataFrame, int]:
    """Assign an id to each distinct non-null value; return the materialized table and its size."""
    values = rows.select(value_col).dropna().distinct()
    return materialize_with_size(
        values.withColumn(index_col, monotonically_increasing_id())
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    size: int | None = None,
) -> DataFrame:
    """Left-join potentially skewed ``rows`` to a lookup table with one or a few rows per key.

    Unless ``size`` is given in bytes, it is estimated with :func:`materialize_with_size`. Tables up
    to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling ``rows``; larger ones fall back to
    :func:`salted_lookup_join`.
    """
    if size is None:
        table, size = materialize_with_size(table)
    if size <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(table), list(keys), "left")
    return salted_lookup_join(rows, table, keys, spread_by)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``rows`` to a lookup table, salting each join key into ``NUM_SALTS`` buckets.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    overhead. The salt is a hash of ``spread_by``, so partitioning is deterministic on task retry.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    salted_table = salted.select(*keys, "salt").distinct().join(table, list(keys))
    return salted.join(salted_table, [*keys, "salt"], "left").drop("salt")


def banded_rank(
    rows: DataFrame,
    rank_col: str,
    order: Column,
    bands: Sequence[Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Rank rows within each group by ascending ``order``, without sorting a group in one task.

    ``bands`` split the sort key into ranges, from coarse to fine, and must be non-decreasing in
    ``order``. Rows are ranked within their finest band, then offset by the row count of preceding
    bands. Bands and groups must be non-null. If many rows may tie, use :func:`rows_before`.
    """
    band_names = [f"{rank_col}_band_{level}" for level in range(len(bands))]
    keys = [*groups, *band_names]
    banded = rows.withColumns(dict(zip(band_names, bands)))
    band_sizes = banded.groupBy(*keys).agg(count("*").alias("size"))
    rank_in_band = rank().over(Window.partitionBy(*keys).orderBy(order))
    return (
        banded.withColumn(rank_col, rank_in_band)
        .join(rows_before(band_sizes, keys, len(bands)), keys)
        .withColumn(rank_col, col("rows_before") + col(rank_col))
        .select(*rows.columns, rank_col)
    )


def id_bands(id_col: str) -> list[Column]:
    """Return bands for a unique 64-bit id that cap windows at 2**24 rows for any distribution."""
    return [shiftright(id_col, 40), shiftright(id_col, 16)]


def rows_before(sizes: DataFrame, keys: Sequence[str], levels: int) -> DataFrame:
    """Compute the exclusive prefix sum of ``size`` within each group of ``sizes``.

    The last ``levels`` keys are sort keys, from coarse to fine; any others are grouping keys. Each
    window partition holds only the rows that share all coarser keys.
    """
    parent_keys = keys[:-1]
    parent_window = Window.partitionBy(*parent_keys).orderBy(keys[-1])
    offset = (F.sum("size").over(parent_window) - col("size")).alias("in_parent")
    local_offsets = sizes.select(*keys, offset)
    if levels == 1:
        return local_offsets.withColumnRenamed("in_parent", "rows_before")
    parent_sizes = sizes.groupBy(*parent_keys).agg(F.sum("size").alias("size"))
    return local_offsets.join(
        rows_before(parent_sizes, parent_keys, levels - 1), parent_keys
    ).select(*keys, (col("rows_before") + col("in_parent")).alias("rows_before"))

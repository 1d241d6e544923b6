"""Publish indicators as collections in a store and read them back."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from medsift.operators.indicators import (
    BATCH_INDICATORS,
    RUNNING_INDICATORS,
    Indicator,
    IndicatorSet,
)
from medsift.sources.store import SaveOutcome, Store, save_all
from medsift.workspace import cached

ROWS_PER_FILE = 250_000

# Maps each output column of a union to its source column and data type.
_ColumnMapping = Mapping[str, tuple[str | None, str]]


@dataclass(frozen=True)
class PublishResult:
    """The input report row count and per-collection save outcomes for an indicator set."""

    rows_loaded: int
    saves: list[SaveOutcome]

    @property
    def failed(self) -> list[str]:
        """Names of the collections that failed to save. Rerun the job to recover them."""
        return [outcome.collection for outcome in self.saves if not outcome.saved]


def publish(
    indicators: IndicatorSet, aggregates_df: DataFrame, store: Store, run_label: str
) -> PublishResult:
    """Overwrite each indicator's collection from the aggregates, unless they are empty.

    The number of write tasks scales with each collection's size, which avoids producing many small
    files on a large cluster.
    """
    # Sorting lets each save skip the cached blocks of the other grouping sets.
    with cached(aggregates_df.sortWithinPartitions("grouped_by")) as aggregates_df:
        # Safe to collect: one row per grouping set.
        grouping_stats = (
            aggregates_df.groupBy("grouped_by")
            .agg(count("*"), F.sum("num_rows"))
            .collect()
        )
        if not grouping_stats:
            return PublishResult(0, [])
        num_files = {
            name: math.ceil(num_groups / ROWS_PER_FILE)
            for name, num_groups, _ in grouping_stats
        }
        results = {
            name: df.coalesce(num_files[indicators[name].grouped_by])
            for name, df in indicators.results(aggregates_df).items()
        }
        _, _, rows_loaded = grouping_stats[0]
        return PublishResult(rows_loaded, save_all(store, results, run_label))


def read_indicator(store: Store, indicator: Indicator) -> DataFrame:
    """Read an indicator's collection, or return an empty DataFrame if it does not exist.

    Jobs do not create a collection until the first report arrives.
    """
    if indicator.name in store:
        return store.load(indicator.name)
    null_columns = (
        lit(None).cast(dtype).alias(name) for name, dtype in indicator.types.items()
    )
    return store.spark.range(0).select(*null_columns)


def stacked_batch_indicators(store: Store) -> DataFrame:
    """Union the eleven batch collections using a common schema."""
    return union_indicators(store, BATCH_INDICATORS)


def union_indicators(
    store: Store,
    indicators: Iterable[Indicator] = (*BATCH_INDICATORS, *RUNNING_INDICATORS),
) -> DataFrame:
    """Union batch or streaming collections (all fifteen by default) using a common schema."""

    def build_mapping(indicator: Indicator) -> _ColumnMapping:
        double_columns = (
            name for name, dtype in indicator.types.items() if dtype == "double"
        )
        metric_columns = [name for name in double_columns if name != "mean_severity"]
        return {
            "key1": (indicator.keys[0], "string"),
            "key2": (indicator.keys[1] if len(indicator.keys) > 1 else None, "string"),
            "count_value": (indicator.count_column, "bigint"),
            "mean_severity": ("mean_severity", "double"),
            "score_or_rate": (metric_columns[-1] if metric_columns else None, "double"),
        }

    return _union(
        _read_with_schema(store, indicator, build_mapping(indicator))
        for indicator in indicators
    )


def stacked_running_indicators(store: Store) -> DataFrame:
    """Union the four streaming collections using a common schema."""

    def build_mapping(indicator: Indicator) -> _ColumnMapping:
        return {
            "group_key": (indicator.keys[0], "string"),
            "num_reports": ("num_reports", "bigint"),
            "mean_severity": ("mean_severity", "double"),
            "risk_score": ("risk_score", "double"),
        }

    return _union(
        _read_with_schema(store, indicator, build_mapping(indicator))
        for indicator in RUNNING_INDICATORS
    )


def list_indicators(store: Store) -> DataFrame:
    """List each saved indicator with the job that writes it, its row count and its total count."""

    def select_counts(indicator: Indicator, written_by: str) -> DataFrame:
        label_exprs = (
            f"'{indicator.name}' AS collection",
            f"'{written_by}' AS written_by",
        )
        count_expr, zero_expr = (
            (indicator.count_column, "0L")
            if indicator.count_column
            else ("NULL", "NULL")
        )
        # Add a zero-count row so that empty collections still appear in the result.
        placeholder_df = store.spark.sql(
            f"SELECT {', '.join(label_exprs)}, 0L AS num_rows, {zero_expr} AS total_count"
        )
        return placeholder_df.union(
            read_indicator(store, indicator).selectExpr(*label_exprs, "1L", count_expr)
        )

    indicators_by_job = {"batch": BATCH_INDICATORS, "stream": RUNNING_INDICATORS}
    return (
        _union(
            select_counts(indicator, job)
            for job, indicators in indicators_by_job.items()
            for indicator in indicators
        )
        .filter(col("collection").isin(store.names()))
        .groupBy("collection", "written_by")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.sum("total_count").alias("total_count"),
        )
    )


def _read_with_schema(
    store: Store, indicator: Indicator, column_mapping: _ColumnMapping
) -> DataFrame:
    """Select a collection's name and mapped columns, using null for missing source columns."""
    cast_exprs = (
        f"CAST({source if source in indicator.types else 'NULL'} AS {dtype}) AS {name}"
        for name, (source, dtype) in column_mapping.items()
    )
    return read_indicator(store, indicator).selectExpr(
        f"'{indicator.name}' AS collection", *cast_exprs
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)

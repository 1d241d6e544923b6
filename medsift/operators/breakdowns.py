"""Indicator breakdowns by drug, drug class, patient group and manufacturer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    grouping,
    least,
    struct,
    try_divide,
    when,
)

from medsift.functions.reports import all_not_null
from medsift.functions.statistics import wilson_interval
from medsift.operators.tallies import (
    MEASURES,
    MIN_REPORTS,
    PAIR,
    measure_columns,
    merge_aggregates,
    compute_tallies,
)


def build_scorecard(df: DataFrame) -> DataFrame:
    """Return one row per drug with all its indicators and its most frequent event."""
    sort_key = struct((-col("num_rows")).alias("order"), "adverse_event")
    top_event = F.min(when(col("adverse_event").isNotNull(), sort_key))
    rates = (
        when(col("num_reports") > MIN_REPORTS, expr(MEASURES[name])).alias(name)
        for name in ("hospitalization_rate", "fatality_rate")
    )
    return (
        compute_tallies(df, *PAIR)
        .groupBy("drug_name")
        .agg(*merge_aggregates(), top_event["adverse_event"].alias("top_event"))
        .select(
            "drug_name",
            *measure_columns(
                "num_reports", "num_severe_reports", "mean_severity", "risk_score"
            ),
            *rates,
            *measure_columns("recovery_rate"),
            "top_event",
        )
    )


def roll_up_by_class(df: DataFrame) -> DataFrame:
    """Roll up pre-aggregated tallies into risk measures per drug, per class and overall."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'drug' WHEN 1 THEN 'class' ELSE 'total' END"
    )
    return (
        compute_tallies(df, "drug_class", "drug_name")
        .rollup("drug_class", "drug_name")
        .agg(level.alias("level"), *merge_aggregates())
        .select(
            "level",
            "drug_class",
            "drug_name",
            *measure_columns(
                "num_reports", "num_severe_reports", "mean_severity", "risk_score"
            ),
        )
    )


def cube(df: DataFrame, *dimensions: str) -> DataFrame:
    """Cube the tallies into volume, severity and recovery for each subset of ``dimensions``."""
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    return (
        compute_tallies(df, *dimensions)
        .cube(*dimensions)
        .agg(grouped_by.alias("used"), *merge_aggregates())
        .select(
            expr("if(used = '', 'all', used) AS grouped_by"),
            *dimensions,
            *measure_columns(
                "num_reports", "num_severe_reports", "mean_severity", "recovery_rate"
            ),
        )
    )


def compute_rate_intervals(df: DataFrame) -> DataFrame:
    """Compute hospitalization and fatality rates per drug, with 95% Wilson intervals.

    Only drugs with more than ``MIN_REPORTS`` reports are included.
    """
    rates = expr(
        "stack(2, 'hospitalization', num_hospitalized_known, num_hospitalized,"
        " 'fatality', num_fatal_known, num_fatal) AS (rate_name, num_known, num_true)"
    )
    lower, upper = wilson_interval(col("num_true"), col("num_known"))
    return (
        compute_tallies(df, "drug_name")
        .filter(col("num_reports") > MIN_REPORTS)
        .select("drug_name", rates)
        .withColumn("rate", try_divide("num_true", "num_known"))
        .withColumns({"lower_limit": lower, "upper_limit": upper})
    )


def compare_with_peers(df: DataFrame) -> DataFrame:
    """Compare a manufacturer's share of severe reports with other manufacturers of the same drug.

    Peer counts are the drug total minus the manufacturer's own count, which avoids a self-join.
    """

    def sum_over_peers(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("drug_name")) - col(name)

    valid_df = df.filter(all_not_null("report_id", "drug_name", "manufacturer"))
    return (
        compute_tallies(valid_df, "drug_name", "manufacturer")
        .withColumn("peer_reports", sum_over_peers("num_reports"))
        .withColumn("peer_severe", sum_over_peers("num_severe_reports"))
        .filter(least("num_reports", "peer_reports") > MIN_REPORTS)
        .selectExpr(
            "drug_name",
            "manufacturer",
            "num_reports",
            "peer_reports",
            "num_severe_reports / num_reports AS severe_share",
            "peer_severe / peer_reports AS peer_severe_share",
        )
        .withColumn("severe_ratio", try_divide("severe_share", "peer_severe_share"))
    )

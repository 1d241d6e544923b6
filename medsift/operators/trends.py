"""Monthly report trends per drug. Windows run over monthly aggregates, never individual reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    sqrt,
    try_divide,
)

from medsift.functions.reports import (
    all_not_null,
    month_label,
    month_number,
    parse_date,
)
from medsift.functions.statistics import exact_product_sql
from medsift.operators.tallies import MIN_REPORTS, tally_aggregates

MONTHS_PER_YEAR = 12
SPIKE_DEVIATIONS = 3


def count_by_month(frame: DataFrame) -> DataFrame:
    """Count total and severe reports per drug and ``month`` number, for rows with a valid date."""
    return (
        frame.filter(all_not_null("report_id", "drug_name"))
        .groupBy("drug_name", month_number(parse_date("report_date")).alias("month"))
        .agg(*tally_aggregates("num_reports", "num_severe_reports"))
        .filter(all_not_null("month"))
    )


def build_monthly_series(frame: DataFrame) -> DataFrame:
    """Build a zero-filled monthly series for each drug with more than ``MIN_REPORTS`` reports.

    Includes the running total, 12-month moving average and prior-year count.
    """
    drug_window = Window.partitionBy("drug_name")
    ordered_window = drug_window.orderBy("month")
    gap = coalesce(lead("month").over(ordered_window) - col("month") - 1, lit(0))
    series = (
        count_by_month(frame)
        .withColumns({"gap": gap, "total": F.sum("num_reports").over(drug_window)})
        .filter(col("total") > MIN_REPORTS)
        .withColumn("later", explode(sequence(lit(0), "gap")))
        .selectExpr(
            "drug_name",
            "month + later AS month",
            "if(later = 0, num_reports, 0) AS num_reports",
            "if(later = 0, num_severe_reports, 0) AS num_severe_reports",
        )
    )
    return series.select(
        "drug_name",
        month_label(col("month")).alias("report_month"),
        "num_reports",
        "num_severe_reports",
        F.sum("num_reports").over(ordered_window).alias("cumulative_reports"),
        avg("num_reports")
        .over(ordered_window.rowsBetween(1 - MONTHS_PER_YEAR, 0))
        .alias("moving_mean"),
        lag("num_reports", MONTHS_PER_YEAR)
        .over(ordered_window)
        .alias("reports_year_before"),
    )


def detect_spikes(monthly_counts: DataFrame) -> DataFrame:
    """Return the :func:`count_by_month` rows whose z-score exceeds ``SPIKE_DEVIATIONS``.

    The baseline is the drug's previous twelve months. Empty months add nothing to either sum, so
    no gap filling is needed. Both sides of the comparison are scaled by twelve and squared to
    keep it in integer arithmetic.
    """
    ordered_window = Window.partitionBy("drug_name").orderBy("month")
    baseline_window = ordered_window.rangeBetween(-MONTHS_PER_YEAR, -1)
    squared_count = expr(exact_product_sql("num_reports", "num_reports"))
    return (
        monthly_counts.withColumns(
            {
                "first_month": F.min("month").over(ordered_window),
                "total": coalesce(F.sum("num_reports").over(baseline_window), lit(0)),
                "squares": coalesce(F.sum(squared_count).over(baseline_window), lit(0)),
            }
        )
        .filter(
            f"month - first_month >= {MONTHS_PER_YEAR} AND num_reports > {MIN_REPORTS}"
        )
        .withColumn("excess", expr(f"{MONTHS_PER_YEAR} * num_reports - total"))
        .withColumn(
            "spread",
            expr(
                f"{MONTHS_PER_YEAR} * squares - {exact_product_sql('total', 'total')}"
            ),
        )
        .filter("excess > 0")
        .filter(
            f"{exact_product_sql('excess', 'excess')} > {SPIKE_DEVIATIONS**2} * spread"
        )
        .select(
            "drug_name",
            month_label(col("month")).alias("report_month"),
            "num_reports",
            (col("total") / MONTHS_PER_YEAR).alias("baseline_mean"),
            (sqrt("spread") / MONTHS_PER_YEAR).alias("baseline_stddev"),
            try_divide("excess", sqrt("spread")).alias("z_score"),
        )
    )

"""Case-level deduplication of resubmissions and follow-ups that share a report id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from medsift.functions.reports import parse_date
from medsift.operators.tallies import measure_columns, compute_tallies


def latest_versions(versions: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the top row per non-null report id, by ``order_cols`` descending with nulls last.

    Spark applies the per-group limit in each task before the shuffle, so hot ids cause no skew.
    """
    version_window = Window.partitionBy("report_id").orderBy(*map(desc, order_cols))
    return (
        versions.filter("report_id IS NOT NULL")
        .withColumn("place", row_number().over(version_window))
        .filter("place = 1")
        .drop("place")
    )


def compute_case_level_risk(frame: DataFrame) -> DataFrame:
    """Compute each drug's risk score from the latest case versions, with its raw report count."""
    dated = frame.withColumn("received_on", parse_date("report_date"))
    latest = latest_versions(dated, ["received_on", "seriousness_score", "drug_name"])
    case_metrics = compute_tallies(latest, "drug_name").select(
        col("drug_name").alias("kept_drug"),
        col("num_reports").alias("num_cases"),
        *measure_columns("mean_severity", "risk_score"),
    )
    report_counts = compute_tallies(frame, "drug_name").select(
        "drug_name", "num_reports"
    )
    return report_counts.join(case_metrics, expr("drug_name <=> kept_drug")).drop(
        "kept_drug"
    )

"""One query per batch indicator, computed over historical reports."""

from pyspark.sql import DataFrame, SparkSession

from medsift.operators.frame import to_frame
from medsift.operators.indicators import BATCH_INDICATORS
from medsift.sources.tables import history


def report_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report with its severity, outcome and seriousness score."""
    return to_frame(history(spark, data_dir))


def top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drugs by descending report count."""
    return BATCH_INDICATORS["top_drugs"].compute(report_frame(spark, data_dir))


def number_of_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per drug."""
    return BATCH_INDICATORS["number_of_reports"].compute(report_frame(spark, data_dir))


def severe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe reports per drug, omitting drugs with none."""
    return BATCH_INDICATORS["severe_reports"].compute(report_frame(spark, data_dir))


def adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adverse events by descending frequency as the primary reaction."""
    return BATCH_INDICATORS["adverse_events"].compute(report_frame(spark, data_dir))


def severe_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank adverse events by descending severe report count."""
    return BATCH_INDICATORS["severe_adverse_events"].compute(
        report_frame(spark, data_dir)
    )


def monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per month."""
    return BATCH_INDICATORS["monthly_reports"].compute(report_frame(spark, data_dir))


def severe_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count severe reports per month."""
    return BATCH_INDICATORS["severe_monthly_reports"].compute(
        report_frame(spark, data_dir)
    )


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drugs by a weighted sum of report volume and mean seriousness."""
    return BATCH_INDICATORS["risk_score"].compute(report_frame(spark, data_dir))


def signal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drug-event pairs by a weighted sum of report volume and mean seriousness."""
    return BATCH_INDICATORS["signal_detection"].compute(report_frame(spark, data_dir))


def hospitalization_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drugs with more than ten reports by hospitalization rate."""
    return BATCH_INDICATORS["hospitalization_by_drug"].compute(
        report_frame(spark, data_dir)
    )


def fatality_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drugs with more than ten reports by fatality rate."""
    return BATCH_INDICATORS["fatality_by_drug"].compute(report_frame(spark, data_dir))

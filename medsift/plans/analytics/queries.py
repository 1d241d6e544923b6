"""Descriptive analytics over historical reports."""

from pyspark.sql import DataFrame, SparkSession

from medsift.operators import breakdowns, rankings, sketches, trends
from medsift.operators.frame import to_frame
from medsift.sources.store import temporary_store
from medsift.sources.tables import history


def drug_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all indicators for each drug, with its recovery rate and top adverse event."""
    return breakdowns.build_scorecard(to_frame(history(spark, data_dir)))


def drug_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk by drug, by drug class and overall."""
    return breakdowns.roll_up_by_class(to_frame(history(spark, data_dir)))


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of report volume, seriousness and recovery by age group, sex and country."""
    frame = to_frame(history(spark, data_dir), "patient_sex")
    return breakdowns.cube(frame, "age_group", "patient_sex", "country")


def rate_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's hospitalization and fatality rates with 95% confidence intervals."""
    return breakdowns.compute_rate_intervals(to_frame(history(spark, data_dir)))


def manufacturer_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manufacturer's severe report rate with other manufacturers of the same drug."""
    return breakdowns.compare_with_peers(to_frame(history(spark, data_dir)))


def normalized_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drugs by normalized volume and seriousness, alongside their raw rank."""
    return rankings.rank_by_normalized_risk(to_frame(history(spark, data_dir)))


def top_signals_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's top five events by signal score."""
    return rankings.get_top_events(to_frame(history(spark, data_dir)))


def top_signal_case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the severe reports for the top twenty signals."""
    return rankings.get_severe_cases_for_top_signals(to_frame(history(spark, data_dir)))


def drug_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly counts per drug with running total, moving average and 12-month lag."""
    return trends.build_monthly_series(to_frame(history(spark, data_dir)))


def reporting_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a drug's report count spikes above its trailing 12-month baseline."""
    return trends.detect_spikes(
        trends.count_by_month(to_frame(history(spark, data_dir)))
    )


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cases per drug, by year and overall, from stored sketches."""
    store = temporary_store(spark)
    store.save("case_sketches", sketches.case_sketches(history(spark, data_dir)))
    return sketches.estimate_cases(store.load("case_sketches"))


def approx_patient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of patient age and weight per drug."""
    return sketches.estimate_patient_quantiles(history(spark, data_dir))

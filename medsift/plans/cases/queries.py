"""Case-level queries over the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from medsift.jobs.curation import CURATED_SIGNALS, run_curation
from medsift.jobs.periodic_summary import PERIODIC_SUMMARY, run_summary
from medsift.models.case_matching import match_cases
from medsift.operators.duplicates import cluster_duplicates, find_duplicate_pairs
from medsift.operators.follow_ups import find_escalations, compute_timeliness
from medsift.operators.frame import to_frame
from medsift.operators.sampling import sample_cases
from medsift.operators.versions import compute_case_level_risk
from medsift.sources.store import temporary_store
from medsift.sources.tables import read_all_reports, read_feed, history

REPORTING_PERIOD = (date(2026, 1, 1), date(2026, 3, 31))


def deduplicated_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drug risk from the latest version of each case, alongside the raw report count."""
    return compute_case_level_risk(to_frame(history(spark, data_dir)))


def suspected_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ids whose reports match on drug, event and patient within a week."""
    return find_duplicate_pairs(history(spark, data_dir))


def duplicate_case_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster id to each connected component of suspected duplicate report ids."""
    return cluster_duplicates(history(spark, data_dir))


def probabilistic_case_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicates across the history and feed using unsupervised match weights."""
    return match_cases(history(spark, data_dir), read_feed(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of twenty cases per drug and severity, with weights."""
    return sample_cases(to_frame(history(spark, data_dir)))


def reporting_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each manufacturer's reporting delay and its severe reports over 15 days late."""
    return compute_timeliness(read_feed(spark, data_dir))


def case_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that a follow-up newly flags as fatal, life-threatening, hospitalized or disabling."""
    return find_escalations(history(spark, data_dir), read_feed(spark, data_dir))


def curated_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and screen drug-event pairs after merging versions, duplicates and drug name variants."""
    store = temporary_store(spark)
    run_curation(read_all_reports(spark, data_dir), store)
    return store.load(CURATED_SIGNALS)


def periodic_safety_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per manufacturer, drug and reaction, for Q1 2026 and cumulatively."""
    store = temporary_store(spark)
    run_summary(read_all_reports(spark, data_dir), store, *REPORTING_PERIOD)
    return store.load(PERIODIC_SUMMARY)

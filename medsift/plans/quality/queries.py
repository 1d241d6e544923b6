"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from medsift.jobs.ingest import QUARANTINE, load_strict
from medsift.operators.csv_checks import check_headers
from medsift.operators.deliveries import find_resent_chunks, reconcile
from medsift.operators.drug_names import resolve_canonical_names
from medsift.operators.frame import to_frame
from medsift.operators.quality import count_inconsistencies, profile_columns
from medsift.operators.skew import ensure_parallelism
from medsift.sources.store import temporary_store
from medsift.sources.tables import export_records, read_feed, history


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export file's header lists the report columns in order."""
    return check_headers(export_records(spark, data_dir))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records quarantined by a strict load, with their rejection reasons."""
    store = temporary_store(spark)
    load_strict(ensure_parallelism(export_records(spark, data_dir)), store)
    return store.load(QUARANTINE).drop("record_text")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every report column in the history and feed."""
    history_profile = profile_columns(history(spark, data_dir))
    feed_profile = profile_columns(read_feed(spark, data_dir))
    return history_profile.selectExpr("'adverse_reports' AS table_name", "*").union(
        feed_profile.selectExpr("'report_feed' AS table_name", "*")
    )


def report_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports with implausible or contradictory fields, per consistency check."""
    return count_inconsistencies(history(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed report as new, already recorded or changed."""
    return reconcile(history(spark, data_dir), read_feed(spark, data_dir))


def resent_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify chunks that duplicate the content of an earlier chunk."""
    return find_resent_chunks(read_feed(spark, data_dir))


def drug_name_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each drug name variant to its canonical name."""
    return resolve_canonical_names(to_frame(history(spark, data_dir)))

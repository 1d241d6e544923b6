"""Parquet archive of reports, partitioned by month received and then by load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, substring, when

from medsift.functions.fingerprints import fingerprint
from medsift.functions.reports import parse_date
from medsift.operators.frame import to_frame
from medsift.operators.tallies import tally_aggregates
from medsift.schema import REPORT_COLUMNS, REPORT_SCHEMA
from medsift.sources.files import FileSystemClient

INITIAL_LOAD = "initial"


def archive_exists(spark: SparkSession, archive_path: str) -> bool:
    """Return True if the archive contains at least one month partition."""
    return bool(FileSystemClient(spark, archive_path).names(archive_path))


def create_archive(history: DataFrame, archive_path: str) -> None:
    """Write all historical rows, including duplicates, to a new archive. Fail if it exists."""
    if archive_exists(history.sparkSession, archive_path):
        raise FileExistsError(archive_path)
    _write_archive(_with_archive_month(history), archive_path, INITIAL_LOAD)


def backfill(reports: DataFrame, archive_path: str, load: str) -> None:
    """Deduplicate reports and append those not yet archived. Idempotent, even after a crash.

    Only the month partitions present in the input are read, and existing files are never rewritten.
    """
    if load == INITIAL_LOAD:
        raise ValueError(f"The load name {INITIAL_LOAD!r} is kept for the history.")
    incoming_df = _with_archive_month(reports)
    # Safe to collect: four-digit years allow at most 120,000 distinct months.
    months = incoming_df.agg(collect_set("archive_month")).first()[0]
    existing_df = read_archive(reports.sparkSession, archive_path).filter(
        col("archive_month").isin(months)
    )
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy("archive_month")
    )
    missing_df = (
        incoming_df.select("*", fingerprint())
        # Spark deduplicates within each task before the shuffle, which the join then reuses.
        .withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .join(existing_df.select(fingerprint()).distinct(), "fingerprint", "anti")
    )
    _write_archive(missing_df.select(*incoming_df.columns), archive_path, load)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archived reports with their ``archive_month`` and ``load`` partition columns."""
    return spark.read.schema(
        f"{REPORT_SCHEMA}, archive_month string, load string"
    ).parquet(archive_path)


def summarize_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the initial row count, backfilled row count and report counts for each month."""
    is_initial = col("load") == INITIAL_LOAD
    return (
        to_frame(read_archive(spark, archive_path), "archive_month", "load")
        .groupBy("archive_month")
        .agg(
            count_if(is_initial).alias("rows_before"),
            count_if(~is_initial).alias("rows_added"),
            *tally_aggregates("num_reports", "num_severe_reports"),
        )
    )


def _with_archive_month(reports: DataFrame) -> DataFrame:
    month = when(
        parse_date("receive_date").isNotNull(), substring("receive_date", 1, 7)
    )
    return reports.select(
        *REPORT_COLUMNS, month.otherwise("unknown").alias("archive_month")
    )


def _write_archive(df: DataFrame, archive_path: str, load: str) -> None:
    """Append a load, rebalancing so small months get one file and large ones span many tasks."""
    rebalanced_df = df.withColumn("load", lit(load)).hint("rebalance", "archive_month")
    rebalanced_df.write.mode("append").partitionBy("archive_month", "load").parquet(
        archive_path
    )

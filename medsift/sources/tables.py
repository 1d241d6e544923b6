"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from medsift.schema import FEED_SCHEMA, OTHER_DRUG_SCHEMA, RECORD_SCHEMA, REPORT_SCHEMA
from medsift.session import task_slots
from medsift.sources.files import UNLIMITED_FILE_AGE_OPTIONS

BYTES_PER_TASK_AND_BATCH = 256 * 1024 * 1024


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical reports, including duplicates and follow-ups."""
    return spark.read.schema(REPORT_SCHEMA).parquet(
        f"{data_dir}/adverse_reports.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read newly delivered reports with their arrival order, chunk ID and arrival time."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/report_feed.parquet")


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream existing and new feed files in size-limited micro-batches."""
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    # Use a glob so the feed can also be a single file; Spark requires a plain path to be a folder.
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
        f"{data_dir}/{{report_feed.parquet}}"
    )


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes one micro-batch reads from a file backlog."""
    return BYTES_PER_TASK_AND_BATCH * task_slots(spark)


def read_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the history and the feed. Historical rows have a null ``arrival_id``."""
    feed_df = read_feed(spark, data_dir).drop("chunk_id", "arrived_at")
    return history(spark, data_dir).unionByName(feed_df, allowMissingColumns=True)


def other_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each case's concomitant drugs: those taken in addition to the suspect drug."""
    return spark.read.schema(OTHER_DRUG_SCHEMA).parquet(
        f"{data_dir}/other_drugs.parquet"
    )


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports as unparsed records."""
    return spark.read.schema(RECORD_SCHEMA).parquet(
        f"{data_dir}/export_records.parquet"
    )

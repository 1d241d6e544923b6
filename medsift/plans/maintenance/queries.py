"""Each query stores the history, merges the feed into it and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from medsift.jobs.case_table import current_cases, load_cases, merge_cases
from medsift.jobs.monthly_archive import summarize_archive, backfill, create_archive
from medsift.jobs.signal_refresh import PAIR_SCORES, merge_load, initialize_scores
from medsift.sources.store import temporary_store
from medsift.sources.tables import read_feed, history
from medsift.workspace import create_work_folder


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the case table and return the current version of every case."""
    store = temporary_store(spark)
    load_cases(history(spark, data_dir), store)
    merge_cases(read_feed(spark, data_dir), store)
    return current_cases(store).selectExpr(
        "report_id",
        "received_on",
        "suspect_drug AS drug_name",
        "primary_reaction AS adverse_event",
        "seriousness_score",
        "arrival_id",
    )


def incremental_signal_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved pair scores after merging the feed twice; the merge must be idempotent."""
    store = temporary_store(spark)
    initialize_scores(history(spark, data_dir), store)
    for _ in range(2):
        merge_load(read_feed(spark, data_dir), store, load_id="report_feed")
    return store.load(PAIR_SCORES).drop("num_rows", "score_sum")


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive month's size before and after backfilling new reports from the feed."""
    archive_path = f"{create_work_folder(spark, 'archive')}/reports"
    create_archive(history(spark, data_dir), archive_path)
    backfill(read_feed(spark, data_dir), archive_path, load="report_feed")
    return summarize_archive(spark, archive_path)

"""Each query streams the whole feed through a job and returns the job's saved output.

Most jobs read the feed files in place. Jobs whose state must survive a restart receive the feed
in ordered batches instead, and are stopped and restarted in between.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from medsift.jobs.published import read_indicator, stacked_batch_indicators
from medsift.operators.frame import FRAME_INPUTS
from medsift.operators.indicators import BATCH_INDICATORS, RUNNING_INDICATORS
from medsift.schema import ARRIVAL_COLUMNS
from medsift.sources.tables import read_feed, read_feed_stream, history
from medsift.streaming import alerts, archive, intake
from medsift.streaming.audit_trail import audit_trail, start_audit_trail
from medsift.streaming.current_cases import current_risk, start_current_risk
from medsift.streaming.frequent_pairs import FREQUENT_PAIRS, start_frequent_pairs
from medsift.streaming.indicators import start_indicators
from medsift.streaming.replay import catch_up, replay


def population_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running report count per age group."""
    return _running_indicator(spark, data_dir, "population_at_risk")


def mean_severity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running mean seriousness per age group."""
    return _running_indicator(spark, data_dir, "mean_severity_by_age")


def reports_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running report count per manufacturer."""
    return _running_indicator(spark, data_dir, "reports_by_manufacturer")


def risk_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running risk score per manufacturer."""
    return _running_indicator(spark, data_dir, "risk_by_manufacturer")


def stream_batch_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eleven drug, event and month indicators, updated incrementally from the stream."""
    job = partial(start_indicators, indicators=BATCH_INDICATORS)
    return stacked_batch_indicators(replay(_read_pruned_feed(spark, data_dir), job))


def stream_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming report to the archive exactly once, as a report frame row."""
    store = replay(_read_pruned_feed(spark, data_dir), archive.start_report_archive)
    return store.load(archive.REPORT_ARCHIVE)


def stream_age_group_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of each age group's running metrics after every chunk."""
    store = replay(_read_pruned_feed(spark, data_dir), archive.start_age_group_history)
    return archive.age_group_history(store)


def stream_current_version_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute manufacturer risk from the latest version of each case, by arrival order."""
    return current_risk(replay(_read_pruned_feed(spark, data_dir), start_current_risk))


def stream_case_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each streamed case, with its validity interval and changes."""
    return audit_trail(
        replay(read_feed(spark, data_dir), start_audit_trail, order_by="arrival_id")
    )


def stream_manufacturer_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each manufacturer's incoming reports over sliding seven-day windows."""
    store = catch_up(read_feed_stream(spark, data_dir), intake.start_daily_intake)
    return intake.manufacturer_windows(store)


def stream_weekly_drug_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per drug and week of receipt, counting those over 30 days late separately."""
    return intake.weekly_counts(
        catch_up(read_feed_stream(spark, data_dir), intake.start_weekly_counts)
    )


def stream_new_pair_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming drug-event pair that is absent from the history."""
    job = partial(alerts.start_new_pair_alerts, history(spark, data_dir))
    return catch_up(read_feed_stream(spark, data_dir), job).load(alerts.NEW_PAIR_ALERTS)


def stream_support_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per pair when an incoming report takes its report count above ten."""
    job = partial(alerts.start_support_alerts, history(spark, data_dir))
    store = replay(_read_pruned_feed(spark, data_dir), job, order_by="arrival_id")
    return store.load(alerts.SUPPORT_ALERTS)


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent pairs in the stream using a fixed number of counters."""
    return catch_up(read_feed_stream(spark, data_dir), start_frequent_pairs).load(
        FREQUENT_PAIRS
    )


def _read_pruned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the feed's arrival metadata and the columns that the report frame needs."""
    return read_feed(spark, data_dir).select(*ARRIVAL_COLUMNS, *FRAME_INPUTS)


def _running_indicator(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    job = partial(start_indicators, indicators=RUNNING_INDICATORS.only(name))
    return read_indicator(
        catch_up(read_feed_stream(spark, data_dir), job), RUNNING_INDICATORS[name]
    )

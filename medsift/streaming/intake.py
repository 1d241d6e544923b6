"""Report intake over time, by manufacturer and arrival date and by drug and week of receipt.

Neither aggregation uses a watermark, because watermarks drop rows depending on batch boundaries
and every report must be accounted for. State is one row per group, not per report, and each
micro-batch writes only the groups it changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    sequence,
    weekday,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from medsift.functions.reports import parse_date
from medsift.operators.frame import to_frame
from medsift.operators.tallies import (
    SCORE_TALLIES,
    tally_aggregates,
    measure_columns,
    merge_aggregates,
)
from medsift.sources.store import FolderStore
from medsift.streaming.runner import (
    LIVE,
    StreamSettings,
    change_log_sink,
    read_current_rows,
    start,
    start_appending,
)

DAILY_INTAKE = "manufacturer_daily_intake"
WEEKLY_COUNTS = "weekly_drug_counts"
LATE_AND_REJECTED_REPORTS = "late_and_rejected_reports"

WINDOW_DAYS = 7
ACCEPTED_DELAY_DAYS = 30

_DAY_KEYS = ("arrival_date", "manufacturer")
_DAY_TALLIES = (*SCORE_TALLIES, "num_severe_reports")
_WEEK_KEYS = ("week_start", "drug_name")


def start_daily_intake(
    arrivals: DataFrame, store: FolderStore, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Maintain tallies per manufacturer and arrival date, for :func:`manufacturer_windows`."""
    reports_df = to_frame(
        arrivals, col("arrived_at").cast("date").alias("arrival_date")
    )
    writer = (
        reports_df.groupBy(*_DAY_KEYS)
        .agg(*tally_aggregates(*_DAY_TALLIES))
        .writeStream.outputMode("update")
    )
    writer = writer.foreachBatch(change_log_sink(store, DAILY_INTAKE, _DAY_KEYS))
    return start(writer, store, DAILY_INTAKE, settings)


def manufacturer_windows(store: FolderStore, days: int = WINDOW_DAYS) -> DataFrame:
    """Return intake per manufacturer over sliding windows of ``days`` days, starting each midnight.

    Windows are rolled up from daily tallies, so a report is processed once, not once per window.
    """
    window_starts = sequence(date_sub("arrival_date", days - 1), "arrival_date")
    return (
        read_current_rows(store, DAILY_INTAKE, _DAY_KEYS)
        .withColumn("window_start", explode(window_starts))
        .groupBy("window_start", "manufacturer")
        .agg(*merge_aggregates(*_DAY_TALLIES))
        .select(
            "window_start",
            "manufacturer",
            *measure_columns("num_reports", "num_severe_reports", "mean_severity"),
        )
    )


def start_weekly_counts(
    arrivals: DataFrame, store: FolderStore, settings: StreamSettings = LIVE
) -> list[StreamingQuery]:
    """Count reports per drug and week of receipt.

    Late and rejected rows are written to ``LATE_AND_REJECTED_REPORTS``.
    """
    receive_date = parse_date("receive_date")
    delay_days = datediff(col("arrived_at").cast("date"), receive_date)
    classified_df = arrivals.withColumn(
        "reason",
        when(col("report_id").isNull(), "missing_id")
        .when(delay_days.isNull(), "invalid_date")
        .when(delay_days < 0, "dated_after_arrival")
        .when(delay_days > ACCEPTED_DELAY_DAYS, "late"),
    )
    is_on_time = col("reason").isNull()
    is_late = col("reason") == "late"
    week_start = date_sub(receive_date, weekday(receive_date))
    counts_writer = (
        to_frame(
            classified_df.filter(is_on_time | is_late),
            week_start.alias("week_start"),
            "reason",
        )
        .groupBy(*_WEEK_KEYS)
        .agg(
            count_if(is_on_time).alias("num_reports"),
            count_if(is_on_time & (col("severity") == "Severe")).alias(
                "num_severe_reports"
            ),
            count_if(is_late).alias("num_late"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(change_log_sink(store, WEEKLY_COUNTS, _WEEK_KEYS))
    )
    return [
        start(counts_writer, store, WEEKLY_COUNTS, settings),
        start_appending(
            classified_df.filter(~is_on_time),
            store,
            LATE_AND_REJECTED_REPORTS,
            settings,
        ),
    ]


def weekly_counts(store: FolderStore) -> DataFrame:
    """Read the counts published so far by :func:`start_weekly_counts`."""
    return read_current_rows(store, WEEKLY_COUNTS, _WEEK_KEYS)

"""Submission timeliness and case escalations in follow-up reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    datediff,
    expr,
    lit,
    struct,
    try_divide,
)

from medsift.functions.reports import SERIOUSNESS_POINTS, parse_date

# Standard deadline for expedited submission of a serious report.
EXPEDITED_DAYS = 15

DELAY_PERCENTILES = {"median_delay_days": 50, "p90_delay_days": 90}


def compute_timeliness(
    feed: DataFrame, deadline_days: int = EXPEDITED_DAYS
) -> DataFrame:
    """Compute receipt-to-delivery delays and overdue severe submissions per manufacturer.

    A submission is keyed by report id, manufacturer and a valid receipt date. Its delay is based on
    the first arrival, so resending does not make it late. Submissions that arrived before their
    receipt date are excluded. Percentiles are exact and come from a histogram of delays in days.
    """
    submissions = (
        feed.filter("report_id IS NOT NULL")
        .groupBy(
            "manufacturer", "report_id", parse_date("receive_date").alias("received_on")
        )
        .agg(
            expr("min(date(arrived_at)) AS arrived_on"),
            expr("bool_or(serious <=> 'Yes') AS is_severe"),
        )
    )
    manufacturer_window = Window.partitionBy("manufacturer")
    delay_histogram = (
        submissions.withColumn("delay", datediff("arrived_on", "received_on"))
        .filter("delay >= 0")
        .groupBy("manufacturer", "delay")
        .agg(count("*").alias("n"), count_if("is_severe").alias("severe"))
        .withColumn("so_far", F.sum("n").over(manufacturer_window.orderBy("delay")))
        .withColumn("total", F.sum("n").over(manufacturer_window))
    )
    percentiles = (
        expr(f"min(delay) FILTER (WHERE 100 * so_far >= {percent} * total) AS {name}")
        for name, percent in DELAY_PERCENTILES.items()
    )
    return (
        delay_histogram.groupBy("manufacturer")
        .agg(
            F.sum("n").alias("num_submissions"),
            *percentiles,
            F.sum("severe").alias("num_severe"),
            expr(f"sum(if(delay > {deadline_days}, severe, 0)) AS num_severe_overdue"),
        )
        .withColumn("overdue_share", try_divide("num_severe_overdue", "num_severe"))
    )


def find_escalations(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Find cases where a follow-up in the feed flags an outcome that no earlier version had.

    History and feed versions are ordered by valid receipt date, nulls first, then by arrival,
    history first. A follow-up is a feed version that comes after the case's first version and
    after all of its history versions. Returns one row per case and ``new_outcome``, with the
    arrival id of the first version that flags it. Rows are partially aggregated by case map-side.
    """
    flags = list(SERIOUSNESS_POINTS)
    history_versions = history.withColumn("arrival_id", lit(None).cast("long"))
    sort_key = struct(parse_date("receive_date").alias("received_on"), "arrival_id")
    return (
        history_versions.unionByName(feed.select(*history_versions.columns))
        .filter("report_id IS NOT NULL")
        .withColumn("place", sort_key)
        .groupBy("report_id")
        .agg(
            expr(
                "ifnull(max(place) FILTER (WHERE arrival_id IS NULL), min(place)) AS known"
            ),
            *(expr(f"min(place) FILTER (WHERE {flag}) AS {flag}") for flag in flags),
        )
        .unpivot(["report_id", "known"], flags, "new_outcome", "first_flagged")
        .filter("first_flagged > known")
        .select("report_id", "new_outcome", "first_flagged.arrival_id")
    )

"""Build the summary tabulation of cases that a manufacturer files for each reporting period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr

from medsift.functions.reports import distinct_reactions, parse_date
from medsift.sources.store import Store

PERIODIC_SUMMARY = "periodic_safety_summary"

_GROUP_COLUMNS = ("manufacturer", "drug_name", "reaction")


def run_summary(
    reports: DataFrame, store: Store, start_date: date, end_date: date
) -> None:
    """Overwrite ``PERIODIC_SUMMARY`` with the summary for an inclusive date range."""
    store.save(PERIODIC_SUMMARY, build_periodic_summary(reports, start_date, end_date))


def build_periodic_summary(
    reports: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count severe and non-severe cases by manufacturer, drug and reaction.

    Returns counts for the period and cumulative counts through ``end_date``. Within a group, a case
    takes the date of its earliest row and is severe if any of its rows is. Rows without an id or a
    valid date are dropped, and duplicates do not affect the result.
    """
    if start_date > end_date:
        raise ValueError(
            f"The period ends on {end_date}, before it begins on {start_date}."
        )
    is_severe = col("is_severe")
    in_period = col("received_on") >= start_date
    return (
        reports.withColumn("received_on", parse_date("receive_date"))
        .filter(col("report_id").isNotNull() & (col("received_on") <= end_date))
        .withColumn("drug_name", col("suspect_drug"))
        .withColumn("reaction", explode(distinct_reactions()))
        .groupBy(*_GROUP_COLUMNS, "report_id")
        .agg(
            F.min("received_on").alias("received_on"),
            expr("bool_or(serious <=> 'Yes') is_severe"),
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            count_if(in_period & is_severe).alias("period_severe"),
            count_if(in_period & ~is_severe).alias("period_non_severe"),
            count_if(is_severe).alias("cumulative_severe"),
            count_if(~is_severe).alias("cumulative_non_severe"),
            F.min("received_on").alias("first_received"),
        )
    )

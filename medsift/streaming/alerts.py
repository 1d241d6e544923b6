"""Streaming alerts that compare incoming drug-event pairs with historical reports.

The history is aggregated to one row per pair when a job first starts and is not read again. Each
micro-batch is reduced per pair before joining that table to avoid skew from hot keys. The table is
first filtered to the pairs in the batch, so a small batch does not shuffle the whole table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, row_number
from pyspark.sql.streaming import StreamingQuery

from medsift.functions.reports import all_not_null
from medsift.operators.frame import to_frame
from medsift.operators.tallies import (
    MIN_REPORTS,
    PAIR,
    tally_aggregates,
    measure_columns,
    merge_aggregates,
    compute_tallies,
)
from medsift.sources.store import FolderStore
from medsift.streaming.runner import (
    LIVE,
    StreamSettings,
    append_once,
    is_batch_applied,
    check_arrival_order,
    start,
    union_with_stored,
)
from medsift.workspace import cached

NEW_PAIR_ALERTS = "new_pair_alerts"
SUPPORT_ALERTS = "support_alerts"

_KNOWN_PAIRS = "known_pairs"
_PAIR_SUPPORT = "pair_support"
_SUPPORT_TALLIES = ("history_reports", "num_reports", "score_sum")


def start_new_pair_alerts(
    history: DataFrame,
    arrivals: DataFrame,
    store: FolderStore,
    settings: StreamSettings = LIVE,
) -> StreamingQuery:
    """Upsert one alert into ``NEW_PAIR_ALERTS`` for each incoming pair absent from the history."""
    if _KNOWN_PAIRS not in store:
        store.save(_KNOWN_PAIRS, to_frame(history).select(*PAIR).dropna().distinct())
    count_cols = ("num_reports", "num_severe_reports")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(store, NEW_PAIR_ALERTS, batch_id):
            return
        first_seen_aggs = (
            F.min("first_arrival_id").alias("first_arrival_id"),
            min_by("first_report_id", "first_arrival_id").alias("first_report_id"),
        )
        first_seen_cols = {
            "first_arrival_id": batch_df.arrival_id,
            "first_report_id": batch_df.report_id,
        }
        batch_pairs_df = (
            batch_df.withColumns(first_seen_cols)
            .groupBy(*PAIR)
            .agg(*first_seen_aggs, *tally_aggregates(*count_cols))
        )
        with cached(batch_pairs_df):
            known_pairs_df = _filter_to_batch_pairs(
                batch_pairs_df, store.load(_KNOWN_PAIRS)
            )
            alerts_df = union_with_stored(
                store,
                NEW_PAIR_ALERTS,
                batch_pairs_df.join(known_pairs_df, list(PAIR), "anti"),
            )
            alerts_df = alerts_df.groupBy(*PAIR).agg(
                *first_seen_aggs, *merge_aggregates(*count_cols)
            )
            store.save(NEW_PAIR_ALERTS, alerts_df, {"batch_id": batch_id})

    stream_df = to_frame(arrivals, "arrival_id").filter(all_not_null(*PAIR))
    stream_df = stream_df.select(*PAIR, "arrival_id", "report_id", "severity")
    return start(
        stream_df.writeStream.foreachBatch(process_batch),
        store,
        NEW_PAIR_ALERTS,
        settings,
    )


def start_support_alerts(
    history: DataFrame,
    arrivals: DataFrame,
    store: FolderStore,
    settings: StreamSettings = LIVE,
) -> StreamingQuery:
    """Append to ``SUPPORT_ALERTS`` when a pair's report count first exceeds ``MIN_REPORTS``.

    Micro-batches must arrive in ``arrival_id`` order; otherwise the stream stops, since stored
    alerts might reference the wrong report. The job's state is an append-only table of the reports
    counted towards the threshold, so a pair's state stops growing once it triggers an alert.
    """
    has_required_fields = all_not_null("report_id", *PAIR)
    if _PAIR_SUPPORT not in store:
        initial_support_df = compute_tallies(
            to_frame(history).filter(has_required_fields), *PAIR
        ).selectExpr(
            *PAIR, "num_reports AS history_reports", "num_reports", "score_sum"
        )
        store.save(_PAIR_SUPPORT, initial_support_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(store, _PAIR_SUPPORT, batch_id):
            return
        with cached(batch_df), cached(
            _accumulate_until_threshold(batch_df, store.load(_PAIR_SUPPORT))
        ) as running_totals_df:
            max_arrival_id = check_arrival_order(store, _PAIR_SUPPORT, batch_df)
            alerts_df = (
                running_totals_df.filter(col("num_reports") > MIN_REPORTS)
                .withColumn("num_rows", col("num_reports"))
                .select(
                    *PAIR,
                    "history_reports",
                    "arrival_id",
                    "report_id",
                    *measure_columns("mean_severity", "signal_score"),
                )
            )
            support_increments_df = running_totals_df.selectExpr(
                *PAIR,
                "0L AS history_reports",
                "1L AS num_reports",
                "seriousness_score AS score_sum",
            )
            # Write alerts before state: if the job fails in between, the retry yields the same alerts.
            append_once(store, SUPPORT_ALERTS, alerts_df, batch_id)
            append_once(
                store,
                _PAIR_SUPPORT,
                support_increments_df,
                batch_id,
                squeeze=_sum_support_by_pair,
                arrival_id=max_arrival_id,
            )

    stream_df = to_frame(arrivals, "arrival_id").filter(has_required_fields)
    stream_df = stream_df.select(*PAIR, "arrival_id", "report_id", "seriousness_score")
    return start(
        stream_df.writeStream.foreachBatch(process_batch),
        store,
        SUPPORT_ALERTS,
        settings,
    )


def _filter_to_batch_pairs(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    return stored_df.join(batch_df.select(*PAIR).distinct(), list(PAIR), "semi")


def _sum_support_by_pair(support: DataFrame) -> DataFrame:
    return support.groupBy(*PAIR).agg(*merge_aggregates(*_SUPPORT_TALLIES))


def _accumulate_until_threshold(batch_df: DataFrame, support: DataFrame) -> DataFrame:
    """Return batch rows with per-pair running totals, through the row that crosses the threshold."""
    threshold = MIN_REPORTS + 1
    pair_window = Window.partitionBy(*PAIR).orderBy("arrival_id")
    prior_totals_df = _sum_support_by_pair(_filter_to_batch_pairs(batch_df, support))
    return (
        batch_df.withColumn("position", row_number().over(pair_window))
        # Later rows cannot trigger the alert; Spark applies this limit per task, before the shuffle.
        .filter(col("position") <= threshold)
        .join(prior_totals_df, list(PAIR), "left")
        .fillna(0, _SUPPORT_TALLIES)
        .withColumn("num_reports", col("num_reports") + col("position"))
        .withColumn(
            "score_sum", col("score_sum") + F.sum("seriousness_score").over(pair_window)
        )
        .filter(col("num_reports") <= threshold)
    )

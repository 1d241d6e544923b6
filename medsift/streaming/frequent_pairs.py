"""Approximate the most frequent drug-event pairs in a stream with a fixed number of counters.

This implements the mergeable Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012):
add a micro-batch's exact counts to the k counters, then subtract the (k+1)-th largest from each.
A counter never overestimates, and after N rows it underestimates by at most N/(k+1), regardless of
input order.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nth_value
from pyspark.sql.streaming import StreamingQuery

from medsift.functions.reports import all_not_null
from medsift.operators.frame import to_frame
from medsift.operators.tallies import PAIR
from medsift.sources.store import FolderStore
from medsift.streaming.runner import (
    LIVE,
    StreamSettings,
    is_batch_applied,
    start,
    union_with_stored,
)
from medsift.workspace import cached

FREQUENT_PAIRS = "frequent_pairs"
PAIR_COUNTERS = "frequent_pair_counters"

TOLERANCE = 0.001


def start_frequent_pairs(
    arrivals: DataFrame,
    store: FolderStore,
    settings: StreamSettings = LIVE,
    tolerance: float = TOLERANCE,
) -> StreamingQuery:
    """Maintain ``FREQUENT_PAIRS`` with a count error of at most ``tolerance`` * N.

    It includes every pair whose true count exceeds twice that bound, and none below the bound.
    """
    capacity = math.ceil(1 / tolerance)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(store, PAIR_COUNTERS, batch_id):
            with cached(
                batch_df.groupBy(*PAIR).agg(F.count("*").alias("approx_reports"))
            ) as deltas_df:
                (batch_total,) = deltas_df.selectExpr(
                    "ifnull(sum(approx_reports), 0)"
                ).first()
                total = store.note(PAIR_COUNTERS).get("total_reports", 0) + batch_total
                counters_df = _prune_counters(
                    union_with_stored(store, PAIR_COUNTERS, deltas_df), capacity
                )
                store.save(
                    PAIR_COUNTERS,
                    counters_df,
                    {"batch_id": batch_id, "total_reports": total},
                )
        total = store.note(PAIR_COUNTERS)["total_reports"]
        frequent_df = store.load(PAIR_COUNTERS).filter(
            col("approx_reports") >= tolerance * total
        )
        store.save(
            FREQUENT_PAIRS, frequent_df.selectExpr("*", f"{total}L AS total_reports")
        )

    pairs_df = to_frame(arrivals).filter(all_not_null("report_id", *PAIR)).select(*PAIR)
    return start(
        pairs_df.writeStream.foreachBatch(process_batch),
        store,
        FREQUENT_PAIRS,
        settings,
    )


def _prune_counters(counters_df: DataFrame, capacity: int) -> DataFrame:
    """Merge counters by pair, then decrement them so that at most ``capacity`` remain."""
    count = col("approx_reports")
    merged_df = counters_df.groupBy(*PAIR).agg(F.sum(count).alias("approx_reports"))
    top_df = merged_df.orderBy(count.desc()).limit(capacity + 1)
    full_window = Window.orderBy(count.desc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = coalesce(nth_value(count, capacity + 1).over(full_window), lit(0))
    return top_df.withColumn("approx_reports", count - decrement).filter(count > 0)

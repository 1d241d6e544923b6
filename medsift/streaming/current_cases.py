"""Manufacturer risk over the latest version of each case, where follow-ups replace earlier reports.

Each micro-batch is deduplicated to the latest version per case and joined to the stored versions of
those cases. Each newer version is appended together with the one it replaces, which is enough to
retract the case from one manufacturer's totals and add it to another's.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from medsift.operators.frame import to_frame
from medsift.operators.tallies import measure_columns, merge_aggregates
from medsift.operators.versions import latest_versions
from medsift.sources.store import FolderStore
from medsift.streaming.runner import (
    LIVE,
    StreamSettings,
    append_once,
    is_batch_applied,
    start,
    union_with_stored,
)
from medsift.workspace import cached

CURRENT_RISK = "current_risk_by_manufacturer"

_COUNTED_VERSIONS = "counted_case_versions"


def start_current_risk(
    arrivals: DataFrame, store: FolderStore, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Maintain ``CURRENT_RISK``, counting only each case's row with the highest ``arrival_id``."""

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        if is_batch_applied(store, CURRENT_RISK, batch_id):
            return
        with cached(_get_latest_by_arrival(versions)) as incoming_df:
            upserts_df = _find_upserts(incoming_df, store).withColumn(
                "batch_id", lit(batch_id).cast("long")
            )
            append_once(
                store,
                _COUNTED_VERSIONS,
                upserts_df,
                batch_id,
                squeeze=_get_latest_by_arrival,
            )
        # Derive the totals from the stored upserts, so a crash between the writes loses no data.
        deltas_df = (
            store.load(_COUNTED_VERSIONS, last_parts=1)
            .filter(col("batch_id") == batch_id)
            .selectExpr("stack(2, version, 1L, replaced, -1L) AS (each, num_reports)")
            .filter("each IS NOT NULL")
            .selectExpr(
                "each.manufacturer",
                "num_reports",
                "num_reports * each.score AS score_sum",
            )
        )
        totals_df = (
            union_with_stored(store, CURRENT_RISK, deltas_df)
            .groupBy("manufacturer")
            .agg(*merge_aggregates("num_reports", "score_sum"))
            .filter("num_reports > 0")
            .withColumn("num_rows", col("num_reports"))
            .select(*deltas_df.columns, *measure_columns("mean_severity", "risk_score"))
        )
        store.save(CURRENT_RISK, totals_df, {"batch_id": batch_id})

    versions = to_frame(arrivals, "arrival_id").selectExpr(
        "report_id",
        "struct(arrival_id, manufacturer, seriousness_score AS score) AS version",
    )
    return start(
        versions.writeStream.foreachBatch(process_batch), store, CURRENT_RISK, settings
    )


def current_risk(store: FolderStore) -> DataFrame:
    """Read the latest risk per manufacturer published by :func:`start_current_risk`."""
    return store.load(CURRENT_RISK).drop("score_sum")


def _get_latest_by_arrival(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, ["version.arrival_id"])


def _find_upserts(incoming_df: DataFrame, store: FolderStore) -> DataFrame:
    """Return new cases and newer versions, with any superseded version in ``replaced``."""
    stored_df = union_with_stored(store, _COUNTED_VERSIONS, incoming_df.limit(0))
    current_df = _get_latest_by_arrival(
        stored_df.join(incoming_df.select("report_id"), "report_id", "semi")
    )
    return incoming_df.join(
        current_df.toDF("report_id", "replaced"), "report_id", "left"
    ).filter("replaced IS NULL OR version.arrival_id > replaced.arrival_id")

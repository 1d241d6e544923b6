"""Version history (SCD Type 2) of streamed cases, with validity intervals and changed columns.

A row starts a new version if it is the first for its ID or differs from that ID's previous row.
The stored table is a change log: each micro-batch appends its new versions, plus updated rows for
existing versions that it closes or redelivers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    lead,
    lit,
    row_number,
    shiftright,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from medsift.operators.versions import latest_versions
from medsift.schema import REPORT_COLUMNS
from medsift.sources.store import FolderStore
from medsift.streaming.runner import (
    LIVE,
    StreamSettings,
    append_once,
    read_current_rows,
    is_batch_applied,
    check_arrival_order,
    start,
    union_with_stored,
)
from medsift.workspace import cached

AUDIT_TRAIL = "case_audit_trail"

_VERSION_KEY = ("report_id", "version_no")


def start_audit_trail(
    arrivals: DataFrame, store: FolderStore, settings: StreamSettings = LIVE
) -> StreamingQuery:
    """Maintain ``AUDIT_TRAIL``. The stream fails if a batch is out of ``arrival_id`` order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(store, AUDIT_TRAIL, batch_id):
            return
        with cached(batch_df):
            max_arrival_id = check_arrival_order(store, AUDIT_TRAIL, batch_df)
            stored_df = union_with_stored(store, AUDIT_TRAIL, batch_df.limit(0))
            matched_df = stored_df.join(
                batch_df.select("report_id").distinct(), "report_id", "semi"
            )
            current_df = latest_versions(matched_df, ["version_no", "num_deliveries"])
            # Deduplicate within arrival_id buckets first to spread a hot report_id across tasks.
            deduped_df = _merge_consecutive_duplicates(
                batch_df, shiftright("arrival_id", 16)
            )
            versions_df = _link_versions(
                _merge_consecutive_duplicates(deduped_df.unionByName(current_df))
            )
            changes_df = versions_df.withColumn("batch_id", lit(batch_id).cast("long"))
            append_once(
                store, AUDIT_TRAIL, changes_df, batch_id, arrival_id=max_arrival_id
            )

    reports_df = arrivals.filter("report_id IS NOT NULL").selectExpr(
        *REPORT_COLUMNS,
        "arrival_id",
        "arrived_at AS valid_from",
        "1L AS num_deliveries",
        "int(NULL) AS version_no",
        "string(NULL) AS changed_columns",
    )
    return start(
        reports_df.writeStream.foreachBatch(process_batch), store, AUDIT_TRAIL, settings
    )


def audit_trail(store: FolderStore) -> DataFrame:
    """Return each version's validity interval, drug, event, delivery count and changed columns."""
    return case_versions(store).selectExpr(
        *_VERSION_KEY,
        "arrival_id",
        "valid_from",
        "valid_to",
        "suspect_drug AS drug_name",
        "primary_reaction AS adverse_event",
        "num_deliveries",
        "changed_columns",
    )


def case_versions(store: FolderStore) -> DataFrame:
    """Return every case version with all report columns, for point-in-time queries."""
    return read_current_rows(store, AUDIT_TRAIL, _VERSION_KEY)


def _merge_consecutive_duplicates(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Collapse a case's consecutive duplicates into the first row, summing ``num_deliveries``."""
    case_window = Window.partitionBy("report_id", *partition_cols)
    arrival_window = case_window.orderBy("arrival_id")
    payload = struct(*REPORT_COLUMNS)
    deliveries = col("num_deliveries")
    remaining = (
        F.sum(deliveries).over(case_window)
        - F.sum(deliveries).over(arrival_window)
        + deliveries
    )
    is_duplicate = payload.eqNullSafe(lag(payload).over(arrival_window))
    return (
        df.withColumns({"repeats": is_duplicate, "to_come": remaining})
        .filter("NOT repeats")
        .withColumn(
            "num_deliveries",
            col("to_come") - lead("to_come", 1, 0).over(arrival_window),
        )
        .select(*df.columns)
    )


def _link_versions(versions_df: DataFrame) -> DataFrame:
    """Continue the stored version numbering and derive ``valid_to`` and ``changed_columns``."""
    arrival_window = Window.partitionBy("report_id").orderBy("arrival_id")
    first_version_no = coalesce(first("version_no").over(arrival_window), lit(1))
    diff_sql = ", ".join(
        f"if({name} <=> before.{name}, NULL, '{name}')" for name in REPORT_COLUMNS
    )
    return (
        versions_df.withColumn(
            "before", lag(struct(*REPORT_COLUMNS)).over(arrival_window)
        )
        .withColumn("valid_to", lead("valid_from").over(arrival_window))
        .withColumn(
            "version_no", first_version_no + row_number().over(arrival_window) - 1
        )
        .withColumn(
            "changed_columns",
            expr(f"if(before IS NULL, changed_columns, concat_ws(',', {diff_sql}))"),
        )
        .drop("before")
    )

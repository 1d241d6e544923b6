"""Merge-on-read table holding the current version of every case.

A merge appends only new and superseding versions, each with the merge number of the version it
replaces, and :func:`current_cases` filters out the replaced ones. This avoids rewriting a large
table for a small feed; compaction runs only once replaced versions exceed ``MAX_REPLACED_SHARE``.

Most cases have one version. A ``Sieve`` pre-filter lets them skip deduplication, so full rows are
sorted and shuffled only for ids with multiple versions, at the cost of extra scans of the inputs.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from medsift.functions.reports import seriousness_score, parse_date
from medsift.operators.sieve import Sieve
from medsift.operators.versions import latest_versions
from medsift.schema import REPORT_COLUMNS
from medsift.session import run_concurrently
from medsift.sources.store import FolderStore

log = logging.getLogger(__name__)

CASE_VERSIONS = "case_versions"
REPORTS_WITHOUT_ID = "reports_without_id"

MAX_REPLACED_SHARE = 0.1

# The version that sorts highest on these columns is kept. Nulls sort lowest, so valid dates take
# precedence over invalid ones, and feed rows over history rows, which have no arrival_id.
PRECEDENCE_COLUMNS = (
    "received_on",
    "arrival_id",
    "seriousness_score",
    "suspect_drug",
    "primary_reaction",
)

_NULL_REPLACES_EXPR = "int(NULL) AS replaces"


def has_cases(store: FolderStore) -> bool:
    """Return whether :func:`load_cases` has completed."""
    return CASE_VERSIONS in store and REPORTS_WITHOUT_ID in store


def load_cases(history: DataFrame, store: FolderStore) -> None:
    """Initialize the table from the history. Rows with a null id go to ``REPORTS_WITHOUT_ID``."""
    versions = to_case_versions(history, lit(None).cast("bigint"))
    with_id = versions.filter("report_id IS NOT NULL")
    duplicate_filter = Sieve.of_repeated(with_id, "report_id")
    latest = latest_versions(
        duplicate_filter.caught(with_id, "report_id"), PRECEDENCE_COLUMNS
    )
    cases = duplicate_filter.passed(with_id, "report_id").union(latest)
    cases = cases.selectExpr("*", "0 AS merge_no", _NULL_REPLACES_EXPR)
    save_tasks = [
        partial(store.save, CASE_VERSIONS, cases, {"merge_no": 0}),
        partial(store.save, REPORTS_WITHOUT_ID, versions.filter("report_id IS NULL")),
    ]
    run_concurrently(store.spark, save_tasks)


def merge_cases(feed: DataFrame, store: FolderStore) -> int:
    """Upsert the feed idempotently and return the number of inserted or updated cases.

    Only the id and ``PRECEDENCE_COLUMNS`` of stored reports are read for the comparison.
    """
    versions = to_case_versions(feed, col("arrival_id"))
    saved_arrival_ids = store.load(REPORTS_WITHOUT_ID).select("arrival_id")
    without_id = versions.filter("report_id IS NULL").join(
        saved_arrival_ids, "arrival_id", "anti"
    )

    merge_no = store.note(CASE_VERSIONS)["merge_no"] + 1
    with_id = versions.filter("report_id IS NOT NULL")
    target = store.load(CASE_VERSIONS)
    ids = with_id.select("report_id").union(target.select("report_id"))
    duplicate_filter = Sieve.of_repeated(ids, "report_id")
    new_cases = duplicate_filter.passed(with_id, "report_id")
    current_versions = _drop_replaced_versions(
        duplicate_filter.caught(target, "report_id"), target
    ).select(
        "report_id",
        struct(*PRECEDENCE_COLUMNS).alias("standing"),
        col("merge_no").alias("replaces"),
    )
    upserts = (
        latest_versions(
            duplicate_filter.caught(with_id, "report_id"), PRECEDENCE_COLUMNS
        )
        .join(current_versions, "report_id", "left")
        .filter(
            col("standing").isNull() | (struct(*PRECEDENCE_COLUMNS) > col("standing"))
        )
        .select(*versions.columns, lit(merge_no).alias("merge_no"), "replaces")
        .union(
            new_cases.selectExpr("*", f"{merge_no} AS merge_no", _NULL_REPLACES_EXPR)
        )
    )
    append_tasks = [
        partial(store.append, CASE_VERSIONS, upserts, {"merge_no": merge_no}),
        partial(store.append, REPORTS_WITHOUT_ID, without_id.select(*versions.columns)),
    ]
    run_concurrently(store.spark, append_tasks)

    count_exprs = ("count(*)", "count(replaces)", f"count_if(merge_no = {merge_no})")
    num_stored, num_replaced, num_changed = (
        store.load(CASE_VERSIONS).selectExpr(*count_exprs).first()
    )
    log.info("merge %d changed %d cases", merge_no, num_changed)
    if num_replaced > MAX_REPLACED_SHARE * num_stored:
        compact_cases(store)
    return num_changed


def current_cases(store: FolderStore) -> DataFrame:
    """Return one row per case: report columns, parsed date, seriousness score and arrival id."""
    return _read_current_versions(store).drop("merge_no")


def compact_cases(store: FolderStore) -> None:
    """Rewrite the table without its replaced versions."""
    cases = _read_current_versions(store).selectExpr("*", _NULL_REPLACES_EXPR)
    store.save(CASE_VERSIONS, cases, store.note(CASE_VERSIONS))


def to_case_versions(reports: DataFrame, arrival_id: Column) -> DataFrame:
    """Select the report columns and derive the remaining ``PRECEDENCE_COLUMNS``."""
    return reports.select(
        *REPORT_COLUMNS,
        parse_date("receive_date").alias("received_on"),
        seriousness_score().alias("seriousness_score"),
        arrival_id.alias("arrival_id"),
    )


def _read_current_versions(store: FolderStore) -> DataFrame:
    stored_versions = store.load(CASE_VERSIONS)
    updated_filter = Sieve.of(
        stored_versions.filter("replaces IS NOT NULL"), "report_id"
    )
    latest = _drop_replaced_versions(
        updated_filter.caught(stored_versions, "report_id"), stored_versions
    )
    return (
        updated_filter.passed(stored_versions, "report_id")
        .unionByName(latest)
        .drop("replaces")
    )


def _drop_replaced_versions(
    versions: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    replaced_keys = stored_versions.filter("replaces IS NOT NULL").selectExpr(
        "report_id", "replaces AS merge_no"
    )
    return versions.join(replaced_keys, ["report_id", "merge_no"], "anti")

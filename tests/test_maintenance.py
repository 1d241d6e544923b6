"""Test incremental updates to the case table, pair scores and monthly archive."""

from pathlib import Path

import pytest

from medsift.jobs import case_table
from medsift.jobs.case_table import (
    CASE_VERSIONS,
    REPORTS_WITHOUT_ID,
    current_cases,
    load_cases,
    merge_cases,
)
from medsift.jobs.monthly_archive import summarize_archive, backfill, create_archive
from medsift.jobs.signal_refresh import PAIR_SCORES, merge_load, initialize_scores
from medsift.operators.versions import latest_versions
from medsift.schema import REPORT_COLUMNS
from tests.support import assert_rows, make_feed, report, reports


def test_merge_upserts_only_newer_versions_and_is_idempotent(spark, store):
    existing_rows = [
        report(key, "old", receive_date="2021-05-05") for key in (1, 2, 3, None)
    ]
    dates = {1: "2021-05-05", 2: "2021-05-04", 3: "2021-13-01", 4: None, None: None}
    feed_df = make_feed(
        spark, [report(key, "new", receive_date=day) for key, day in dates.items()]
    )
    load_cases(reports(spark, existing_rows), store)
    assert [merge_cases(feed_df, store) for _ in range(2)] == [2, 0]
    cases_df = current_cases(store)
    assert set(REPORT_COLUMNS) < set(cases_df.columns)
    expected = [("1", "new"), ("2", "old"), ("3", "old"), ("4", "new")]
    assert_rows(cases_df.select("report_id", "suspect_drug"), expected)
    assert_rows(
        store.load(REPORTS_WITHOUT_ID).select("suspect_drug"), [("old",), ("new",)]
    )


def test_only_reports_with_multiple_versions_are_ranked(spark, store, monkeypatch):
    ranked_counts = []

    def spy_latest_versions(versions, precedence):
        ranked_counts.append(versions.count())
        return latest_versions(versions, precedence)

    monkeypatch.setattr(case_table, "latest_versions", spy_latest_versions)
    load_cases(reports(spark, [report(0, "B"), *map(report, range(500))]), store)
    feed_df = make_feed(
        spark, [report(report_id, "C") for report_id in range(497, 700)]
    )
    assert merge_cases(feed_df, store) == 203
    assert ranked_counts == [2, 3]
    result_df = current_cases(store).groupBy("suspect_drug").count()
    assert_rows(result_df, [("A", 496), ("B", 1), ("C", 203)])


def test_insert_only_merge_does_not_rewrite_existing_files(spark, store):
    load_cases(reports(spark, [report(1)]), store)
    initial_locations = store.locations(CASE_VERSIONS)
    merge_cases(make_feed(spark, [report(2)]), store)
    assert store.locations(CASE_VERSIONS)[:1] == initial_locations
    assert current_cases(store).count() == 2


def test_superseded_versions_are_filtered_on_read_until_compaction(spark, store):
    load_cases(
        reports(spark, [report(report_id, "v0") for report_id in range(20)]), store
    )
    row_counts = []
    for version in range(1, 5):
        merge_cases(
            make_feed(spark, [report(0, f"v{version}", arrival_id=version)]), store
        )
        row_counts.append(store.load(CASE_VERSIONS).count())
        result_df = current_cases(store).groupBy("suspect_drug").count()
        assert_rows(result_df, [("v0", 19), (f"v{version}", 1)])
    assert row_counts == [21, 22, 20, 21]


def test_merge_load_is_idempotent_per_load_id(spark, store):
    initialize_scores(reports(spark, [report(1, is_fatal=True), report(None)]), store)
    load_df = reports(spark, [report(2), report(3, event=None)])
    applied = [
        merge_load(load_df, store, load_id)
        for load_id in ("monday", "tuesday", "monday")
    ]
    assert applied == [True, True, False]
    scores_df = store.load(PAIR_SCORES)
    scores_df = scores_df.select(
        "adverse_event", "num_reports", "added_reports", "mean_severity"
    )
    assert_rows(scores_df, [("x", 3, 2, 1.0), (None, 2, 2, 0.0)])


def test_backfill_appends_files_only_to_affected_month_partitions(spark, tmp_path):
    def get_file_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    archive = str(tmp_path / "archive")
    january_row = report(1, receive_date="2020-01-31", patient_age_years=float("nan"))
    existing_df = reports(
        spark, [january_row, january_row, report(2, receive_date="2020-02-01")]
    )
    create_archive(existing_df, archive)
    with pytest.raises(FileExistsError):
        create_archive(existing_df, archive)
    mtimes_before = get_file_mtimes()
    late_rows = [
        january_row,
        report(3, receive_date="2020-02-02"),
        report(4),
        report(4),
    ]
    backfill(reports(spark, late_rows), archive, "late")
    mtimes_after = get_file_mtimes()
    backfill(reports(spark, late_rows), archive, "again")

    assert (
        mtimes_before.items() < mtimes_after.items()
        and get_file_mtimes() == mtimes_after
    )
    affected_partitions = {
        path.parents[1].name for path in mtimes_after.keys() - mtimes_before.keys()
    }
    assert affected_partitions == {"archive_month=2020-02", "archive_month=unknown"}
    summary_df = summarize_archive(spark, archive).select(
        "archive_month", "rows_before", "rows_added"
    )
    assert_rows(summary_df, [("2020-01", 2, 0), ("2020-02", 1, 1), ("unknown", 0, 1)])

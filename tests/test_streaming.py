"""Tests for streaming jobs under different micro-batch sizes, restarts and failures."""

import logging
import random
from collections import Counter
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from medsift.jobs.drills import OfflineStore
from medsift.plans import sql_statements
from medsift.plans.streams.queries import approx_frequent_pairs
from medsift.sources.store import FolderStore
from medsift.sources.tables import read_feed, read_feed_stream, history
from medsift.streaming import alerts, archive, audit_trail, intake, runner
from medsift.streaming.current_cases import CURRENT_RISK, start_current_risk
from medsift.streaming.frequent_pairs import (
    FREQUENT_PAIRS,
    PAIR_COUNTERS,
    start_frequent_pairs,
)
from medsift.streaming.indicators import watch_folder
from medsift.streaming.monitors import MONITORS
from medsift.streaming.replay import Replay, catch_up, replay
from medsift.streaming.runner import CATCH_UP
from tests.support import (
    assert_rows,
    make_feed,
    report,
    reports,
    run_sql,
    to_tuples,
    write_csv,
)

# Maps each monitor to the name of its reference SQL statement.
STATEMENTS = {
    "running_indicators": "stacked_running_indicators",
    "batch_indicators": "stream_batch_indicators",
    "report_archive": "stream_report_archive",
    "age_group_history": "stream_age_group_history",
    "current_risk": "stream_current_version_risk",
    "case_audit_trail": "stream_case_audit_trail",
    "manufacturer_windows": "stream_manufacturer_windows",
    "weekly_drug_counts": "stream_weekly_drug_counts",
    "new_pair_alerts": "stream_new_pair_alerts",
    "support_alerts": "stream_support_alerts",
}


class CrashingStore(FolderStore):
    """Store that fails right after publishing, so Spark replays an already written micro-batch."""

    def _publish(self, *args, **kwargs):
        super()._publish(*args, **kwargs)
        raise OSError("crashed after publishing")


def crash_before_commit(run, job):
    """Run a job on the available input, failing between the batch write and checkpoint commit."""
    crashing_store = CrashingStore(run.store.spark, run.store.root)
    with pytest.raises(StreamingQueryException, match="crashed after publishing"):
        catch_up(run.arrivals, job, crashing_store)


def lose_the_commit(run, job):
    """Run a job, then delete its new commit log entries to simulate a crash before the commit.

    Spark's built-in file sink cannot be made to fail at that point.
    """
    previous_commits = set(Path(run.store.root).glob("_checkpoints/*/commits/*"))
    run.catch_up(job)
    new_commits = (
        set(Path(run.store.root).glob("_checkpoints/*/commits/*")) - previous_commits
    )
    assert new_commits
    for commit in new_commits:
        commit.unlink()


@pytest.mark.parametrize("name", STATEMENTS)
def test_output_is_exactly_once_after_crash_between_write_and_commit(
    spark, data_dirs, name
):
    data_dir = data_dirs["odd"]
    monitor = MONITORS[name]
    job = partial(monitor.start, history(spark, data_dir))
    simulate_crash = (
        lose_the_commit if name == "report_archive" else crash_before_commit
    )
    by_arrival = name in ("support_alerts", "case_audit_trail")
    offset = col("arrival_id" if by_arrival else "chunk_id")
    first_cutoff, second_cutoff = (3 * 10**11, 7 * 10**11) if by_arrival else (0, 9)
    run = Replay(read_feed(spark, data_dir))

    run.deliver(offset <= first_cutoff)
    run.catch_up(job)
    run.deliver((offset > first_cutoff) & (offset <= second_cutoff))
    simulate_crash(run, job)
    run.deliver(offset > second_cutoff)
    run.catch_up(job)

    expected = run_sql(sql_statements()[STATEMENTS[name]], data_dir)
    assert_rows(monitor.result(run.store), to_tuples(expected))


def test_growing_feed_is_streamed_in_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("medsift.sources.tables.BYTES_PER_TASK_AND_BATCH", 1)
    writer = make_feed(spark, [report(1), report(2)]).coalesce(1).write.mode("append")
    store = None
    for _ in range(2):
        writer.parquet(str(tmp_path / "report_feed.parquet"))
        writer.parquet(str(tmp_path / "report_feed.parquet"))
        store = catch_up(
            read_feed_stream(spark, str(tmp_path)), start_frequent_pairs, store
        )
    assert store.note(PAIR_COUNTERS)["batch_id"] == 3
    assert_rows(store.load(FREQUENT_PAIRS), [("A", "x", 8, 8)])


def test_failed_save_logs_batch_id_and_recovers_on_restart(
    spark, store, tmp_path, caplog
):
    input_dir = tmp_path / "watched"
    offline_store = OfflineStore(spark, store.root)
    write_csv(input_dir / "1.csv", [report(manufacturer="North")])
    with caplog.at_level(logging.INFO, "medsift"):
        watch_folder(str(input_dir), offline_store, CATCH_UP, stop_on_failed_save=False)
        write_csv(input_dir / "2.csv", [report(manufacturer="North")])
        write_csv(input_dir / "3.csv", [report(manufacturer="North")])
        with pytest.raises(StreamingQueryException, match="batch 1: could not save"):
            watch_folder(str(input_dir), offline_store, CATCH_UP)
        watch_folder(str(input_dir), store, CATCH_UP)
    assert_rows(store.load("reports_by_manufacturer"), [("North", 3)])
    for message in ("batch 0: could not save", "batch 1: saved", "batch 2: saved"):
        assert f"{message} risk_by_manufacturer" in caplog.text


def test_current_risk_upserts_follow_ups_and_ignores_stale_versions(spark):
    initial = [
        report(1, manufacturer="North", is_fatal=True),
        report(2, manufacturer="West"),
    ]
    updates = [
        report(1, manufacturer=None),
        report(2, manufacturer="South", arrival_id=0),
    ]
    store = replay(make_feed(spark, initial, updates), start_current_risk)
    risk_df = store.load(CURRENT_RISK).select(
        "manufacturer", "num_reports", "mean_severity"
    )
    assert_rows(risk_df, [(None, 1, 0.0), ("West", 1, 0.0)])


def test_case_state_is_preserved_across_compactions(spark, monkeypatch):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 2)
    chunks = [[report("moving", manufacturer=name), report(name)] for name in "ABCD"]
    chunks.append([report("A", manufacturer="D")])
    store = replay(make_feed(spark, *chunks), start_current_risk, deliveries=9)
    assert_rows(
        store.load(CURRENT_RISK).select("manufacturer", "num_reports"),
        [("D", 2), (None, 3)],
    )
    assert len(store.locations("counted_case_versions")) == 2


def test_support_alerts_fire_on_eleventh_report_and_fail_on_out_of_order_arrival(spark):
    history_df = reports(
        spark, [report(0, is_fatal=True)] * 8 + [report(0, event="y")] * 11
    )
    later_rows = [
        report("no id", event=None),
        report("ninth"),
        report("tenth"),
        report("eleventh"),
    ]
    run = Replay(
        make_feed(
            spark,
            [report("early")],
            [*later_rows, report("twelfth"), report(0, event="y")],
        )
    )
    job = partial(alerts.start_support_alerts, history_df)
    run.deliver(col("chunk_id") == 2)
    run.catch_up(job)
    alert = ("A", "x", 8, 5, "eleventh", 32 / 11, 3.3 + 0.7 * 32 / 11)
    assert_rows(run.store.load(alerts.SUPPORT_ALERTS), [alert])
    run.deliver(col("chunk_id") == 1)
    with pytest.raises(StreamingQueryException, match="Arrival 1 came after arrival 7"):
        run.catch_up(job)


def test_audit_trail_extends_version_on_duplicate_and_adds_version_on_revert(spark):
    first = report(patient_age_years=0.0)
    changed = report(event="y", is_fatal=True)
    duplicate = first | {"patient_age_years": -0.0}
    feed_df = make_feed(
        spark, [first, duplicate], [first, changed, report(None)], [changed, first]
    )
    feed_df = feed_df.withColumn("arrived_at", col("arrived_at").cast("timestamp_ntz"))
    store = replay(feed_df, audit_trail.start_audit_trail, deliveries=7)
    days = [datetime(2026, 1, day) for day in (1, 2, 3)]
    changed_cols = "is_fatal,primary_reaction,patient_age_years"
    assert_rows(
        audit_trail.audit_trail(store),
        [
            ("1", 1, 1, days[0], days[1], "A", "x", 3, None),
            ("1", 2, 4, days[1], days[2], "A", "y", 2, changed_cols),
            ("1", 3, 7, days[2], None, "A", "x", 1, changed_cols),
        ],
    )


def test_age_group_history_fails_on_out_of_order_chunk(spark):
    run = Replay(make_feed(spark, [report()], [report()]))
    run.deliver(col("chunk_id") == 2)
    run.catch_up(archive.start_age_group_history)
    run.deliver(col("chunk_id") == 1)
    with pytest.raises(StreamingQueryException, match="Chunk 1 arrived after chunk 2"):
        run.catch_up(archive.start_age_group_history)


def test_late_and_rejected_rows_are_quarantined_with_reason(spark):
    days = ["2025-12-02", "2025-12-01", "2026-01-02", "2025-02-30"]
    rows = [report(receive_date=day) for day in days] + [
        report(None, receive_date="2026-01-01")
    ]
    store = replay(make_feed(spark, rows), intake.start_weekly_counts)
    reasons = [
        (2, "late"),
        (3, "dated_after_arrival"),
        (4, "invalid_date"),
        (5, "missing_id"),
    ]
    assert_rows(
        store.load(intake.LATE_AND_REJECTED_REPORTS).select("arrival_id", "reason"),
        reasons,
    )
    assert_rows(intake.weekly_counts(store), [(date(2025, 12, 1), "A", 1, 0, 1)])


@pytest.mark.parametrize(
    "name", ["weekly_drug_counts", "age_group_history", "support_alerts"]
)
def test_compacting_appended_collection_preserves_results(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 3)
    data_dir = data_dirs["sf0.001"]
    monitor = MONITORS[name]
    job = partial(monitor.start, history(spark, data_dir))
    order_col = "arrival_id" if name == "support_alerts" else "chunk_id"
    store = replay(read_feed(spark, data_dir), job, order_col, deliveries=4)
    assert len(store.locations(name)) == 2
    expected = run_sql(sql_statements()[STATEMENTS[name]], data_dir)
    assert_rows(monitor.result(store), to_tuples(expected))


def assert_within_tolerance(estimates, feed_df, tolerance):
    valid_df = feed_df.select("suspect_drug", "primary_reaction", "report_id").dropna()
    exact_counts = Counter(row[:2] for row in to_tuples(valid_df))
    error_bound = tolerance * exact_counts.total()
    estimates = to_tuples(estimates)
    heavy_hitters = {
        pair for pair, count in exact_counts.items() if count > 2 * error_bound
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for drug, event, estimate, total in estimates:
        assert (
            total == exact_counts.total() and exact_counts[drug, event] >= error_bound
        )
        assert (
            estimate >= 1 and abs(estimate - exact_counts[drug, event]) <= error_bound
        )


@pytest.mark.parametrize("order", ["shuffled", "sorted"])
def test_frequent_pairs_meet_error_bounds_with_few_counters(spark, order):
    rng = random.Random(5)
    drugs = [f"D{int(rng.paretovariate(0.5))}" for _ in range(1200)]
    rows = [
        report(drug=drug) for drug in (sorted(drugs) if order == "sorted" else drugs)
    ]
    feed_df = make_feed(
        spark, *(rows[start : start + 300] for start in range(0, 1200, 300))
    )
    store = replay(feed_df, partial(start_frequent_pairs, tolerance=0.04), deliveries=4)
    assert store.load(PAIR_COUNTERS).count() <= 25 < len(set(drugs))
    assert_within_tolerance(store.load(FREQUENT_PAIRS), feed_df, 0.04)


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "blank", "empty"])
def test_frequent_pairs_meet_error_bounds_on_feed_data(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    assert_within_tolerance(
        approx_frequent_pairs(spark, data_dir), read_feed(spark, data_dir), 0.001
    )

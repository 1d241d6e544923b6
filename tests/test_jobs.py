"""Test the batch job, chunk splitting and delivery, the full pipeline and the CLI."""

import logging
from pathlib import Path

import pytest

from medsift.cli import main
from medsift.jobs.batch import run_batch
from medsift.jobs.chunks import deliver_chunks, split_exports, write_chunks
from medsift.jobs.drills import OfflineStore
from medsift.jobs.full_run import run_full_pipeline
from medsift.jobs.published import list_indicators, stacked_batch_indicators
from medsift.operators.indicators import BATCH_INDICATORS
from medsift.plans import sql_statements
from medsift.plans.workflows.queries import batch_failed_save
from tests.support import (
    HEADER,
    assert_rows,
    csv_record,
    make_raw_records,
    report,
    run_sql,
    to_tuples,
    write_csv,
)

ROWS = [
    report(report_id, 'say "hi",\nok', manufacturer=" North ", year="3.0")
    for report_id in range(7)
]


@pytest.fixture
def folders(tmp_path):
    """Write ``ROWS`` to the input directory and return the input, staging and watched paths."""
    write_csv(tmp_path / "input" / "a.csv", ROWS)
    return [str(tmp_path / name) for name in ("input", "staged é 50%", "watched")]


def read_chunk_files(directory: str) -> dict[str, str]:
    paths = sorted(Path(directory).rglob("chunk_*.csv"))
    return {
        str(path.relative_to(directory)): path.read_bytes().decode() for path in paths
    }


def test_batch_job_saves_all_indicators_and_is_idempotent(store, folders):
    result = run_batch(folders[0], store)
    first_run_rows = to_tuples(stacked_batch_indicators(store))
    run_batch(folders[0], store)
    assert (result.rows_loaded, result.failed) == (7, [])
    assert store.names() == sorted(indicator.name for indicator in BATCH_INDICATORS)
    assert_rows(stacked_batch_indicators(store), first_run_rows)


def test_batch_job_warns_and_writes_nothing_on_empty_input(store, tmp_path, caplog):
    write_csv(tmp_path / "input" / "a.csv", [])
    with caplog.at_level(logging.WARNING):
        result = run_batch(str(tmp_path / "input"), store)
    assert (result.rows_loaded, result.saves) == (0, [])
    assert "no reports" in caplog.text and not Path(store.root).exists()


def test_failed_collection_save_is_isolated_and_recovers_on_rerun(spark, data_dirs):
    statements = sql_statements()
    data_dir = data_dirs["odd"]
    names = [indicator.name for indicator in BATCH_INDICATORS]
    sizes = {name: run_sql(statements[name], data_dir).num_rows for name in names}
    expected = {
        (run, name): (True, size, False)
        for run in (1, 2)
        for name, size in sizes.items()
    }
    expected[1, "adverse_events"] = (False, None, True)
    result_df = batch_failed_save(spark, data_dir)
    result_df = result_df.selectExpr(
        "* EXCEPT (error_text)", "ifnull(error_text, '') != ''"
    )
    assert_rows(result_df, [key + value for key, value in expected.items()])
    assert batch_failed_save(spark, data_dirs["empty"]).isEmpty()


def test_chunks_include_header_and_preserve_record_text_and_order(spark, folders):
    source, staging, _ = folders
    write_csv(Path(source, "exact.csv"), ROWS[:3])
    write_csv(Path(source, "header_only.csv"), [])
    manifest_df = split_exports(spark, source, staging, chunk_size=3)

    def to_csv_text(rows: list[dict]) -> str:
        return "".join(f"{text}\n" for text in [HEADER, *map(csv_record, rows)])

    assert read_chunk_files(staging) == {
        "source=a.csv/chunk_0001.csv": to_csv_text(ROWS[:3]),
        "source=a.csv/chunk_0002.csv": to_csv_text(ROWS[3:6]),
        "source=a.csv/chunk_0003.csv": to_csv_text(ROWS[6:]),
        "source=exact.csv/chunk_0001.csv": to_csv_text(ROWS[:3]),
    }
    result_df = manifest_df.select(
        "chunk_no", "num_records", "first_report_id", "last_report_id"
    )
    assert_rows(
        result_df,
        [(1, 3, "0", "2"), (2, 3, "3", "5"), (3, 1, "6", "6"), (1, 3, "0", "2")],
    )


@pytest.mark.parametrize("step", [1, 40_000, 2**39 + 1])
def test_chunks_do_not_depend_on_gaps_between_record_ids(spark, tmp_path, step):
    records = make_raw_records(spark, {"../up": ["id", *map(str, range(10))]}, step)
    write_chunks(records, str(tmp_path), chunk_size=4)
    assert list(read_chunk_files(str(tmp_path)).items()) == [
        ("source=..%2Fup/chunk_0001.csv", "id\n0\n1\n2\n3\n"),
        ("source=..%2Fup/chunk_0002.csv", "id\n4\n5\n6\n7\n"),
        ("source=..%2Fup/chunk_0003.csv", "id\n8\n9\n"),
    ]


def test_long_source_names_get_distinct_directories(spark, tmp_path):
    files = {"\u6f22" * 80 + suffix: ["id", suffix] for suffix in "ab"}
    write_chunks(make_raw_records(spark, files), str(tmp_path))
    assert sorted(read_chunk_files(str(tmp_path)).values()) == ["id\na\n", "id\nb\n"]


def test_chunks_are_delivered_in_order_exactly_once(spark, folders):
    source, staging, watched = folders
    split_exports(spark, source, staging, chunk_size=2)
    staged_chunks = read_chunk_files(staging)
    assert [deliver_chunks(spark, staging, watched, limit=1) for _ in range(2)] == [
        1,
        1,
    ]
    assert list(read_chunk_files(watched)) == list(staged_chunks)[:2]
    assert [deliver_chunks(spark, staging, watched) for _ in range(2)] == [2, 0]
    assert read_chunk_files(watched) == staged_chunks


def test_rejects_staging_inside_watched_directory(store, folders):
    source, _, watched = folders
    with pytest.raises(ValueError, match="watched"):
        run_full_pipeline(source, f"{watched}/staging", watched, store)


def test_full_pipeline_is_idempotent(store, folders):
    for _ in range(2):
        run_full_pipeline(*folders, store, chunk_size=2)
    assert list_indicators(store).count() == len(store.names()) == 15
    assert_rows(store.load("reports_by_manufacturer"), [(" North ", 7)])
    assert_rows(store.load("number_of_reports"), [('say "hi",\nok', 7)])


def test_rejects_modified_export_and_ingests_new_export(store, folders):
    source, staging, watched = folders
    run_full_pipeline(*folders, store, chunk_size=5)
    delivered_chunks = read_chunk_files(watched)
    for attempt, modified_rows in enumerate([ROWS + ROWS[:5], ROWS[:5]]):
        write_csv(Path(source, "a.csv"), modified_rows)
        split_exports(store.spark, source, f"{staging}{attempt}", chunk_size=5)
        with pytest.raises(ValueError, match="a.csv were delivered"):
            deliver_chunks(store.spark, f"{staging}{attempt}", watched)
        assert read_chunk_files(watched) == delivered_chunks

    write_csv(Path(source, "a.csv"), ROWS)
    write_csv(Path(source, "b.csv"), ROWS[:5])
    run_full_pipeline(*folders, store, chunk_size=5)
    assert_rows(store.load("population_at_risk"), [(None, 12)])


def test_delivered_chunks_remain_tracked_after_archiving(spark, folders, tmp_path):
    source, staging, watched = folders
    split_exports(spark, source, staging, chunk_size=5)
    assert deliver_chunks(spark, staging, watched) == 2
    Path(watched, "source=a.csv").rename(tmp_path / "archive")

    split_exports(spark, source, staging, chunk_size=5)
    assert deliver_chunks(spark, staging, watched) == 0
    write_csv(Path(source, "a.csv"), ROWS + ROWS[:2])
    split_exports(spark, source, staging, chunk_size=5)
    with pytest.raises(ValueError, match="a.csv were delivered"):
        deliver_chunks(spark, staging, watched)
    assert read_chunk_files(watched) == {}


def test_delivered_chunk_without_receipt_is_matched_by_content(spark, folders):
    source, staging, watched = folders
    split_exports(spark, source, staging, chunk_size=5)
    path, content = next(iter(read_chunk_files(staging).items()))
    Path(watched, path).parent.mkdir(parents=True)
    Path(watched, path).write_bytes(content.encode())
    assert deliver_chunks(spark, staging, watched) == 1


def test_rejects_resplit_that_would_leave_stale_chunks(spark, folders):
    source, staging, _ = folders
    split_exports(spark, source, staging, chunk_size=3)
    staged_chunks = read_chunk_files(staging)
    with pytest.raises(ValueError, match="would not replace"):
        split_exports(spark, source, staging, chunk_size=10)
    assert read_chunk_files(staging) == staged_chunks
    assert (
        split_exports(spark, source, staging, 1).count()
        == len(read_chunk_files(staging))
        == 7
    )


def test_manifest_counts_repaired_records(spark, tmp_path):
    # Synthetic record with an unterminated quote in its last field.
    records = make_raw_records(spark, {"a": ["id", '1,"a,b","open', "2"]})
    assert_rows(write_chunks(records, str(tmp_path)).select("num_repaired"), [(1,)])
    assert list(read_chunk_files(str(tmp_path)).values()) == ['id\n1,"a,b","open"\n2\n']


def test_cli_run_all_writes_to_external_store(folders, tmp_path, capsys):
    option = f"path={tmp_path}/outside/{{name}}"
    store_args = [
        "--store",
        str(tmp_path / "state"),
        "--connector",
        "orc",
        "--option",
        option,
    ]
    path_args = [
        arg
        for pair in zip(["--input", "--staging", "--watched"], folders)
        for arg in pair
    ]
    assert main(["run-all", *path_args, *store_args]) == 0
    assert "population_at_risk" in capsys.readouterr().out
    assert main(["collections", *store_args]) == 0
    assert len(capsys.readouterr().out.split()) == 15


def test_stream_does_not_start_after_batch_job_failure(spark, store, folders):
    with pytest.raises(RuntimeError, match="not started"):
        run_full_pipeline(*folders, OfflineStore(spark, store.root))
    assert not Path(folders[2]).exists()


def test_cli_runs_each_step(store, folders, capsys):
    source, staging, watched = folders
    store_args = ["--store", store.root]
    commands = [
        ["headers", "--input", source],
        ["batch", "--input", source, *store_args],
        ["split", "--input", source, "--staging", staging, "--chunk-size", "3"],
        ["deliver", "--staging", staging, "--watched", watched, "--chunks", "2"],
        ["stream", "--watched", watched, "--catch-up", *store_args],
        ["ingest", "--input", source, "--mode", "strict", *store_args],
        ["ingest", "--input", source, "--mode", "by-header", *store_args],
        ["queries"],
        ["collections", *store_args],
        ["show", "top_drugs", *store_args],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert_rows(store.load("reports_by_manufacturer"), [(" North ", 6)])
    stdout = capsys.readouterr().out
    assert all(text in stdout for text in ("3 chunks", "quarantine", "report_count"))


def test_cli_fails_on_save_error_or_invalid_header(store, folders):
    Path(store.root).mkdir()
    Path(store.root, "top_drugs").write_text("in the way")
    Path(folders[0], "b.csv").write_text("receive_date,report_id\n")
    assert main(["batch", "--input", folders[0], "--store", store.root]) == 1
    assert main(["headers", "--input", folders[0]]) == 1


def test_cli_logs_name_of_missing_input_or_collection(store, tmp_path, caplog):
    assert (
        main(["batch", "--input", str(tmp_path / "absent"), "--store", store.root]) == 1
    )
    assert main(["show", "unsaved", "--store", store.root]) == 1
    assert "absent" in caplog.text and "unsaved" in caplog.text


def test_cli_saves_query_result_through_connector(spark, data_dirs, tmp_path):
    option = f"path={tmp_path}/{{name}}"
    store_args = ["--store", str(tmp_path), "--connector", "orc", "--option", option]
    assert (
        main(["query", "monthly_reports", "--data", data_dirs["blank"], *store_args])
        == 0
    )
    assert_rows(spark.read.orc(str(tmp_path / "monthly_reports")), [(None, 0)])


def test_cli_runs_multiple_monitors_on_one_store(data_dirs, store, capsys):
    data_dir = data_dirs["odd"]
    store_args = ["--store", store.root]
    monitors = ["support_alerts", "weekly_drug_counts"]
    for _ in range(2):
        assert (
            main(["monitor", *monitors, "--data", data_dir, "--catch-up", *store_args])
            == 0
        )
    expected = run_sql(sql_statements()["stream_support_alerts"], data_dir)
    assert_rows(store.load("support_alerts"), to_tuples(expected))
    assert main(["show", "weekly_drug_counts", *store_args]) == 0
    assert "num_late" in capsys.readouterr().out


def test_cli_merge_is_idempotent(spark, data_dirs, store):
    args = ["--data", data_dirs["blank"], "--store", store.root, "--load", "monday"]
    for table in ["cases", "scores", "archive"] * 2:
        assert main(["merge", table, *args]) == 0
    assert store.load("reports_without_id").count() == 13
    assert_rows(store.load("pair_scores").select("num_rows"), [(13,)])
    assert spark.read.parquet(f"{store.root}/monthly_archive").count() == 12


def test_batch_job_reads_cli_export(data_dirs, store, capsys):
    assert main(["export", "--data", data_dirs["sf0.001"], "--store", store.root]) == 0
    run_batch(capsys.readouterr().out.strip(), store)
    expected = run_sql(sql_statements()["risk_score"], data_dirs["sf0.001"])
    assert_rows(store.load("risk_score"), to_tuples(expected))

"""Test CSV reading and writing. The malformed records are synthetic."""

import csv
import random

import pytest
from medsift.jobs.ingest import (
    QUARANTINE,
    REPORTS,
    VALID_REPORTS,
    load_by_header,
    load_strict,
    load_permissive,
)
from medsift.streaming.replay import catch_up
from tests.support import (
    HEADER,
    assert_rows,
    csv_record,
    make_raw_records,
    report,
    write_csv,
)

TINY_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "211",
    "spark.sql.files.maxPartitionNum": "7",
}
MALFORMED_RECORDS = [
    '7,"never closed',
    "8,bare\nbreak",
    '9,5" tablet,x',
    '10,"closed"early,x',
]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\\",
        " ",
        "a",
        "é",
        "#",
        ',"',
        '",',
        "\t",
        "\uffff",
    ]
    tokens += ["\r", "\r\n"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 7))) for _ in range(count)]


def test_permissive_load_returns_row_count(store, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", [report(1), report(1), "ragged"])
    assert (
        load_permissive(str(tmp_path / "in"), store) == store.load(REPORTS).count() == 3
    )


def test_load_by_header_maps_reordered_columns_by_name_and_renamed_by_position(
    spark, store
):
    files = {
        "swapped.csv": ["\ufeffREPORT_ID,receive_date,month, year", "1,d,5,2020"],
        "renamed.csv": ["case_no,receive_date,year,month", "2,d,2020,5"],
        "wide.csv": [
            "report_id,month" + ",other" * 40 + ",year",
            "3,5" + "," * 41 + "2020",
        ],
    }
    assert load_by_header(make_raw_records(spark, files), store) == 3
    result_df = store.load(REPORTS).select("report_id", "receive_date", "year", "month")
    assert_rows(
        result_df, [("1", "d", 2020, 5), ("2", "d", 2020, 5), ("3", None, 2020, 5)]
    )


def test_strict_load_stores_or_quarantines_each_record_once(spark, store):
    expected_errors = {text: ("quoting", None) for text in MALFORMED_RECORDS} | {
        HEADER: ("repeated_header", None),
        "": ("field_count", None),
        csv_record(report(None, month="x", is_fatal="1")): ("type", "month"),
        csv_record(report(None)): ("missing_id", None),
    }
    valid_record = csv_record(report(1, "two\nlines", year=2020))
    records = make_raw_records(
        spark, {"a.csv": [HEADER, valid_record, *expected_errors, valid_record]}
    )
    for _ in range(2):
        load_strict(records, store)
    valid_df = store.load(VALID_REPORTS).select("suspect_drug", "year")
    assert_rows(valid_df, [("two\nlines", 2020)] * 2)
    quarantined_df = store.load(QUARANTINE).select(
        "record_text", "reason", "bad_column"
    )
    assert_rows(
        quarantined_df, [(text, *error) for text, error in expected_errors.items()]
    )

"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from medsift.schema import REPORT_COLUMNS, REPORT_TYPES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
}
_REPORT_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in REPORT_TYPES.items()]
_ARRIVAL_FIELDS = [
    ("arrival_id", pa.int64()),
    ("chunk_id", pa.int64()),
    ("arrived_at", pa.timestamp("us")),
]
TABLE_SCHEMAS = {
    "adverse_reports": pa.schema(_REPORT_FIELDS),
    "report_feed": pa.schema(_ARRIVAL_FIELDS + _REPORT_FIELDS),
    "export_records": pa.schema(
        [
            ("record_id", pa.int64()),
            ("file_name", pa.string()),
            ("record_text", pa.string()),
        ]
    ),
    "other_drugs": pa.schema(
        [
            ("entry_id", pa.int64()),
            ("report_id", pa.string()),
            ("drug_name", pa.string()),
        ]
    ),
}
HEADER = ",".join(REPORT_COLUMNS)


def report(
    report_id: object = "1", drug: str | None = "A", event: str | None = "x", **fields
) -> dict:
    """Build a report row with the given fields; all other columns load as null."""
    report_id_str = None if report_id is None else str(report_id)
    return {
        "report_id": report_id_str,
        "suspect_drug": drug,
        "primary_reaction": event,
        **fields,
    }


def table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), TABLE_SCHEMAS[name])


def reports(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table("adverse_reports", rows))


def make_feed(spark: SparkSession, *chunks: Sequence[dict]) -> DataFrame:
    """Build a feed DataFrame with chunk IDs and arrival IDs numbered from 1 in input order."""
    chunk_rows = [
        (chunk_id, row) for chunk_id, chunk in enumerate(chunks, 1) for row in chunk
    ]
    rows = (
        {
            "arrival_id": arrival_id,
            "chunk_id": chunk_id,
            "arrived_at": datetime(2026, 1, chunk_id),
            **row,
        }
        for arrival_id, (chunk_id, row) in enumerate(chunk_rows, 1)
    )
    return spark.createDataFrame(table("report_feed", rows))


def make_raw_records(
    spark: SparkSession, files: dict[str, Sequence[str]], step: int = 1
) -> DataFrame:
    """Build a DataFrame of unparsed records whose IDs increment by ``step``."""
    file_records = [(name, text) for name, records in files.items() for text in records]
    rows = (
        {"record_id": (position - 3) * step, "file_name": name, "record_text": text}
        for position, (name, text) in enumerate(file_records)
    )
    return spark.createDataFrame(table("export_records", rows))


def csv_record(row: dict | Sequence, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a report or a list of fields as one CSV record, without a line terminator."""
    fields = (
        [row.get(name) for name in REPORT_COLUMNS] if isinstance(row, dict) else row
    )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def write_csv(
    path: Path, records: Iterable[dict | str], line_terminator: str = "\n"
) -> None:
    """Write report dicts or raw record strings to a CSV file with a header."""
    lines = [
        HEADER,
        *(
            record if isinstance(record, str) else csv_record(record)
            for record in records
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_terminator for line in lines).encode())


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    columns = (data.toArrow() if isinstance(data, DataFrame) else data).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (to_tuples(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    def format_value(value: object) -> str:
        is_number = isinstance(value, int | float) and not isinstance(value, bool)
        return f"{value + 0.0:.6f}" if is_number else repr(value)

    return [format_value(value) for value in row]

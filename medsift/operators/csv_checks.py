"""Detect CSV errors that a permissive, positional read would load as plausible but wrong rows."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    nullif,
    translate,
    when,
    zip_with,
)

from medsift.functions.csv_text import (
    header_names,
    is_well_quoted,
    report_fields,
    typed_report,
)
from medsift.schema import REPORT_COLUMNS, REPORT_TYPES
from medsift.sources.csv_records import data_records, file_headers


def check_headers(records: DataFrame) -> DataFrame:
    """Compare each file's header with the report schema and return the first mismatch, if any."""
    name_matches = zip_with(
        "found",
        "expected",
        lambda actual, expected: translate(
            actual, ascii_uppercase, ascii_lowercase
        ).eqNullSafe(expected),
    )
    first_mismatch = nullif(array_position(name_matches, False), lit(0)).cast("int")
    return (
        file_headers(records)
        .withColumn("found", header_names(col("header")))
        .withColumn("expected", lit(list(REPORT_COLUMNS)))
        .withColumn("first_mismatch", first_mismatch)
        .selectExpr(
            "file_name",
            "num_records",
            "size(found) AS num_columns",
            "first_mismatch IS NULL AS conforms",
            "first_mismatch",
            "get(expected, first_mismatch - 1) AS expected_name",
            "get(found, first_mismatch - 1) AS found_name",
        )
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Parse data records into typed report columns, with the first failed check in ``reason``.

    The reason is null for a valid record. For reason 'type', ``bad_column`` names the column.
    """
    text = col("record_text")
    cast_failure_clauses = " ".join(
        f"WHEN {name} IS NULL AND fields.{name} IS NOT NULL THEN '{name}'"
        for name, data_type in REPORT_TYPES.items()
        if data_type != "string"
    )
    reason = (
        when(~is_well_quoted(text), "quoting")
        .when(text == col("header"), "repeated_header")
        .when((text == "") | col("fields.ragged_record").isNotNull(), "field_count")
        .when(col("first_unfit").isNotNull(), "type")
        .when(col("report_id").isNull(), "missing_id")
    )
    return (
        data_records(records)
        .withColumn("fields", report_fields(text))
        .selectExpr("*", *typed_report("fields."))
        .withColumn("first_unfit", expr(f"CASE {cast_failure_clauses} END"))
        .withColumn("reason", reason)
        .withColumn("bad_column", expr("if(reason = 'type', first_unfit, NULL)"))
        .select(
            "record_id",
            "file_name",
            "reason",
            "bad_column",
            "record_text",
            *REPORT_COLUMNS,
        )
    )

"""Data quality metrics for reports: completeness, cardinality and consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_if,
    expr,
    month,
    trim,
    year,
)

from medsift.functions.reports import (
    listed_reactions,
    plausible_age,
    plausible_weight,
    seriousness_score,
    parse_date,
)
from medsift.schema import REPORT_COLUMNS, REPORT_TYPES


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile all columns in one scan: nulls, exact distinct count, top frequency and max length."""
    explode_expr = (
        f"posexplode(array({', '.join(map(_comparable_text, REPORT_COLUMNS))}))"
    )
    column_stats = (
        reports.selectExpr(f"{explode_expr} AS (position, value)")
        .groupBy("position", "value")
        .agg(count("*").alias("n"))
        .groupBy("position")
        .agg(
            expr("sum(n) AS num_rows"),
            expr("sum(n) FILTER (WHERE value IS NULL) AS num_null"),
            expr("count(value) AS num_distinct"),
            expr("max(n) FILTER (WHERE value IS NOT NULL) AS top_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    rows = (
        f"({i}, '{name}', '{dtype}')"
        for i, (name, dtype) in enumerate(REPORT_TYPES.items())
    )
    schema_df = reports.sparkSession.sql(
        f"VALUES {', '.join(rows)} t(position, column_name, kind)"
    )
    count_cols = ["num_rows", "num_null", "num_distinct", "top_count"]
    return (
        schema_df.join(column_stats, "position", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "column_name",
            *count_cols,
            "if(kind = 'string', max_length, NULL) AS max_length",
        )
    )


def row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check. A null result is not a failure."""
    receive_date = parse_date("receive_date")
    terms = listed_reactions()
    return {
        "missing_id": col("report_id").isNull(),
        "bad_date": col("receive_date").isNotNull() & receive_date.isNull(),
        "date_mismatch": (col("year") != year(receive_date))
        | (col("month") != month(receive_date)),
        "unmarked_serious": (col("serious") != "Yes") & (seriousness_score() > 0),
        "fatal_recovered": col("is_fatal") & col("patient_recovered"),
        "reaction_count": col("num_reactions") != array_size(terms),
        "primary_unlisted": ~array_contains(terms, trim("primary_reaction")),
        "bad_age": col("patient_age_years").isNotNull() & plausible_age().isNull(),
        "bad_weight": col("patient_weight_kg").isNotNull()
        & plausible_weight().isNull(),
    }


def count_inconsistencies(reports: DataFrame) -> DataFrame:
    """Count the rows that fail each of :func:`row_checks`, and the rows with a duplicate id."""
    checks = row_checks()
    failures = reports.agg(
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )
    id_counts = (
        reports.filter("report_id IS NOT NULL")
        .groupBy("report_id")
        .agg(count("*").alias("n"))
    )
    duplicates = id_counts.filter("n > 1").selectExpr(
        "'repeated_id'", "ifnull(sum(n), 0)"
    )
    return failures.unpivot([], list(checks), "check_name", "num_failed").union(
        duplicates
    )


def _comparable_text(name: str) -> str:
    """Return SQL that casts a report column to strings that match exactly when the values do."""
    # Adding zero normalizes -0.0 to 0.0 and leaves every other double unchanged.
    return (
        f"string({name} + 0D)" if REPORT_TYPES[name] == "double" else f"string({name})"
    )

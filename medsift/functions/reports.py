"""Column expressions for report fields: seriousness, dates, reaction lists and range checks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    expr,
    floor,
    format_string,
    lit,
    month,
    nullif,
    split,
    trim,
    upper,
    when,
    year,
)

# Points that each patient outcome adds to a report's seriousness score.
SERIOUSNESS_POINTS = {
    "is_fatal": 4,
    "is_life_threat": 3,
    "is_hospitalized": 2,
    "is_disabling": 1,
}
MAX_SERIOUSNESS = sum(SERIOUSNESS_POINTS.values())

MAX_AGE_YEARS = 120
MAX_WEIGHT_KG = 400


def seriousness_score() -> Column:
    """Sum the points for a report's flagged outcomes. Null flags count as zero."""
    score_sql = " + ".join(
        f"if({flag}, {points}, 0)" for flag, points in SERIOUSNESS_POINTS.items()
    )
    return expr(score_sql).cast("double")


def all_not_null(*col_names: str) -> Column:
    """Return true if none of the given columns is null."""
    return expr(" AND ".join(f"{col_name} IS NOT NULL" for col_name in col_names))


def normalize_text(col_name: str) -> Column:
    """Trim and uppercase a string column, converting empty strings to null."""
    return nullif(upper(trim(col_name)), lit(""))


def parse_date(col_name: str) -> Column:
    """Parse a string column strictly as YYYY-MM-DD, returning null for invalid dates."""
    text = col(col_name)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_number(date_col: Column) -> Column:
    """Convert a date to a consecutive month index for use in window frames."""
    return year(date_col) * 12 + month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as YYYY-MM."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)


def split_list(col_name: str) -> Column:
    """Split a ';'-delimited string into trimmed items, preserving order and empty items."""
    return split(trim(col_name), " *; *")


def listed_reactions() -> Column:
    """Return a report's non-empty reaction terms in order, including duplicates."""
    return array_remove(split_list("reactions"), "")


def distinct_reactions() -> Column:
    """Return a report's distinct reaction terms."""
    return array_distinct(listed_reactions())


def plausible_age() -> Column:
    """Return the patient's age, or null if it is outside [0, ``MAX_AGE_YEARS``]."""
    age = col("patient_age_years")
    return when(age.between(0, MAX_AGE_YEARS), age)


def plausible_weight() -> Column:
    """Return the patient's weight, or null if it is outside (0, ``MAX_WEIGHT_KG``]."""
    weight = col("patient_weight_kg")
    return when((weight > 0) & (weight <= MAX_WEIGHT_KG), weight)

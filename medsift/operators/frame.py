"""The report frame: the thirteen columns that the indicators are computed from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from medsift.functions.reports import SERIOUSNESS_POINTS, seriousness_score

# SQL expression over the report columns for each frame column except the score. The null-safe
# comparison allows a filter on severity to be pushed down to the file scan.
_COLUMN_EXPRESSIONS = {
    "report_id": "report_id",
    "report_date": "receive_date",
    "drug_name": "suspect_drug",
    "drug_class": "pharm_class",
    "adverse_event": "primary_reaction",
    "severity": "if(serious <=> 'Yes', 'Severe', 'Non-Severe')",
    "outcome": "if(patient_recovered, 'Recovered', 'Not Recovered')",
    "age_group": "age_group",
    "country": "country",
    "manufacturer": "manufacturer",
    "is_fatal": "is_fatal",
    "is_hospitalized": "is_hospitalized",
}

FRAME_INPUTS = (
    "report_id",
    "receive_date",
    "suspect_drug",
    "pharm_class",
    "primary_reaction",
    "serious",
    "patient_recovered",
    "age_group",
    "country",
    "manufacturer",
    *SERIOUSNESS_POINTS,
)


def to_frame(reports: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select any ``extra_cols``, followed by the frame columns, from batch or streaming reports."""
    derived_cols = (
        expr(f"{sql} AS {name}") for name, sql in _COLUMN_EXPRESSIONS.items()
    )
    return reports.select(
        *extra_cols, *derived_cols, seriousness_score().alias("seriousness_score")
    )

"""Approximate aggregates from fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from medsift.functions.reports import plausible_age, plausible_weight
from medsift.operators.tallies import MIN_REPORTS

# 2**14 registers give a standard error of 0.8% in at most 8 KB.
SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def case_sketches(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of report ids for each drug and year."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("report_id"), SKETCH_BITS)
    return (
        reports.filter("report_id IS NOT NULL")
        .groupBy(
            col("suspect_drug").alias("drug_name"), col("year").alias("report_year")
        )
        .agg(count("*").alias("num_reports"), sketch.alias("sketch"))
    )


def estimate_cases(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases per drug, by year and overall, by merging sketches across loads."""
    by_year = ["drug_name", "report_year"]
    overall = ["drug_name"]
    return (
        sketches.groupingSets([by_year, overall], *by_year)
        .agg(
            expr("if(grouping(report_year) = 0, 'year', 'all') AS level"),
            F.sum("num_reports").alias("num_reports"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
        .selectExpr(
            "level",
            "drug_name",
            "report_year",
            "num_reports",
            "least(estimate, num_reports) AS approx_cases",
        )
    )


def estimate_patient_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate patient age and weight quantiles per drug, ignoring implausible values."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        reports.select(
            col("suspect_drug").alias("drug_name"),
            plausible_age().alias("age"),
            plausible_weight().alias("weight"),
        )
        .unpivot("drug_name", ["age", "weight"], "attribute", "value")
        .filter("value IS NOT NULL")
        .groupBy("drug_name", "attribute")
        .agg(count("*").alias("num_values"), quantiles.alias("quantiles"))
        .filter(col("num_values") > MIN_REPORTS)
        .withColumns({name: col("quantiles")[i] for i, name in enumerate(QUANTILES)})
        .drop("quantiles")
    )

"""Stratified sampling of cases for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, struct, xxhash64


def sample_cases(frame: DataFrame, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Sample distinct cases uniformly within each drug and severity, and add sampling weights.

    Selects the cases with the lowest seeded hash, so the sample does not depend on row order or
    retries. Each task emits only its local top-k, so no task has to rank an entire large stratum.
    """
    stratum = struct("drug_name", "severity").alias("stratum")
    cases = frame.filter("report_id IS NOT NULL").select(
        "drug_name", "severity", "report_id"
    )
    cases = cases.distinct().select(stratum, "report_id")
    stratum_sizes = cases.groupBy("stratum").agg(count("*").alias("stratum_size"))
    sample_hash = xxhash64(lit(seed), "stratum", "report_id")
    sample_rank = row_number().over(
        Window.partitionBy("stratum").orderBy(sample_hash, "report_id")
    )
    return (
        cases.withColumn("draw", sample_rank)
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, "stratum")
        .selectExpr(
            "stratum.*",
            "report_id",
            "stratum_size",
            f"stratum_size / least(stratum_size, {per_stratum}) AS sample_weight",
        )
    )

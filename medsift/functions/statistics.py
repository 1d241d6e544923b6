"""Confidence intervals and helpers for comparisons that must not depend on rounding error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, when

Z_95 = 1.96

# Rank scores at this precision so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 8


def round_for_ranking(score: str | Column) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, RANKING_DECIMALS)


def wilson_interval(successes: Column, trials: Column) -> tuple[Column, Column]:
    """Return the 95% Wilson score interval of a proportion, or null bounds for zero trials."""
    centre = successes + Z_95**2 / 2
    margin = Z_95 * sqrt(
        successes.cast("double") * (trials - successes) / trials + Z_95**2 / 4
    )
    lower = when(successes == 0, 0.0).otherwise((centre - margin) / (trials + Z_95**2))
    upper = when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + Z_95**2)
    )
    return when(trials > 0, lower), when(trials > 0, upper)


def exact_product_sql(left: str, right: str) -> str:
    """Build SQL that multiplies two counts as decimals to avoid 64-bit overflow."""
    return f"(CAST({left} AS decimal(38, 0)) * ({right}))"

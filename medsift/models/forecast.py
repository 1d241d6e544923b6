"""Monthly report volume forecasts per drug.

Most drugs have too few reports to estimate their own trend or seasonality, but the total across
all drugs shows both. A drug's forecast is therefore its recent share of all reports multiplied by
a forecast of that total.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    posexplode,
)

from medsift.functions.reports import month_label
from medsift.operators.tallies import MIN_REPORTS
from medsift.operators.trends import MONTHS_PER_YEAR, count_by_month
from medsift.workspace import materialize_with_metrics

HOLDOUT_MONTHS = 6
HORIZON_MONTHS = 12

HISTORY_YEARS = 5
# Weights of the most recent year and the year before it when computing a drug's share.
SHARE_WEIGHTS = (1.0, 0.25)
# Damp trend and seasonality by half, since a spike in reports can mimic either.
DAMPING = 0.5


def forecast_volume(
    df: DataFrame, holdout_months: int = HOLDOUT_MONTHS, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast ``horizon`` months for each drug with over ``MIN_REPORTS`` pre-holdout reports.

    The forecast starts with the last ``holdout_months`` months of data. These are excluded from
    fitting, and their actual counts are returned alongside the forecast.
    """
    counts, metrics = materialize_with_metrics(
        count_by_month(df), latest=F.max("month")
    )
    start_month = (metrics["latest"] or 0) - holdout_months + 1
    counts = counts.withColumn("ahead", col("month") - start_month)

    totals = np.zeros(HISTORY_YEARS * MONTHS_PER_YEAR)
    history = counts.filter(col("ahead").between(-len(totals), -1))
    for month_offset, total in history.groupBy("ahead").sum("num_reports").collect():
        totals[month_offset] = total
    weighted_total = np.dot(
        SHARE_WEIGHTS, totals.reshape(-1, MONTHS_PER_YEAR).sum(axis=1)[::-1][:2]
    )
    scale_factors = forecast_total(totals, horizon) / (weighted_total or 1)

    weight = get(
        lit(list(SHARE_WEIGHTS)),
        floor((-1 - col("ahead")) / MONTHS_PER_YEAR).cast("int"),
    )
    actuals = (
        expr(f"sum(if(ahead = {step}, num_reports, 0))")
        for step in range(holdout_months)
    )
    return (
        counts.groupBy("drug_name")
        .agg(
            expr("sum(if(ahead < 0, num_reports, 0)) AS earlier"),
            coalesce(F.sum(weight * col("num_reports")), lit(0.0)).alias("weighted"),
            array(*actuals).cast("array<bigint>").alias("actuals"),
        )
        .filter(col("earlier") > MIN_REPORTS)
        .select("*", posexplode(lit(scale_factors.tolist())).alias("ahead", "factor"))
        .select(
            "drug_name",
            month_label(col("ahead") + start_month).alias("report_month"),
            get("actuals", "ahead").alias("actual_reports"),
            (col("weighted") * col("factor")).alias("forecast_reports"),
        )
    )


def forecast_total(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast monthly totals from the last year's level with damped trend and seasonality.

    ``totals`` must cover whole years. Trend and seasonality are estimated from the most recent
    consecutive years with no empty month, provided there are at least two.
    """
    level = totals[-MONTHS_PER_YEAR:].mean()
    consecutive_months = np.append(totals[::-1], 0).tolist().index(0)
    if consecutive_months < 2 * MONTHS_PER_YEAR:
        return np.full(horizon, level)
    totals_by_year = totals[
        -(consecutive_months // MONTHS_PER_YEAR * MONTHS_PER_YEAR) :
    ].reshape(-1, MONTHS_PER_YEAR)
    yearly_means = totals_by_year.mean(axis=1)
    growth = np.exp(
        np.polyfit(np.arange(len(yearly_means)), np.log(yearly_means), 1)[0]
        / MONTHS_PER_YEAR
    )
    midyear_offsets = np.arange(MONTHS_PER_YEAR + horizon) - (MONTHS_PER_YEAR - 1) / 2
    seasonality = np.median(
        totals_by_year
        / np.outer(yearly_means, growth ** midyear_offsets[:MONTHS_PER_YEAR]),
        axis=0,
    )
    multipliers = growth ** midyear_offsets[MONTHS_PER_YEAR:] * np.resize(
        seasonality, horizon
    )
    return level * (1 + DAMPING * (multipliers - 1))

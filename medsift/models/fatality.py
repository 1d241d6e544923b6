"""Per-drug odds of a fatal report, adjusted for age, sex and number of drugs.

Fits a single ridge logistic regression with four shared coefficients and one effect per drug. Each
report has one suspect drug, so every Newton step can eliminate the drug effects independently,
leaving a 4x4 system (the Schur complement). The effects stay in a DataFrame, and fitting takes only
a few aggregations over pre-aggregated patient groups, regardless of the number of drugs.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from medsift.functions.reports import all_not_null, plausible_age
from medsift.operators.skew import lookup_join, materialize_with_size
from medsift.operators.tallies import MIN_REPORTS, merge_aggregates
from medsift.workspace import materialize_with_metrics

COVARIATES = (
    "1D",
    "(patient_age_years - 50) / 10",
    "ln(num_drugs)",
    "double(patient_sex <=> 'Male')",
)
# The intercept is not penalised.
RIDGE = np.diag([0.0, 1.0, 1.0, 1.0])

# Fitting stops after a step whose predicted loss reduction is less than half of this value.
TOLERANCE = 1e-3
MAX_PASSES = 100

_TERMS = range(len(COVARIATES))
_TERM_PAIRS = list(combinations_with_replacement(_TERMS, 2))
_HAS_EFFECT = f"num_reports > {MIN_REPORTS}"


def estimate_fatality_odds(reports: DataFrame) -> DataFrame:
    """Return the adjusted odds ratio of each drug with over ``MIN_REPORTS`` reports.

    The result is empty if the outcome is constant.
    """
    groups, totals = materialize_with_metrics(
        reports.filter(all_not_null("report_id", "suspect_drug", "is_fatal"))
        .filter(plausible_age().isNotNull() & (col("num_drugs") >= 1))
        .groupBy(
            col("suspect_drug").alias("drug_name"),
            *(expr(f"{sql} AS x{term}") for term, sql in enumerate(COVARIATES)),
        )
        .agg(count("*").alias("num_reports"), count_if("is_fatal").alias("num_fatal")),
        reports=F.sum("num_reports"),
        fatal=F.sum("num_fatal"),
    )
    drugs = groups.groupBy("drug_name").agg(
        *merge_aggregates("num_reports", "num_fatal")
    )
    if totals["fatal"] in (0, totals["reports"]):
        effects = drugs.withColumn("effect", lit(0.0)).filter(lit(False))
    else:
        effects = _fit(groups, drugs, totals["fatal"] / totals["reports"])
    return effects.filter(_HAS_EFFECT).selectExpr(
        "drug_name", "num_reports", "num_fatal", "exp(effect) AS odds_ratio"
    )


def _fit(groups: DataFrame, drugs: DataFrame, base_rate: float) -> DataFrame:
    """Run Newton's method from the smoothed crude odds, halving any step that increases the loss."""
    crude_effect = (
        f"ln((num_fatal + 1) / (num_reports * {base_rate}D + 1))"
        f" - ln((num_reports - num_fatal + 1) / (num_reports * {1 - base_rate}D + 1))"
    )
    effects, size = materialize_with_size(
        drugs.withColumn("effect", expr(f"if({_HAS_EFFECT}, {crude_effect}, 0)"))
    )
    coefs = np.array([math.log(base_rate / (1 - base_rate)), 0.0, 0.0, 0.0])
    best_loss = math.inf
    for _ in range(MAX_PASSES):
        effects = effects.select("drug_name", "effect")
        with_effects = lookup_join(
            groups, effects, ["drug_name"], spread_by="x1", size=size
        )
        derivatives, sums = _compute_derivatives(with_effects, coefs)
        loss = sums["loss"] + coefs @ RIDGE @ coefs / 2
        if loss <= best_loss * (1 + 1e-12):
            best_loss = loss
            best_coefs = coefs
            best_derivatives = derivatives
            step_size = 1.0
            gradient = np.array([sums[f"g{i}"] for i in _TERMS]) + RIDGE @ coefs
            hessian = [
                [sums[f"h{min(i, j)}{max(i, j)}"] for j in _TERMS] for i in _TERMS
            ] + RIDGE
            step = -np.linalg.solve(hessian, gradient)
            converged = sums["gain"] - gradient @ step < TOLERANCE
        else:
            step_size /= 2
        coefs = best_coefs + step_size * step
        cross_term = " + ".join(f"h0{i} * ({float(step[i])}D)" for i in _TERMS)
        updated_effect = f"effect - {step_size}D * reach * (g0 + effect + {cross_term})"
        effects = best_derivatives.withColumn("effect", expr(updated_effect))
        if converged:
            return effects
    raise RuntimeError(f"The fatality model did not converge in {MAX_PASSES} passes.")


def _compute_derivatives(
    groups: DataFrame, coefs: np.ndarray
) -> tuple[DataFrame, dict]:
    """Return per-drug gradients ``g`` and Hessians ``h``, and their sums with effects eliminated."""
    log_odds = "effect + " + " + ".join(f"x{i} * ({float(coefs[i])}D)" for i in _TERMS)
    loss = "num_reports * (greatest(z, 0) + log1p(exp(-abs(z)))) - num_fatal * z"
    derivatives = (
        groups.withColumn("z", expr(log_odds))
        .withColumn("p", expr("1 / (1 + exp(-z))"))
        .groupBy("drug_name", "effect")
        .agg(
            *merge_aggregates("num_reports", "num_fatal"),
            expr(f"sum({loss}) AS loss"),
            *(
                expr(f"sum((num_reports * p - num_fatal) * x{i}) AS g{i}")
                for i in _TERMS
            ),
            *(
                expr(f"sum(num_reports * p * (1 - p) * x{i} * x{j}) AS h{i}{j}")
                for i, j in _TERM_PAIRS
            ),
        )
        # Inverse Hessian of the drug's own effect; zero keeps the effect of a rare drug fixed.
        .withColumn("reach", expr(f"if({_HAS_EFFECT}, 1 / (h00 + 1), 0)"))
    )
    metric_exprs = {
        "loss": "loss + effect * effect / 2",
        "gain": "reach * pow(g0 + effect, 2)",
        **{f"g{i}": f"g{i} - reach * h0{i} * (g0 + effect)" for i in _TERMS},
        **{f"h{i}{j}": f"h{i}{j} - reach * h0{i} * h0{j}" for i, j in _TERM_PAIRS},
    }
    return materialize_with_metrics(
        derivatives, **{name: expr(f"sum({sql})") for name, sql in metric_exprs.items()}
    )

"""Gamma-Poisson shrinker: observed-to-expected ratios that are robust to small counts."""

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, floor, ln, struct

from medsift.models import gamma_mixture
from medsift.models.gamma_mixture import (
    GammaMixture,
    summarize_mixtures,
    fit_prior,
    posterior,
)
from medsift.operators.disproportionality import count_pairs, expand_pairs_by_stratum
from medsift.operators.rankings import rank_by_score
from medsift.operators.tallies import PAIR
from medsift.session import task_slots
from medsift.workspace import materialize

log = logging.getLogger(__name__)

# Pickle this small module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(gamma_mixture)

SIGNAL_EB05 = 2


def compute_shrunk_ratios(df: DataFrame, *strata: str) -> DataFrame:
    """Compute each pair's shrunk ratio ``ebgm`` and 90% credible interval (``eb05``, ``eb95``).

    Expected counts assume that drug and event are independent within the ``strata`` columns.
    Pairs are ranked by ``ebgm`` and flagged as signals if ``eb05`` is at least ``SIGNAL_EB05``.
    """
    pairs = materialize(compute_expected_counts(df, *strata))
    prior = fit_binned_prior(pairs)
    log.info("learned %s", prior)

    def apply_shrinkage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            observed = batch.num_reports.to_numpy()
            expected = batch.expected_reports.to_numpy()
            ebgm, eb05, eb95 = summarize_mixtures(
                posterior(prior, observed, expected), [0.05, 0.95]
            )
            yield batch.assign(ebgm=ebgm, eb05=eb05, eb95=eb95)

    schema = f"{pairs.schema.toDDL()}, ebgm double, eb05 double, eb95 double"
    partitioned_pairs = pairs.repartition(task_slots(df.sparkSession), *PAIR)
    scored_pairs = materialize(partitioned_pairs.mapInPandas(apply_shrinkage, schema))
    return rank_by_score(scored_pairs, "ebgm", "signal_rank").selectExpr(
        "signal_rank",
        *pairs.columns,
        "num_reports / expected_reports AS raw_ratio",
        "ebgm",
        "eb05",
        "eb95",
        f"eb05 >= {SIGNAL_EB05} AS is_signal",
    )


def compute_expected_counts(df: DataFrame, *strata: str) -> DataFrame:
    """Compute ``num_reports`` and ``expected_reports`` for each reported drug-event pair."""
    stratum_counts = materialize(count_pairs(df, struct(*strata).alias("stratum")))
    pairs = stratum_counts.groupBy(*PAIR).agg(F.sum("a").alias("num_reports"))
    return (
        expand_pairs_by_stratum(pairs, stratum_counts)
        .groupBy(*pairs.columns)
        .agg(expr("sum(double(of_drug) * of_event / n) AS expected_reports"))
    )


def fit_binned_prior(pairs: DataFrame) -> GammaMixture:
    """Fit the prior to all pairs, grouped into narrow log-scale bins of observed and expected counts.

    At most tens of thousands of bins are collected, regardless of the number of pairs.
    """
    bins = (
        pairs.groupBy(floor(10 * ln("num_reports")), floor(5 * ln("expected_reports")))
        .agg(
            avg("num_reports").alias("observed"),
            avg("expected_reports").alias("expected"),
            count("*").alias("num_pairs"),
        )
        .select("observed", "expected", "num_pairs")
    )
    return fit_prior(*np.array(sorted(bins.collect())).reshape(-1, 3).T)

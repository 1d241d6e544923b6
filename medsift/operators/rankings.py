"""Rankings of drugs and drug-event pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    log,
    row_number,
    try_divide,
)

from medsift.functions.reports import MAX_SERIOUSNESS, all_not_null
from medsift.functions.statistics import round_for_ranking
from medsift.operators.skew import lookup_join, rows_before
from medsift.operators.tallies import (
    MIN_REPORTS,
    PAIR,
    RISK_WEIGHTS,
    measure_columns,
    compute_tallies,
)
from medsift.workspace import materialize_with_metrics

# Log-scale score bands are about 0.1% wide, so the full score range needs only about 50,000.
_BANDS_PER_LOG_UNIT = 1000


def rank_by_score(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a global descending rank by a non-negative score. Equal scores share a rank.

    Only distinct scores are sorted, within each band, so no single task sorts the whole table or
    a large group of ties. ``df`` must have a ``drug_name`` column.
    """
    scored = df.withColumn("order", -round_for_ranking(score_col))
    band = floor(-log(1e-9 - col("order")) * _BANDS_PER_LOG_UNIT).alias("band")
    score_counts = scored.groupBy(band, "order").agg(count("*").alias("size"))
    ranks = rows_before(score_counts, ["band", "order"], levels=2)
    ranks = ranks.selectExpr("order", f"rows_before + 1 AS {rank_col}")
    return lookup_join(scored, ranks, ["order"], spread_by="drug_name").select(
        *df.columns, rank_col
    )


def rank_by_normalized_risk(frame: DataFrame) -> DataFrame:
    """Rank drugs with more than ``MIN_REPORTS`` reports by raw and normalized risk score.

    The unbounded report count dominates seriousness in the raw score, so the normalized score
    scales both to 0..1.
    """
    drugs, metrics = materialize_with_metrics(
        compute_tallies(frame.filter(all_not_null("drug_name")), "drug_name")
        .filter(col("num_reports") > MIN_REPORTS)
        .select(
            "drug_name", *measure_columns("num_reports", "mean_severity", "risk_score")
        ),
        most_reports=F.max("num_reports"),
    )
    volume_weight, severity_weight = RISK_WEIGHTS
    drugs = drugs.withColumn(
        "normalized_score",
        volume_weight * col("num_reports") / lit(metrics["most_reports"]).cast("bigint")
        + severity_weight * col("mean_severity") / MAX_SERIOUSNESS,
    )
    ranked = rank_by_score(drugs, "risk_score", "raw_rank")
    return rank_by_score(ranked, "normalized_score", "normalized_rank")


def get_top_events(frame: DataFrame, per_drug: int = 5) -> DataFrame:
    """Return each drug's top events by signal score, with their share of the drug's reports."""
    drug_window = Window.partitionBy("drug_name")
    rank_window = drug_window.orderBy(
        round_for_ranking("signal_score").desc(), "adverse_event"
    )
    return (
        _score_pairs(frame)
        .select(
            "drug_name",
            row_number().over(rank_window).alias("signal_rank"),
            "adverse_event",
            "num_reports",
            "signal_score",
            try_divide("num_reports", F.sum("num_reports").over(drug_window)).alias(
                "share_of_drug"
            ),
        )
        .filter(col("signal_rank") <= per_drug)
    )


def get_severe_cases_for_top_signals(
    frame: DataFrame, num_signals: int = 20
) -> DataFrame:
    """Return all severe rows for the top ``num_signals`` pairs. Only those pairs are broadcast."""
    sort_cols = [round_for_ranking("signal_score").desc(), *PAIR]
    top_signals = (
        _score_pairs(frame)
        .orderBy(*sort_cols)
        .limit(num_signals)
        .select(
            row_number().over(Window.orderBy(*sort_cols)).alias("signal_rank"), *PAIR
        )
    )
    return (
        frame.filter("severity = 'Severe'")
        .join(broadcast(top_signals), list(PAIR))
        .select(
            "signal_rank",
            *PAIR,
            "report_id",
            "report_date",
            "age_group",
            "country",
            "manufacturer",
            "seriousness_score",
            "outcome",
        )
    )


def _score_pairs(frame: DataFrame) -> DataFrame:
    pairs = compute_tallies(frame.filter(all_not_null(*PAIR)), *PAIR)
    return pairs.select(*PAIR, *measure_columns("num_reports", "signal_score"))

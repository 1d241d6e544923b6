"""Deduplicate history and feed reports, canonicalize drug names and screen for safety signals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, when

from medsift.functions.reports import all_not_null
from medsift.jobs.case_table import PRECEDENCE_COLUMNS, to_case_versions
from medsift.operators.disproportionality import (
    MIN_PAIR_REPORTS,
    is_signal,
    reporting_ratio,
    build_contingency_tables,
)
from medsift.operators.drug_names import resolve_canonical_names
from medsift.operators.duplicates import cluster_duplicates
from medsift.operators.frame import to_frame
from medsift.operators.sieve import Sieve
from medsift.operators.skew import lookup_join
from medsift.operators.tallies import (
    PAIR,
    SCORE_TALLIES,
    tally_aggregates,
    measure_columns,
)
from medsift.operators.versions import latest_versions
from medsift.sources.store import Store
from medsift.workspace import materialize

CURATED_CASES = "curated_cases"
CURATED_SIGNALS = "curated_signals"


def run_curation(reports: DataFrame, store: Store) -> None:
    """Overwrite ``CURATED_CASES`` and ``CURATED_SIGNALS`` from reports with a nullable arrival id."""
    store.save(CURATED_CASES, curated_cases(reports))
    store.save(CURATED_SIGNALS, compute_case_signals(store.load(CURATED_CASES)))


def curated_cases(reports: DataFrame) -> DataFrame:
    """Return one report per duplicate cluster, with ``num_ids`` and its canonical ``drug_name``.

    Keeps the latest of each cluster's current versions, breaking ties by highest seriousness.
    Reports with no other version or duplicate skip the deduplication shuffle.
    """
    with_id = reports.filter("report_id IS NOT NULL")
    versions = to_case_versions(with_id, col("arrival_id"))
    clusters = materialize(cluster_duplicates(with_id).filter("cluster_size > 1"))
    duplicate_filter = Sieve.of_repeated(with_id, "report_id") | Sieve.of(
        clusters, "report_id"
    )
    singleton_defaults = {"cluster_id": col("report_id"), "cluster_size": lit(1)}
    cluster_window = Window.partitionBy("cluster_id").orderBy(
        desc("received_on"), desc("seriousness_score"), "report_id"
    )
    deduplicated = (
        latest_versions(
            duplicate_filter.caught(versions, "report_id"), PRECEDENCE_COLUMNS
        )
        .join(clusters, "report_id", "left")
        .withColumns(
            {
                name: coalesce(name, default)
                for name, default in singleton_defaults.items()
            }
        )
        .withColumn("place", row_number().over(cluster_window))
        .filter("place = 1")
        .drop("place")
    )
    cases = (
        duplicate_filter.passed(versions, "report_id")
        .withColumns(singleton_defaults)
        .unionByName(deduplicated)
    )
    drug_name_lookup = resolve_canonical_names(to_frame(with_id)).selectExpr(
        "drug_name AS suspect_drug", "preferred_name AS drug_name"
    )
    return lookup_join(
        cases, drug_name_lookup, ["suspect_drug"], spread_by="report_id"
    ).selectExpr(
        *versions.columns, "cluster_id", "cluster_size AS num_ids", "drug_name"
    )


def compute_case_signals(cases: DataFrame) -> DataFrame:
    """Score each drug-event pair in :func:`curated_cases` and flag safety signals."""
    scores = (
        cases.withColumn("adverse_event", col("primary_reaction"))
        .filter(all_not_null(*PAIR))
        .groupBy(*PAIR)
        .agg(*tally_aggregates(*SCORE_TALLIES), F.sum("num_ids").alias("num_ids"))
    )
    contingency_tables = build_contingency_tables(
        scores.selectExpr(*PAIR, "num_reports AS a")
    )
    return scores.join(contingency_tables, list(PAIR)).select(
        *PAIR,
        col("a").alias("num_cases"),
        "num_ids",
        *measure_columns("mean_severity", "signal_score"),
        when(col("a") >= MIN_PAIR_REPORTS, reporting_ratio()).alias("prr"),
        is_signal().alias("is_signal"),
    )

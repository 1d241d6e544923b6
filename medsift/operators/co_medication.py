"""Co-medication signal detection: drug-drug interactions and innocent bystander effects.

A case is a report id with all events and drugs from its report rows and its list of other drugs.
Both screens use case counts per drug, event, drug-event pair, drug-drug pair and drug-drug-event
triple.

Each case is aggregated once into a single row, with names encoded as numeric ids. Drug pairs are
generated within that row's partition, so only counts are shuffled afterwards.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
)

from medsift.functions.statistics import Z_95, exact_product_sql
from medsift.operators.disproportionality import (
    MIN_PAIR_REPORTS,
    is_signal,
    reporting_ratio,
)
from medsift.operators.sieve import Sieve
from medsift.operators.skew import lookup_join, index_distinct_values
from medsift.operators.tallies import PAIR
from medsift.session import partitions_sized_for, task_slots
from medsift.workspace import materialize, materialize_with_metrics

TILE_SIZE = 500


@dataclass(frozen=True)
class CaseCounts:
    """The ``cases`` with non-empty ``drugs`` and ``events``, and their aggregate counts.

    ``pairs`` holds the ``drug`` and ``event`` id pairs with enough cases for either screen.
    ``drug_names`` and ``event_names`` each hold an id-to-name lookup table and its size in bytes.
    ``entries`` is the number of input rows.
    """

    total: int
    entries: int
    cases: DataFrame
    pairs: DataFrame
    drug_names: tuple[DataFrame, int]
    event_names: tuple[DataFrame, int]


def count_cases(reports: DataFrame, other_drugs: DataFrame) -> CaseCounts:
    """Aggregate reports and drug lists into cases, ignoring nulls and duplicates."""
    rows = (
        reports.selectExpr(
            "report_id", "suspect_drug drug_name", "primary_reaction adverse_event"
        )
        .unionByName(
            other_drugs.select("report_id", "drug_name"), allowMissingColumns=True
        )
        .filter("report_id IS NOT NULL")
    )
    num_rows = rows.count()
    lookups = index_distinct_values(rows, "drug_name", "drug"), index_distinct_values(
        rows, "adverse_event", "event"
    )
    for lookup_df, size_bytes in lookups:
        rows = lookup_join(
            rows, lookup_df, lookup_df.columns[:1], "report_id", size_bytes
        )
    with partitions_sized_for(reports.sparkSession, num_rows):
        # Repartition first, because a map-side collect_set would sort entire input splits.
        cases, metrics = materialize_with_metrics(
            rows.repartition("report_id")
            .groupBy("report_id")
            .agg(
                collect_set("drug").alias("drugs"), collect_set("event").alias("events")
            )
            .filter("size(drugs) > 0 AND size(events) > 0")
            .drop("report_id"),
            total=count("*"),
        )
        case_drugs = cases.withColumn("drug", explode("drugs"))
        pairs = materialize(
            _count_cases_by(_explode_events(case_drugs), "of_pair", "drug", "event")
            .filter(col("of_pair") >= MIN_PAIR_REPORTS)
            .join(_count_cases_by(case_drugs, "of_drug", "drug"), "drug")
            .join(_count_cases_by(_explode_events(cases), "of_event", "event"), "event")
        )
    return CaseCounts(metrics["total"], num_rows, cases, pairs, *lookups)


def find_interactions(counts: CaseCounts) -> DataFrame:
    """Flag drug pairs reported with an event more often than their individual risks predict.

    The expected count adds each drug's excess odds to the baseline odds of cases with neither drug
    (Norén et al., 2008).
    """
    cooccurrences = _explode_triples(counts, counts.pairs, counts.pairs).filter(
        "drug < partner"
    )
    triples = _count_cases_by(cooccurrences, "of_all", "drug", "event", "partner")
    triples = _with_pair_counts(
        triples.filter(col("of_all") >= MIN_PAIR_REPORTS), counts
    )
    exposure_groups = {
        "first": ("of_pair - of_all", "of_drug - of_both"),
        "second": ("partner_pair - of_all", "of_partner - of_both"),
        "neither": ("rest_with_event", "rest"),
    }
    # Infinite odds evaluate to null.
    odds = {
        name: expr(
            f"if({cases} = 0, 0, try_divide({with_event}, {cases} - ({with_event})))"
        )
        for name, (with_event, cases) in exposure_groups.items()
    }
    additive_odds = "greatest(first, neither) + greatest(second, neither) - neither"
    return (
        _with_names(_with_margins(triples, counts), counts)
        .withColumns(odds)
        .withColumn(
            "odds", expr(f"if(first + second + neither IS NULL, NULL, {additive_odds})")
        )
        .selectExpr(
            "least(drug_name, partner_name) AS drug_a",
            "greatest(drug_name, partner_name) AS drug_b",
            "adverse_event",
            "of_all AS num_cases",
            "of_both AS num_exposed",
            "ifnull(of_both * odds / (1 + odds), of_both) AS expected_cases",
            "(num_cases + 0.5D) / (expected_cases + 0.5D) AS interaction_ratio",
            f"interaction_ratio * exp(-{Z_95}D / sqrt(num_cases)) AS ratio_lower",
            "ratio_lower > 1 AS is_signal",
        )
    )


def find_bystander_signals(counts: CaseCounts) -> DataFrame:
    """Find signals explained by a co-reported drug that is a signal without the first drug.

    A signal is explained if its reporting ratio falls below 1.5 when the other drug's cases are
    excluded. Excluding a drug that is a signal can only lower the ratio if the two drugs share a
    case with the event, so only those drugs are evaluated.
    """
    overall = ("of_pair", "of_drug", "of_event - of_pair", f"{counts.total} - of_drug")
    background = ("rest_with_event", "rest")
    without_partner = ("of_pair - of_all", "of_drug - of_both", *background)
    is_attenuated = (
        f"{exact_product_sql('2 * a', 'c + d')} < {exact_product_sql('3 * c', 'a + b')}"
    )

    signals = _with_contingency_table(counts.pairs, *overall).filter(is_signal())
    # A partner needs enough cases to be a signal after excluding the shared case.
    partners = counts.pairs.filter(col("of_pair") > MIN_PAIR_REPORTS)
    cooccurrences = _explode_triples(counts, signals, partners).filter(
        "drug != partner"
    )
    triples = _with_pair_counts(
        _count_cases_by(cooccurrences, "of_all", "drug", "event", "partner"), counts
    )
    # Prune on the ratio's lower bound, where every shared case has the event. Few triples pass.
    lower_bound_df = _with_background_counts(
        triples.withColumn("of_both", col("of_all")), counts
    )
    triples = (
        _with_contingency_table(lower_bound_df, *without_partner)
        .filter(is_attenuated)
        .select(*triples.columns)
    )

    flagged = (
        _with_contingency_table(_with_margins(triples, counts), *overall)
        .filter(is_signal())
        .withColumn("prr", reporting_ratio())
        .drop(*"abcd")
    )
    attenuated = (
        _with_contingency_table(flagged, *without_partner)
        .filter(is_attenuated)
        .withColumns({"cases_without": col("a"), "prr_without": reporting_ratio()})
        .drop(*"abcd")
    )
    partner_only = _with_contingency_table(
        attenuated, "partner_pair - of_all", "of_partner - of_both", *background
    )
    return (
        _with_names(partner_only.filter(is_signal()), counts)
        .withColumnsRenamed({"partner_name": "explaining_drug", "of_pair": "num_cases"})
        .select(
            *PAIR, "explaining_drug", "num_cases", "prr", "cases_without", "prr_without"
        )
    )


def _explode_events(cases: DataFrame) -> DataFrame:
    return cases.withColumn("event", explode("events"))


def _explode_drugs(cases: DataFrame) -> DataFrame:
    """Explode cases into ``drug`` and ``partners`` rows, tiling very long lists across tasks."""
    untiled = cases.filter(f"size(drugs) BETWEEN 2 AND {TILE_SIZE}").selectExpr(
        "*", "drugs partners"
    )
    tiled = (
        cases.filter(f"size(drugs) > {TILE_SIZE}")
        .withColumn("start", expr(f"explode(sequence(1, size(drugs), {TILE_SIZE}))"))
        .selectExpr(*cases.columns, f"slice(drugs, start, {TILE_SIZE}) AS partners")
        .repartition(task_slots(cases.sparkSession))
    )
    return untiled.union(tiled).select(
        "events", "partners", explode("drugs").alias("drug")
    )


def _explode_triples(
    counts: CaseCounts, drug_pairs: DataFrame, partner_pairs: DataFrame
) -> DataFrame:
    """Return one row per case, ``drug``, ``event`` and ``partner``, prefiltered by the pair tables.

    The filter allows false positives, but keeps or drops all rows of a triple, so counts are exact.
    """
    pair_key = ("drug", "event")
    exposures = Sieve.of(drug_pairs, *pair_key).caught(
        _explode_events(_explode_drugs(counts.cases)), *pair_key
    )
    cooccurrences = exposures.select(*pair_key, explode("partners").alias("partner"))
    return Sieve.of(partner_pairs, *pair_key).caught(cooccurrences, "partner", "event")


def _with_pair_counts(triples: DataFrame, counts: CaseCounts) -> DataFrame:
    """Add case counts for the event, each drug and each drug-event pair."""
    partners = counts.pairs.selectExpr(
        "drug AS partner", "event", "of_pair AS partner_pair", "of_drug AS of_partner"
    )
    return triples.join(partners, ["partner", "event"]).join(
        counts.pairs, ["drug", "event"]
    )


def _with_margins(triples: DataFrame, counts: CaseCounts) -> DataFrame:
    """Add counts of cases with both drugs (``of_both``) and with neither (``rest``)."""
    key_columns = {"low": least("drug", "partner"), "high": greatest("drug", "partner")}
    cooccurrences = _explode_drugs(counts.cases).selectExpr(
        "drug AS low", "explode(partners) AS high"
    )
    with partitions_sized_for(triples.sparkSession, counts.entries):
        triples = materialize(triples).withColumns(key_columns)
        candidates = Sieve.of(triples, *key_columns).caught(
            cooccurrences.filter("low < high"), *key_columns
        )
        joint_counts = materialize(_count_cases_by(candidates, "of_both", *key_columns))
    return _with_background_counts(
        triples.join(joint_counts, list(key_columns)), counts
    )


def _with_background_counts(triples: DataFrame, counts: CaseCounts) -> DataFrame:
    return triples.selectExpr(
        "*",
        f"{counts.total} - of_drug - of_partner + of_both AS rest",
        "of_event - of_pair - partner_pair + of_all AS rest_with_event",
    )


def _with_names(triples: DataFrame, counts: CaseCounts) -> DataFrame:
    """Add ``drug_name``, ``partner_name`` and ``adverse_event``."""
    (drugs, drug_bytes), (events, event_bytes) = counts.drug_names, counts.event_names
    triples = lookup_join(triples, drugs, ["drug"], "partner", drug_bytes)
    partners = drugs.toDF("partner_name", "partner")
    triples = lookup_join(triples, partners, ["partner"], "drug", drug_bytes)
    return lookup_join(triples, events, ["event"], "drug", event_bytes)


def _with_contingency_table(
    rows: DataFrame, a: str, exposed: str, c: str, unexposed: str
) -> DataFrame:
    cells = {"a": a, "b": f"{exposed} - ({a})", "c": c, "d": f"{unexposed} - ({c})"}
    return rows.withColumns({name: expr(sql) for name, sql in cells.items()})


def _count_cases_by(rows: DataFrame, output_column: str, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias(output_column))

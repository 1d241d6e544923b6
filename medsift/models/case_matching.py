"""Probabilistic record linkage for duplicate reports with different ids and missing or noisy fields.

Uses the Fellegi-Sunter model. A pair of reports has an agreement level for each field. The
probability of each level among matches (m) and non-matches (u) is estimated by unsupervised
expectation maximisation (EM). A pair's match weight is the sum of log2(m/u); missing fields add 0.

Candidate pairs far outnumber the reports, so they are never materialized or shuffled. They are
regenerated for each of three passes: counting patterns, counting weights, and filtering matches.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    nullif,
    sort_array,
    struct,
    trim,
    unix_date,
)

from medsift.functions.fingerprints import fingerprint
from medsift.functions.reports import (
    normalize_text,
    plausible_age,
    plausible_weight,
    distinct_reactions,
    seriousness_score,
    parse_date,
)
from medsift.models.convergence import fixed_point
from medsift.operators.blocking import (
    BlockingRule,
    generate_candidate_pairs,
    deduplicate_pairs,
)
from medsift.operators.skew import lookup_join
from medsift.session import overridden
from medsift.workspace import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FieldComparison:
    """Agreement levels for a field of reports ``l`` and ``r``: exact, fuzzy (``near``) or different.

    ``share`` names the column holding a value's relative frequency. It enables term frequency
    adjustment for fields whose values are too skewed for a single weight.
    """

    field: str
    near: tuple[str, ...] = ()
    share: str | None = None

    def first_guess(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial m and u for EM: matches mostly agree, non-matches mostly disagree."""
        num_agree_levels = len(self.near) + 1
        m, u = (
            np.append(np.full(num_agree_levels, p / num_agree_levels), 1 - p)
            for p in (0.95, 0.05)
        )
        return m, u

    def level(self) -> str:
        """Return SQL for the agreement level: 0 is equal, higher is less similar, -1 is unknown."""
        exact_match = f"l.{self.field} = r.{self.field}"
        conditions = [exact_match, *self.near, f"NOT {exact_match}"]
        branches = " ".join(
            f"WHEN {condition} THEN {level}"
            for level, condition in enumerate(conditions)
        )
        return f"CASE {branches} ELSE -1 END"


COMPARISONS = (
    FieldComparison(
        "drug", ("levenshtein(l.drug, r.drug, 2) >= 0",), share="drug_share"
    ),
    FieldComparison("event", share="event_share"),
    FieldComparison(
        "other_events", ("arrays_overlap(l.other_events, r.other_events)",)
    ),
    FieldComparison("day", ("abs(l.day - r.day) <= 14", "abs(l.day - r.day) <= 60")),
    FieldComparison("age", ("abs(l.age - r.age) <= 1",)),
    FieldComparison("weight", ("abs(l.weight - r.weight) <= 3",)),
    FieldComparison("sex"),
    FieldComparison("country"),
    FieldComparison("num_drugs"),
    FieldComparison("seriousness"),
)
FIELDS = tuple(comparison.field for comparison in COMPARISONS)

# Fields that often differ between duplicate reports, with tolerances for the numeric ones.
_TOLERANCES = {"day": 14, "age": 1, "weight": 3}
_NOISY_FIELDS = ("drug", "event", *_TOLERANCES)
_PATIENT_FIELDS = ("sex", "country")


def _build_blocking_rule(
    key_fields: Sequence[str], secondary_fields: Sequence[str] = ()
) -> BlockingRule:
    tolerances = {name: _TOLERANCES[name] for name in key_fields if name in _TOLERANCES}
    return BlockingRule(
        [name for name in key_fields if name not in tolerances],
        tolerances,
        secondary_fields,
    )


BLOCKING_RULES = (
    # Allow any two of the five noisy fields to be missing or wrong.
    *(
        _build_blocking_rule(fields, _PATIENT_FIELDS)
        for fields in combinations(_NOISY_FIELDS, 3)
    ),
    # Allow age, weight and one more to be missing or wrong if all the secondary fields agree.
    *(
        _build_blocking_rule(fields, (*_PATIENT_FIELDS, "num_drugs", "seriousness"))
        for fields in combinations(_NOISY_FIELDS[:3], 2)
    ),
    # Allow all patient demographics to be missing or wrong.
    _build_blocking_rule(("drug", "event", "day")),
)

MIN_MATCH_PROBABILITY = 0.5

# Convergence threshold: the largest per-iteration change in a probability or the prior log2 odds.
_TOLERANCE = 1e-4
# Each stored row holds a whole block of profiles and is memory- and CPU-heavy, so keep reads small.
# Whole-stage codegen would fuse the comparisons into a method too large for the JVM to compile.
_COMPARISON_CONF = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}


def match_cases(
    history: DataFrame, feed: DataFrame, min_probability: float = MIN_MATCH_PROBABILITY
) -> DataFrame:
    """Return links between report ids that likely describe the same case, with match evidence.

    Reports that agree on every field are first deduplicated into one profile. Each of its ids is
    linked to its lowest id, which also represents it in links to other profiles, so exact
    duplicates yield only one link each. The ``connected_components`` of the links are the cases.
    """
    reports = materialize(_fingerprint_reports(history, feed))
    profiles, metrics = materialize_with_metrics(
        _build_profiles(reports), profiles=count("*")
    )
    records = profiles.drop("profile", "is_shared")
    candidates = generate_candidate_pairs(
        records, "lowest_id", BLOCKING_RULES, with_records=True
    )
    with overridden(history.sparkSession, _COMPARISON_CONF):
        weight = expr(_fit_match_weight(_compare_profiles(candidates, "route")))
        scored_pairs = _compare_candidates(candidates, profiles).withColumn(
            "match_weight", weight
        )
        prior_log_odds = _fit_prior_log_odds(scored_pairs, metrics["profiles"])
        probability = 1 / (1 + F.pow(lit(2), -prior_log_odds - col("match_weight")))
        matches = materialize(
            scored_pairs.withColumn("match_probability", probability).filter(
                col("match_probability") >= min_probability
            )
        )
    release(profiles)
    return _build_report_links(matches, reports)


def _fingerprint_reports(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each report's id and cleaned fields, with their fingerprint as ``profile``."""
    other_events = array_except(distinct_reactions(), array(trim("primary_reaction")))
    fields = {
        "drug": normalize_text("suspect_drug"),
        "event": normalize_text("primary_reaction"),
        "other_events": nullif(sort_array(other_events), array()),
        "day": unix_date(parse_date("receive_date")),
        "age": plausible_age(),
        "weight": plausible_weight(),
        "sex": nullif("patient_sex", lit("Unknown")),
        "seriousness": seriousness_score(),
    }
    return (
        history.unionByName(feed.select(*history.columns))
        .filter("report_id IS NOT NULL")
        .withColumns(fields)
        .select("report_id", *FIELDS, fingerprint(FIELDS).alias("profile"))
    )


def _build_profiles(reports: DataFrame) -> DataFrame:
    """Return one row per profile, with its drug's frequency and its event's within that drug."""
    pair_counts = reports.groupBy("drug", "event").count()
    drug_total = F.sum("count").over(Window.partitionBy("drug"))
    frequencies = pair_counts.select(
        struct("drug", "event").alias("pair"),
        (drug_total / pair_counts.agg(F.sum("count")).scalar()).alias("drug_share"),
        (col("count") / drug_total).alias("event_share"),
    )
    profiles = (
        reports.groupBy("profile")
        .agg(
            *(first(field).alias(field) for field in FIELDS),
            F.min("report_id").alias("lowest_id"),
            (F.min("report_id") != F.max("report_id")).alias("is_shared"),
        )
        .withColumn("pair", struct("drug", "event"))
    )
    return lookup_join(profiles, frequencies, ["pair"], spread_by="profile").drop(
        "pair"
    )


def _compare_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute agreement levels per candidate pair, self-pairing profiles with multiple ids."""
    cross_pairs = _compare_profiles(
        deduplicate_pairs(candidates, BLOCKING_RULES),
        "left AS left_id",
        "right AS right_id",
    )
    shared_profiles = profiles.filter("is_shared").selectExpr(
        "struct(*) AS l", "struct(*) AS r"
    )
    self_pairs = _compare_profiles(
        shared_profiles,
        "l.profile",
        "l.lowest_id AS left_id",
        "r.lowest_id AS right_id",
    )
    return self_pairs.unionByName(cross_pairs, allowMissingColumns=True)


def _compare_profiles(pairs: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Compute the agreement levels and value frequencies of profiles ``l`` and ``r``."""
    return pairs.selectExpr(
        *passthrough_exprs,
        *(f"{c.level()} AS {c.field}" for c in COMPARISONS),
        *(
            f"least(l.{c.share}, r.{c.share}) AS {c.share}"
            for c in COMPARISONS
            if c.share
        ),
    )


def _fit_match_weight(comparison_vectors: DataFrame) -> str:
    """Estimate m and u, and return SQL for a pair's match weight.

    Spark counts pairs per blocking rule and agreement pattern; ``COMPARISONS`` bounds the number of
    patterns. A rule's blocking key fields agree by construction, so they count as unknown for it.
    """
    patterns = (
        comparison_vectors.groupBy("route", *FIELDS)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in ("route", *FIELDS)])
    )
    rule_ids = patterns["route"].to_numpy()
    counts = patterns["count"].to_numpy()
    blocking_keys = [rule.columns for rule in BLOCKING_RULES]
    levels = [
        np.where(
            np.array([field in key for key in blocking_keys])[rule_ids],
            -1,
            patterns[field].to_numpy(),
        )
        for field in FIELDS
    ]
    terms = []
    for comparison, (m, u) in zip(
        COMPARISONS, fit_agreement_probabilities(levels, rule_ids, counts)
    ):
        log.info("%s: m=%s u=%s", comparison.field, m.round(4), u.round(4))
        weights = [f"{weight}D" for weight in np.log2(m / u).tolist()]
        if comparison.share:
            weights[0] = f"log2({float(m[0])}D / {comparison.share})"
        terms.append(f"ifnull(get(array({', '.join(weights)}), {comparison.field}), 0)")
    return " + ".join(terms)


def fit_agreement_probabilities(
    levels: list[np.ndarray], rule_ids: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Estimate each field's m and u from pattern counts, with one match prior per blocking rule."""

    def estimate_level_probs(
        level: np.ndarray, weight: np.ndarray, pseudocounts: np.ndarray
    ) -> np.ndarray:
        """Return each known level's weighted frequency, smoothed with pseudocounts summing to 1."""
        level_counts = (
            np.bincount(level + 1, weight, len(pseudocounts) + 1)[1:] + pseudocounts
        )
        return level_counts / level_counts.sum()

    def estimate_params(match_probs: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """M-step: estimate m and u from each pattern's match probability."""
        matches = counts * match_probs
        non_matches = counts * (1 - match_probs)
        return [
            (
                estimate_level_probs(level, matches, m),
                estimate_level_probs(level, non_matches, u),
            )
            for level, (m, u) in zip(levels, initial_params)
        ]

    def compute_match_probs(
        prior: np.ndarray, params: list[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        odds = prior / (1 - prior)
        for level, (m, u) in zip(levels, params):
            odds *= np.append(m / u, 1.0)[level]
        return odds / (1 + odds)

    def run_em_step(match_probs: np.ndarray) -> np.ndarray:
        prior = (np.bincount(rule_ids, counts * match_probs) + 0.1) / (
            np.bincount(rule_ids, counts) + 1
        )
        return compute_match_probs(prior[rule_ids], estimate_params(match_probs))

    initial_params = [comparison.first_guess() for comparison in COMPARISONS]
    initial_probs = compute_match_probs(np.full(len(rule_ids), 0.1), initial_params)
    return estimate_params(
        fixed_point(run_em_step, initial_probs, _TOLERANCE, "The match weights")
    )


def _fit_prior_log_odds(scored_pairs: DataFrame, num_profiles: int) -> float:
    """Estimate the log2 odds that two random profiles match, iterating to a self-consistent prior."""
    histogram = scored_pairs.groupBy(F.round("match_weight", 1)).count().collect()
    weights, counts = np.array(sorted(histogram)).reshape(-1, 2).T
    num_pairs = num_profiles * (num_profiles + 1) / 2

    def to_log_odds(num_matches: np.ndarray) -> np.ndarray:
        return np.log2((num_matches + 1) / (num_pairs - num_matches + 1))

    def update_prior(prior_log_odds: np.ndarray) -> np.ndarray:
        return to_log_odds(counts @ (1 - 1 / (1 + 2 ** (prior_log_odds + weights))))

    return float(
        fixed_point(
            update_prior, to_log_odds(counts.sum() / 2), _TOLERANCE, "The match prior"
        )
    )


def _build_report_links(matches: DataFrame, reports: DataFrame) -> DataFrame:
    def build_field_list_sql(condition: str) -> str:
        name_exprs = (f"if({field} {condition}, '{field}', NULL)" for field in FIELDS)
        return f"concat_ws(',', {', '.join(name_exprs)})"

    evidence = expr(
        f"struct(match_weight, match_probability, {build_field_list_sql('> 0')} AS differing_fields,"
        f" {build_field_list_sql('< 0')} AS missing_fields) AS evidence"
    )
    cross_profile_links = matches.filter("left_id != right_id").select(
        "left_id", "right_id", evidence
    )
    self_matches = matches.filter("left_id = right_id").select(
        "profile", "left_id", evidence
    )
    report_ids = reports.select("profile", "report_id").distinct()
    same_profile_links = (
        lookup_join(report_ids, self_matches, ["profile"], spread_by="report_id")
        .filter("left_id != report_id")
        .select("left_id", "report_id", "evidence")
    )
    return (
        cross_profile_links.union(same_profile_links)
        .groupBy(
            least("left_id", "right_id").alias("report_id_a"),
            greatest("left_id", "right_id").alias("report_id_b"),
        )
        .agg(F.max("evidence").alias("evidence"))
        .select("report_id_a", "report_id_b", "evidence.*")
    )

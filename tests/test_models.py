"""Validate the models against dense reference solutions, synthetic data and holdout sets."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from medsift.models import drug_clusters, triage
from medsift.models.case_matching import BLOCKING_RULES, match_cases
from medsift.models.drug_clusters import cluster_drugs
from medsift.models.fatality import estimate_fatality_odds
from medsift.models.forecast import forecast_total, forecast_volume
from medsift.models.gamma_mixture import (
    GammaMixture,
    summarize_mixtures,
    fit_prior,
    posterior,
)
from medsift.operators.blocking import (
    BlockingRule,
    generate_candidate_pairs,
    deduplicate_pairs,
)
from medsift.operators.frame import to_frame
from medsift.plans.cases.queries import probabilistic_case_matching
from medsift.plans.learning import queries as learning
from medsift.plans.signals.queries import empirical_bayes_signals
from medsift.sources.tables import history
from tests.support import assert_rows, make_feed, report, reports, to_tuples

PRIOR = GammaMixture(np.array([0.5, 3.0]), np.array([0.1, 3.0]), np.array([0.2, 0.8]))


def table(data_dir: str, name: str = "adverse_reports") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("tables", ["blank", "empty"])
@pytest.mark.parametrize(
    "query",
    [
        learning.adjusted_fatality_odds,
        learning.drug_profile_clusters,
        learning.monthly_volume_forecast,
        empirical_bayes_signals,
        probabilistic_case_matching,
    ],
)
def test_models_return_no_rows_without_training_data(spark, data_dirs, query, tables):
    assert to_tuples(query(spark, data_dirs[tables])) == []


@pytest.mark.parametrize("tables, least_area", [("sf0.001", 0.62), ("sf0.01", 0.74)])
def test_triage_meets_auc_and_brier_targets_on_unseen_data(
    spark, data_dirs, tables, least_area
):
    scored = as_pandas(
        learning.serious_report_triage(spark, data_dirs[tables])
    ).dropna()
    serious = scored.is_serious.astype(bool)
    auc = (scored.probability.rank()[serious].mean() - (serious.sum() + 1) / 2) / (
        ~serious
    ).sum()
    assert auc >= least_area
    assert ((scored.probability - serious) ** 2).mean() < serious.var()


@pytest.mark.parametrize("tables", ["odd", "blank", "empty"])
def test_triage_scores_every_report_using_only_its_features(spark, data_dirs, tables):
    scored = as_pandas(learning.serious_report_triage(spark, data_dirs[tables]))
    feed = table(data_dirs[tables], "report_feed")
    assert sorted(scored.arrival_id) == sorted(feed.arrival_id)
    assert scored.probability.between(0, 1).all()
    features = [
        "suspect_drug",
        "primary_reaction",
        "patient_age_years",
        "patient_sex",
        "country",
    ]
    by_features = feed.merge(scored).groupby(features, dropna=False)
    assert (by_features.probability.nunique() == 1).all()


def dense_odds_ratios(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["report_id", "suspect_drug", "is_fatal"])
    pdf = pdf[pdf.patient_age_years.between(0, 120) & (pdf.num_drugs >= 1)]
    drugs = (
        pdf.astype({"is_fatal": int})
        .groupby("suspect_drug")
        .is_fatal.agg(["size", "sum"])
    )
    drugs = drugs[drugs["size"] > 10]
    age = (pdf.patient_age_years - 50) / 10
    is_male = pdf.patient_sex == "Male"
    indicators = (pdf.suspect_drug == drug for drug in drugs.index)
    x = np.column_stack(
        [np.ones(len(pdf)), age, np.log(pdf.num_drugs), is_male, *indicators]
    )
    ridge = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        gradient = x.T @ (p - pdf.is_fatal.to_numpy(float)) + ridge @ beta
        beta -= np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, gradient) / 2
    return drugs.assign(odds_ratio=np.exp(beta[4:]))


def assert_near_dense_fit(df):
    actual = as_pandas(estimate_fatality_odds(df)).set_index("drug_name").sort_index()
    expected = dense_odds_ratios(as_pandas(df))
    assert list(actual.index) == list(expected.index)
    np.testing.assert_array_equal(
        actual[["num_reports", "num_fatal"]], expected[["size", "sum"]]
    )
    np.testing.assert_allclose(actual.odds_ratio, expected.odds_ratio, rtol=0.002)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fatality_odds_match_dense_fit(spark, data_dirs, tables):
    assert_near_dense_fit(history(spark, data_dirs[tables]))


def test_fatality_odds_converge_under_perfect_separation_by_age(spark):
    rows = [
        report(
            1,
            f"D{age // 25}",
            patient_age_years=float(age),
            num_drugs=1,
            is_fatal=age > 90,
        )
        for age in range(100)
    ]
    assert_near_dense_fit(reports(spark, rows * 30))
    assert estimate_fatality_odds(reports(spark, rows[:50])).isEmpty()


@pytest.mark.parametrize(
    "tables, most_left", [("sf0.001", 0.45), ("sf0.01", 0.45), ("odd", 1)]
)
def test_drug_clustering_converges_with_low_inertia(
    spark, data_dirs, tables, most_left
):
    pdf = table(data_dirs[tables]).dropna(subset=["report_id", "suspect_drug"])
    flags = [
        "is_fatal",
        "is_life_threat",
        "is_hospitalized",
        "is_disabling",
        "patient_recovered",
    ]
    by_drug = (
        pdf[flags]
        .eq(True)
        .assign(serious=pdf.serious == "Yes")
        .groupby(pdf.suspect_drug)
    )
    profiles = by_drug.mean()[by_drug.size() > 10]
    actual = as_pandas(learning.drug_profile_clusters(spark, data_dirs[tables]))
    actual = actual.set_index("drug_name").sort_index()
    assert list(actual.index) == list(profiles.index) and set(actual.cluster_no) == {
        1,
        2,
        3,
        4,
        5,
    }
    centroids = profiles.groupby(actual.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    residuals = distances[np.arange(len(actual)), actual.cluster_no - 1]
    np.testing.assert_allclose(actual.distance, residuals, atol=1e-12)
    assert (residuals <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    assert (residuals**2).sum() <= most_left * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_drug_clustering_raises_when_not_converged(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(drug_clusters, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(drug_clusters, "MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        cluster_drugs(history(spark, data_dirs["sf0.001"]))


def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark):
    rows = [report(1, drug, is_fatal=drug == "C") for drug in "ABC" * 11]
    expected = [("A", 11, 1, 0.0), ("B", 11, 1, 0.0), ("C", 11, 2, 0.0)]
    assert_rows(cluster_drugs(reports(spark, rows)), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_error_is_comparable_to_trailing_mean_baseline(
    spark, data_dirs, tables
):
    pdf = table(data_dirs[tables]).dropna(
        subset=["report_id", "suspect_drug", "receive_date"]
    )
    pdf = pdf[pdf.receive_date.str.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}")]
    months = pd.to_datetime(pdf.receive_date, errors="coerce").dt.to_period("M")
    counts = pd.crosstab(pdf.suspect_drug, months)
    counts = counts.reindex(
        columns=pd.period_range(months.min(), months.max()), fill_value=0
    )
    counts = counts[counts.iloc[:, :-6].sum(axis=1) > 10]
    result = as_pandas(learning.monthly_volume_forecast(spark, data_dirs[tables]))
    result = result.pivot(index="drug_name", columns="report_month")
    actual = counts.to_numpy()[:, -6:]
    forecast = result.forecast_reports.to_numpy()
    assert list(result.index) == list(counts.index) and (forecast >= 0).all()
    assert list(result.actual_reports) == [
        str(counts.columns[-6] + step) for step in range(12)
    ]
    np.testing.assert_array_equal(
        result.actual_reports, np.hstack([actual, actual * np.nan])
    )
    baseline = counts.to_numpy()[:, -18:-6].mean(axis=1, keepdims=True)
    assert ((forecast[:, :6] - actual) ** 2).sum() <= 1.25 * (
        (baseline - actual) ** 2
    ).sum()


def test_forecast_has_no_leakage_from_holdout_months(spark, data_dirs):
    df = to_frame(history(spark, data_dirs["sf0.001"]))
    baseline_df = forecast_volume(df).drop("actual_reports")
    holdout_start = min(month for _, month, _ in to_tuples(baseline_df))
    inflated_df = df.union(df.where(df.report_date >= holdout_start))
    assert_rows(
        forecast_volume(inflated_df).drop("actual_reports"), to_tuples(baseline_df)
    )


def test_total_forecast_captures_trend_and_seasonality_given_two_years_of_data():
    season = np.array([2.0] + [1.0] * 11)
    totals = np.concatenate([season * 100, season * 110, season * 121])
    forecast = forecast_total(totals, 13)
    assert forecast[12] > forecast[0] > totals[-12:].mean() * 1.3 > forecast[1]
    assert forecast_total(np.concatenate([np.zeros(24), np.ones(12)]), 2).tolist() == [
        1,
        1,
    ]


def test_fit_prior_recovers_parameters_from_simulated_counts():
    rng = np.random.default_rng(0)
    component = rng.choice(2, 400_000, p=PRIOR.weight)
    expected = rng.choice([0.2, 1.0, 5.0, 25.0], len(component))
    ratio = rng.gamma(PRIOR.shape[component], 1 / PRIOR.rate[component])
    observed = rng.poisson(expected * ratio)
    reported = np.stack([observed, expected])[:, observed > 0]
    unique_pairs, frequencies = np.unique(reported, axis=1, return_counts=True)
    np.testing.assert_allclose(fit_prior(*unique_pairs, frequencies), PRIOR, rtol=0.08)


def test_posterior_summaries_match_simulation():
    rng = np.random.default_rng(0)
    mixtures = posterior(
        PRIOR, np.array([1, 1, 4, 40, 10**9]), np.array([1e-4, 30, 0.3, 2, 4e8])
    )
    for shape, rate, weight, *actual in zip(
        *mixtures, *summarize_mixtures(mixtures, [0.05, 0.95])
    ):
        component = rng.choice(2, 2_000_000, p=weight / weight.sum())
        draws = rng.gamma(shape[component], 1 / rate[component])
        simulated = [math.exp(np.log(draws).mean()), *np.quantile(draws, [0.05, 0.95])]
        np.testing.assert_allclose(actual, simulated, rtol=0.01)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_empirical_bayes_ranks_all_pairs_using_stratified_expected_counts(
    spark, data_dirs, tables
):
    pdf = table(data_dirs[tables]).dropna(
        subset=["report_id", "suspect_drug", "primary_reaction"]
    )
    stratum = pdf.groupby(["age_group", "patient_sex"], dropna=False).ngroup()
    drug_counts = pd.crosstab(pdf.suspect_drug, stratum)
    event_counts = pd.crosstab(pdf.primary_reaction, stratum)
    expected = (drug_counts / drug_counts.sum()) @ event_counts.T
    observed = pdf.groupby(["suspect_drug", "primary_reaction"]).size()
    actual = as_pandas(empirical_bayes_signals(spark, data_dirs[tables]))
    actual = actual.set_index(["drug_name", "adverse_event"]).sort_index()
    assert actual.num_reports.to_dict() == observed.to_dict()
    np.testing.assert_allclose(
        actual.expected_reports, [expected.at[key] for key in actual.index]
    )
    assert (
        (0 < actual.eb05) & (actual.eb05 < actual.ebgm) & (actual.ebgm < actual.eb95)
    ).all()
    assert (
        actual.signal_rank == actual.ebgm.round(8).rank(method="min", ascending=False)
    ).all()
    outliers = actual[(actual.num_reports == 1) & (actual.raw_ratio > 5)]
    assert len(outliers) and (outliers.ebgm < outliers.raw_ratio).all()


@pytest.mark.parametrize("tile_size", [7, 1000])
def test_blocking_candidates_match_brute_force(spark, tile_size):
    rng = random.Random(0)
    values = (["A"] * 8 + ["B", None], [None, *range(-9, 30)], ["F", None])
    rows = [(i, *map(rng.choice, values)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, drug string, age int, sex string")
    actual = generate_candidate_pairs(
        df, "id", [BlockingRule(["drug"], {"age": 2}, ["sex"])], tile_size
    )
    valid_rows = [row for row in rows if None not in row[:3]]
    age_matches = (
        (a, b) for a, b in combinations(valid_rows, 2) if abs(a[2] - b[2]) <= 2
    )
    assert_rows(
        actual.distinct(),
        [(a[0], b[0], 0) for a, b in age_matches if a[1::2] == b[1::2]],
    )


@pytest.mark.parametrize("strangers", [600, 6000])
def test_blocking_retains_duplicates_with_two_noisy_fields_under_skew(spark, strangers):
    rng = random.Random(1)
    cardinalities = {
        "event": 30,
        "day": 3000,
        "age": 80,
        "weight": 70,
        "sex": 2,
        "num_drugs": 4,
    }
    rows = [
        {"id": i, "drug": "COMMON", "country": "XA", "seriousness": 0}
        | {
            name: rng.randrange(cardinality)
            for name, cardinality in cardinalities.items()
        }
        for i in range(strangers)
    ]
    for row in rows[:200]:
        offsets = {"event": 1, "day": 3, "age": 1, "weight": 1}
        noise = {
            c: rng.choice([None, row[c] + offsets[c]])
            for c in rng.sample(list(offsets), 2)
        }
        rows.append(row | noise | {"id": row["id"] + strangers})
    actual = generate_candidate_pairs(spark.createDataFrame(rows), "id", BLOCKING_RULES)
    assert (
        actual.where(f"right - left = {strangers}").select("left").distinct().count()
        == 200
    )


def test_triage_training_stops_on_convergence_and_raises_at_max_iterations(
    spark, data_dirs, tmp_path, monkeypatch
):
    df = history(spark, data_dirs["sf0.001"])
    assert 3 < triage.train_triage(df, str(tmp_path / "model")) < triage.MAX_ITERATIONS
    monkeypatch.setattr(triage, "MAX_ITERATIONS", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        triage.train_triage(df, str(tmp_path / "cut short"))


def random_case(rng: random.Random, case_number: int) -> dict:
    """Generate a synthetic report with random patient and event attributes."""
    events = [f"event {rng.randrange(40)}" for _ in range(rng.randint(1, 3))]
    return report(
        f"case-{case_number}",
        "".join(rng.choices("ABC", k=3)) * 3 if rng.random() < 0.67 else "COMMON",
        events[0],
        reactions="; ".join(events),
        receive_date=str(date(2020, 1, 1) + timedelta(rng.randrange(700))),
        patient_age_years=float(rng.randrange(18, 90)),
        patient_weight_kg=rng.randrange(500, 1100) / 10,
        patient_sex=rng.choice(["Female", "Male"]),
        country=rng.choice(["XA", "XA", "XB", "XC"]),
        num_drugs=rng.randint(1, 5),
        is_hospitalized=rng.random() < 0.3,
    )


def make_noisy_duplicate(rng: random.Random, case: dict) -> dict:
    shifted_date = date.fromisoformat(case["receive_date"]) + timedelta(
        rng.randint(0, 10)
    )
    perturbations = [
        {"patient_age_years": None},
        {"patient_age_years": case["patient_age_years"] + 1},
        {"patient_weight_kg": None},
        {"patient_weight_kg": case["patient_weight_kg"] - 1.5},
        {"receive_date": "n/a"},
        {"reactions": case["primary_reaction"]},
        {"primary_reaction": None, "reactions": None},
        {"suspect_drug": case["suspect_drug"].lower() + "e"},
    ]
    overrides = {
        "report_id": f"re{case['report_id']}",
        "receive_date": str(shifted_date),
    }
    return case | overrides | rng.choice(perturbations)


def test_case_matching_finds_injected_duplicates_without_labels(spark):
    rng = random.Random(4)
    cases = [random_case(rng, i) for i in range(4000)]
    duplicates = [make_noisy_duplicate(rng, case) for case in cases[:300]]
    exact_copies = [cases[-1] | {"report_id": f"copy-{i}"} for i in range(2000)]
    history_df = reports(spark, cases + duplicates[:150] + cases[:50])
    links = match_cases(history_df, make_feed(spark, duplicates[150:], exact_copies))
    actual = {row[:2] for row in to_tuples(links)}
    exact_pairs = {(cases[-1]["report_id"], copy["report_id"]) for copy in exact_copies}
    noisy_pairs = {
        (case["report_id"], copy["report_id"]) for case, copy in zip(cases, duplicates)
    }
    assert exact_pairs <= actual
    assert len(actual & noisy_pairs) >= 0.95 * len(noisy_pairs)
    assert len(actual & noisy_pairs) >= 0.95 * len(actual - exact_pairs)


def test_non_matching_pairs_in_large_block_are_not_materialized(spark, stored_rows):
    rng = random.Random(5)
    cases = [random_case(rng, i) for i in range(2000)]
    shared_cols = (
        "suspect_drug",
        "primary_reaction",
        "patient_sex",
        "country",
        "num_drugs",
    )
    block = [
        case | {name: cases[0][name] for name in shared_cols} for case in cases[:300]
    ]
    dupes = [make_noisy_duplicate(rng, case) for case in cases[-200:]]
    assert (
        match_cases(
            reports(spark, block + cases[300:]), make_feed(spark, dupes)
        ).count()
        >= 190
    )
    assert max(stored_rows) < 10_000


@pytest.mark.parametrize("tile_size", [7, 1000])
def test_pairs_are_deduplicated_across_bands_and_blocking_rules(spark, tile_size):
    rng = random.Random(2)
    values = (["A", "B", None], [None, *range(-5, 12)], [None, *range(9)])
    rows = [(i, *map(rng.choice, values)) for i in range(150)]
    df = spark.createDataFrame(rows, "id int, drug string, age int, day int")
    rules = [
        BlockingRule(["drug"], {"age": 2}),
        BlockingRule([], {"age": 2, "day": 1}, ["drug"]),
    ]
    pairs = generate_candidate_pairs(df, "id", rules, tile_size, with_records=True)

    def is_close(left, right, tolerance):
        return None not in (left, right) and abs(left - right) <= tolerance

    expected = [
        (a[0], b[0], 0 if a[1] else 1)
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
        and is_close(a[2], b[2], 2)
        and (a[1] or is_close(a[3], b[3], 1))
    ]
    assert_rows(
        deduplicate_pairs(pairs, rules).select("left", "right", "route"), expected
    )


def test_links_are_ordered_unique_and_meet_threshold_on_edge_case_data(
    spark, data_dirs
):
    links = as_pandas(probabilistic_case_matching(spark, data_dirs["odd"]))
    assert (links.report_id_a < links.report_id_b).all()
    assert not links.duplicated(["report_id_a", "report_id_b"]).any()
    assert links.match_probability.between(0.5, 1).all()

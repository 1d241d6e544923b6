"""Test that approximate aggregates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from medsift.operators.frame import to_frame
from medsift.operators.sampling import sample_cases
from medsift.operators.sketches import QUANTILES, case_sketches, estimate_cases
from medsift.plans.analytics.queries import (
    approx_distinct_cases,
    approx_patient_quantiles,
)
from medsift.plans.cases.queries import review_sample
from medsift.sources.tables import history
from tests.support import assert_rows, to_tuples

DATASETS = ["sf0.01", "odd", "blank", "empty"]


@pytest.mark.parametrize("tables", DATASETS)
def test_approx_distinct_cases_is_within_tolerance(spark, data_dirs, tables):
    ids_by_group = defaultdict(list)
    history_df = history(spark, data_dirs[tables]).filter("report_id IS NOT NULL")
    for drug, year, report_id in to_tuples(
        history_df.select("suspect_drug", "year", "report_id")
    ):
        ids_by_group["year", drug, year].append(report_id)
        ids_by_group["all", drug, None].append(report_id)
    actual = to_tuples(approx_distinct_cases(spark, data_dirs[tables]))
    assert len(actual) == len(ids_by_group)
    for *key, num_reports, estimate in actual:
        exact_count = len(set(ids_by_group[tuple(key)]))
        assert num_reports == len(ids_by_group[tuple(key)])
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_overlapping_sketches_merge_without_double_counting(spark):
    def make_sketch(start: int, end: int):
        df = spark.range(start, end)
        return case_sketches(
            df.selectExpr("string(id) report_id", "'A' suspect_drug", "1 year")
        )

    merged_df = estimate_cases(
        make_sketch(0, 200_000).union(make_sketch(100_000, 300_000))
    )
    estimates = [row.approx_cases for row in merged_df.collect()]
    assert estimates == [pytest.approx(300_000, rel=0.03)] * 2


@pytest.mark.parametrize("tables", DATASETS)
def test_approx_quantiles_are_observed_values_within_rank_error(
    spark, data_dirs, tables
):
    values = defaultdict(list)
    history_df = history(spark, data_dirs[tables])
    for drug, age, weight in to_tuples(
        history_df["suspect_drug", "patient_age_years", "patient_weight_kg"]
    ):
        values[drug, "age"] += [age] if age is not None and 0 <= age <= 120 else []
        values[drug, "weight"] += (
            [weight] if weight is not None and 0 < weight <= 400 else []
        )
    actual = to_tuples(approx_patient_quantiles(spark, data_dirs[tables]))
    assert len(actual) == sum(len(group) > 10 for group in values.values())
    for drug, attribute, n, *estimates in actual:
        group = sorted(values[drug, attribute])
        assert n == len(group) and estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert estimate in group
            assert bisect_left(group, estimate) <= (quantile + 0.01) * n + 1
            assert bisect_right(group, estimate) >= (quantile - 0.01) * n - 1


@pytest.mark.parametrize("tables", DATASETS)
def test_samples_up_to_twenty_cases_uniformly_per_stratum(spark, data_dirs, tables):
    strata = defaultdict(set)
    sampled_ids = defaultdict(list)
    df = to_frame(history(spark, data_dirs[tables])).filter("report_id IS NOT NULL")
    for drug, severity, report_id in to_tuples(
        df.select("drug_name", "severity", "report_id")
    ):
        strata[drug, severity].add(report_id)
    relative_ranks = []
    for drug, severity, report_id, size, weight in to_tuples(
        review_sample(spark, data_dirs[tables])
    ):
        ids = strata[drug, severity]
        assert report_id in ids and size == len(ids) and weight == size / min(size, 20)
        sampled_ids[drug, severity].append(report_id)
        relative_ranks += (
            [(sorted(ids).index(report_id) + 0.5) / size] if size > 20 else []
        )
    for stratum, ids in strata.items():
        assert (
            len(sampled_ids[stratum])
            == len(set(sampled_ids[stratum]))
            == min(len(ids), 20)
        )
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 1.5 * math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, data_dirs):
    df = to_frame(history(spark, data_dirs["odd"]))
    sample = to_tuples(sample_cases(df))
    assert_rows(sample_cases(df.union(df.filter("is_fatal")).repartition(5)), sample)
    assert set(to_tuples(sample_cases(df, seed=1))) != set(sample)

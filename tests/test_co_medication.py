"""Test that co-medication screens materialize cases and counts, not per-case drug combinations."""

from itertools import combinations

import pytest

from medsift.operators import co_medication
from tests.support import assert_rows, report, reports


def make_case_counts(spark, cases: list[tuple[str, str]]) -> co_medication.CaseCounts:
    """Build case counts from (drugs, event) pairs, where each drug is a single letter."""
    rows = [
        report(index, drugs[0], event) for index, (drugs, event) in enumerate(cases)
    ]
    drug_rows = [
        (str(index), drug) for index, (drugs, _) in enumerate(cases) for drug in drugs
    ]
    other_drugs_df = spark.createDataFrame(
        drug_rows, "report_id string, drug_name string"
    )
    return co_medication.count_cases(reports(spark, rows), other_drugs_df)


@pytest.mark.parametrize("tile_size", [4, 500])
def test_case_is_materialized_once_regardless_of_drug_count(
    spark, stored_rows, monkeypatch, tile_size
):
    monkeypatch.setattr(co_medication, "TILE_SIZE", tile_size)
    result_df = co_medication.find_interactions(
        make_case_counts(spark, [("FEDCBA", "x")] * 40)
    )
    expected = [(*drugs, "x", 40, 40) for drugs in combinations("ABCDEF", 2)]
    assert_rows(result_df.select(*result_df.columns[:5]), expected)
    assert max(stored_rows) == 40


def test_co_medications_that_cannot_explain_signal_are_not_materialized(
    spark, stored_rows
):
    cases = [("ABCDEFGHIJKLMNOP", "x")] * 5 + [("Z", "y")] * 40 + [("Z", "x")]
    assert co_medication.find_bystander_signals(
        make_case_counts(spark, cases)
    ).isEmpty()
    assert max(stored_rows) == len(cases)

"""Test the report frame's derived columns and the indicators on small, hand-checkable inputs."""

import pytest

from medsift.operators.frame import FRAME_INPUTS, to_frame
from medsift.operators.indicators import BATCH_INDICATORS, RUNNING_INDICATORS
from medsift.sources.tables import history
from tests.support import assert_rows, report, reports, to_tuples


@pytest.fixture
def indicator(spark):
    return lambda name, rows: BATCH_INDICATORS[name].compute(
        to_frame(reports(spark, rows))
    )


def test_seriousness_score_sums_flag_weights_and_ignores_nulls(spark):
    flags = ["is_fatal", "is_life_threat", "is_hospitalized", "is_disabling"]
    rows = [
        *({flag: True} for flag in flags),
        dict.fromkeys(flags, True),
        {"is_fatal": False},
        {},
    ]
    scores_df = to_frame(reports(spark, rows)).select("seriousness_score")
    assert to_tuples(scores_df) == [(4,), (3,), (2,), (1,), (10,), (0,), (0,)]


def test_severe_requires_exact_yes_regardless_of_flags(spark):
    rows = [
        {"serious": text, "is_fatal": True}
        for text in ("Yes", "yes", "Yes ", "No", None)
    ]
    severities_df = to_frame(reports(spark, rows)).select("severity")
    assert to_tuples(severities_df) == [("Severe",)] + [("Non-Severe",)] * 4


def test_null_recovery_counts_as_not_recovered(spark):
    rows = [{"patient_recovered": value} for value in (True, False, None)]
    outcomes_df = to_frame(reports(spark, rows)).select("outcome")
    assert to_tuples(outcomes_df) == [
        ("Recovered",),
        ("Not Recovered",),
        ("Not Recovered",),
    ]


def test_to_frame_requires_only_declared_input_columns(spark):
    assert len(to_frame(reports(spark, [{}]).select(*FRAME_INPUTS)).columns) == 13


def test_report_counts_include_duplicates_and_exclude_null_ids(indicator):
    rows = [report(1), report(1), report(None), report(None, "B"), report(2, None)]
    assert to_tuples(indicator("top_drugs", rows)) == [("A", 2), (None, 1), ("B", 0)]


def test_severe_reports_lists_drugs_with_severe_rows_even_if_id_is_null(indicator):
    rows = [
        report(None, "A", serious="Yes"),
        report(1, "A"),
        report(2, "B", serious="No"),
    ]
    assert_rows(indicator("severe_reports", rows), [("A", 0)])


def test_null_event_has_zero_overall_count_but_is_counted_in_severe_events(indicator):
    rows = [
        report(1, event=None, serious="Yes"),
        report(None, event="x", serious="Yes"),
    ]
    assert_rows(indicator("adverse_events", rows), [(None, 0), ("x", 1)])
    assert_rows(indicator("severe_adverse_events", rows), [(None, 1), ("x", 0)])


def test_months_use_date_string_prefix_and_sort_nulls_first(indicator):
    dates = ("n/a", "20200105", "2020-01-05", None, "2020-01")
    rows = [report(receive_date=text) for text in dates]
    expected = [(None, 1), ("2020-01", 2), ("2020010", 1), ("n/a", 1)]
    assert to_tuples(indicator("monthly_reports", rows)) == expected


def test_scores_are_weighted_sums_of_raw_count_and_mean_over_all_rows(indicator):
    rows = [report(1, is_fatal=True), report(2), report(None, is_hospitalized=True)]
    assert to_tuples(indicator("risk_score", rows)) == [
        ("A", 2, 2.0, 2 * 0.4 + 2.0 * 0.6)
    ]
    assert to_tuples(indicator("signal_detection", rows)) == [
        ("A", "x", 2, 2.0, 2 * 0.3 + 2.0 * 0.7)
    ]


def test_rates_require_more_than_ten_reports_and_exclude_null_flags(indicator):
    rows = [report(drug="ten", is_fatal=True)] * 10 + [report(None, "ten")]
    rows += [report(drug="unknown")] * 11 + [report(drug="safe", is_fatal=False)] * 11
    rows += [report(drug="half")] * 10 + [report(1, "half", is_fatal=False)]
    rows += [report(None, "half", is_fatal=True)]
    expected = [("half", 11, 0.5), ("safe", 11, 0.0), ("unknown", 11, None)]
    assert to_tuples(indicator("fatality_by_drug", rows)) == expected


@pytest.mark.parametrize(
    "indicators", [BATCH_INDICATORS, RUNNING_INDICATORS], ids=lambda s: s.name
)
def test_shared_aggregation_matches_individually_computed_indicators(
    spark, data_dirs, indicators
):
    df = to_frame(history(spark, data_dirs["odd"]))
    shared_results = indicators.results(indicators.tallies(df))
    for spec in indicators:
        assert dict(shared_results[spec.name].dtypes) == spec.types
        assert_rows(shared_results[spec.name], to_tuples(spec.compute(df)))


def test_ranked_indicators_sort_descending_with_nulls_last(spark, data_dirs):
    df = to_frame(history(spark, data_dirs["sf0.001"]))
    ranked_indicators = [
        spec for spec in BATCH_INDICATORS if spec.sorted_by in spec.columns
    ]
    assert len(ranked_indicators) == 7
    for spec in ranked_indicators:
        values = spec.compute(df).toArrow()[spec.sorted_by].to_pylist()
        assert values == sorted(
            values, key=lambda value: (value is None, -(value or 0))
        )

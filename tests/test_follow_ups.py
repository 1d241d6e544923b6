"""Test reporting timeliness, case escalations and subgroup signals against hand-computed results."""

import pytest

from medsift.operators.disproportionality import screen_subgroups
from medsift.operators.follow_ups import find_escalations, compute_timeliness
from medsift.operators.frame import to_frame
from tests.support import assert_rows, make_feed, report, reports


def test_timeliness_uses_first_arrival_and_fifteen_day_deadline(spark):
    days = ["2026-01-01", "2025-12-17", "2025-12-16", "2026-02-01", "n/a"]
    severe = [report(day, receive_date=day, serious="Yes") for day in days]
    non_severe = [
        report("mild", receive_date="2025-01-01"),
        report(None, receive_date="2020-01-01"),
    ]
    result_df = compute_timeliness(make_feed(spark, severe + non_severe, severe))
    assert_rows(result_df, [(None, 4, 15, 365, 3, 1, 1 / 3)])


def test_escalation_requires_new_outcome_on_existing_case(spark):
    history = [
        report(1, is_hospitalized=True),
        report(1, is_fatal=False),
        report(2),
        report(None),
    ]
    feed_rows = [
        report(1, is_hospitalized=True),
        report(1, is_fatal=True),
        report(1, is_fatal=True, is_disabling=True),
        report(2, is_fatal=False),
        report("unknown case", is_fatal=True),
        report(None, is_fatal=True),
    ]
    result_df = find_escalations(reports(spark, history), make_feed(spark, feed_rows))
    assert_rows(result_df, [("1", "is_fatal", 2), ("1", "is_disabling", 3)])


def test_escalations_include_feed_only_cases_and_ignore_stale_versions(spark):
    history = [report(1, receive_date="2025-06-01")]
    feed_rows = [
        report(1, receive_date="2025-05-01", is_fatal=True),
        report(2, receive_date="2026-01-01", is_disabling=True),
        report(2, receive_date="2026-01-01", is_disabling=True, is_fatal=True),
    ]
    result_df = find_escalations(reports(spark, history), make_feed(spark, feed_rows))
    assert_rows(result_df, [("2", "is_fatal", 3)])


@pytest.mark.parametrize("young", ["Child", "Unknown"])
def test_detects_signal_in_known_age_group_despite_dilution_by_adults(spark, young):
    counts = {
        young: {("A", "rash"): 8, ("A", "ache"): 2, ("B", "rash"): 1, ("B", "ache"): 9},
        "Adult": {
            ("A", "rash"): 20,
            ("A", "ache"): 70,
            ("B", "rash"): 19,
            ("B", "ache"): 71,
        },
    }
    rows = [
        report(1, *pair, age_group=group)
        for group, pair_counts in counts.items()
        for pair, count in pair_counts.items()
        for _ in range(count)
    ]
    result_df = screen_subgroups(to_frame(reports(spark, rows)), "age_group").filter(
        "drug_name = 'A'"
    )
    assert_rows(
        result_df,
        [("A", "rash", "age_group", "Child", 8, 8.0, 1.4)] * (young == "Child"),
    )

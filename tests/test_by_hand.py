"""Test queries on small inputs against hand-computed expected results."""

import math
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from medsift.operators import co_medication
from medsift.plans import all_queries
from tests.support import assert_rows, report, table

QUERIES = all_queries()

# Drug A has 12 reports and one row with a null ID; their scores sum to 4 * 4 + 2 = 18.
MIXED_REPORTS = [
    *[
        report(
            1,
            "A",
            "y",
            serious="Yes",
            is_fatal=True,
            pharm_class="P",
            age_group="Adult",
        )
    ]
    * 4,
    *[report(2, "A", "x", is_fatal=False, pharm_class="P", patient_recovered=True)] * 4,
    *[report(3, "A", None, serious="yes")] * 4,
    report(None, "A", None, serious="Yes", is_hospitalized=True),
    report(4, None, "x", pharm_class="P", is_disabling=True),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on historical reports, feed chunks and (report ID, drug) pairs."""

    def run_query(name, history=(), chunks=(), other_drugs=()):
        rows = [
            (chunk_id, row) for chunk_id, chunk in enumerate(chunks, 1) for row in chunk
        ]
        feed_rows = (
            {
                "arrival_id": index,
                "chunk_id": chunk_id,
                "arrived_at": datetime(2026, 1, chunk_id),
                **row,
            }
            for index, (chunk_id, row) in enumerate(rows, 1)
        )
        drug_rows = (
            {"report_id": str(case_id), "drug_name": drug}
            for case_id, drug in other_drugs
        )
        tables = {
            "adverse_reports": history,
            "report_feed": feed_rows,
            "other_drugs": drug_rows,
        }
        for table_name, table_rows in tables.items():
            pq.write_table(
                table(table_name, table_rows), tmp_path / f"{table_name}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def repeated(counts: dict[str, int], **fields) -> list[dict]:
    """Build reports from counts keyed by a drug letter and an event letter, e.g. ``"Ax"``."""
    return [
        report(1, *pair, **fields)
        for pair, count in counts.items()
        for _ in range(count)
    ]


def test_drug_scorecard(run):
    assert_rows(
        run("drug_scorecard", MIXED_REPORTS),
        [
            ("A", 12, 4, 18 / 13, 4.8 + 0.6 * 18 / 13, 1.0, 0.5, 4 / 13, "x"),
            (None, 1, 0, 1.0, 1.0, None, None, 0.0, "x"),
        ],
    )


def test_drug_class_rollup(run):
    counts = [
        ("drug", "P", "A", 8, 4, 2.0),
        ("drug", "P", None, 1, 0, 1.0),
        ("drug", None, "A", 4, 0, 0.4),
        ("class", "P", None, 9, 4, 17 / 9),
        ("class", None, None, 4, 0, 0.4),
        ("total", None, None, 13, 4, 19 / 14),
    ]
    assert_rows(
        run("drug_class_rollup", MIXED_REPORTS),
        [(*c, 0.4 * c[3] + 0.6 * c[5]) for c in counts],
    )


def test_demographic_cube(run):
    expected = []
    for suffix in ("", ",patient_sex", ",country", ",patient_sex,country"):
        expected += [
            (suffix[1:] or "all", None, None, None, 13, 4, 19 / 14, 4 / 14),
            ("age_group" + suffix, "Adult", None, None, 4, 4, 4.0, 0.0),
            ("age_group" + suffix, None, None, None, 9, 0, 0.3, 0.4),
        ]
    assert_rows(run("demographic_cube", MIXED_REPORTS), expected)


def test_rate_confidence_intervals(run):
    half_width = 1.96 * math.sqrt(2 + 0.9604) / 11.8416
    assert_rows(
        run("rate_confidence_intervals", MIXED_REPORTS),
        [
            ("A", "fatality", 8, 4, 0.5, 0.5 - half_width, 0.5 + half_width),
            ("A", "hospitalization", 1, 1, 1.0, 1 / 4.8416, 1.0),
        ],
    )


def test_manufacturer_peer_comparison(run):
    counts = {
        ("North", "Yes"): 6,
        ("North", None): 6,
        ("South", "No"): 10,
        ("West", "Yes"): 1,
    }
    rows = [
        report(manufacturer=m, serious=s)
        for (m, s), n in counts.items()
        for _ in range(n)
    ]
    result_df = run("manufacturer_peer_comparison", [*rows, report(serious="Yes")])
    assert_rows(result_df, [("A", "North", 12, 11, 0.5, 1 / 11, 5.5)])


def test_normalized_risk_ranking(run):
    rows = repeated({"Ax": 22, "Dx": 10}) + repeated(
        {"Bx": 11, "Cx": 11}, is_fatal=True
    )
    tied_rows = [(drug, 11, 4.0, 6.8, 0.44, 2, 1) for drug in "BC"]
    assert_rows(
        run("normalized_risk_ranking", rows),
        [("A", 22, 0.0, 8.8, 0.4, 1, 3), *tied_rows],
    )


def test_top_signals_per_drug(run):
    rows = repeated({"Az": 2, **{f"A{event}": 1 for event in "edcba"}}) + [
        report(None, "B")
    ]
    tied_rows = [
        ("A", rank, event, 1, 0.3, 1 / 7) for rank, event in enumerate("abcd", start=2)
    ]
    expected = [("A", 1, "z", 2, 0.6, 2 / 7), *tied_rows, ("B", 1, "x", 0, 0.0, None)]
    assert_rows(run("top_signals_per_drug", rows), expected)


def test_top_signal_case_listing(run):
    rows = [
        report(n, f"D{n:02d}", serious="Yes" if n > 17 else "No") for n in range(1, 21)
    ]
    rows.append(report(None, "Z", serious="Yes", is_fatal=True, patient_recovered=True))
    nulls = (None,) * 4
    expected = [
        (n + 1, f"D{n}", "x", str(n), *nulls, 0.0, "Not Recovered") for n in (18, 19)
    ]
    expected.append((1, "Z", "x", None, *nulls, 4.0, "Recovered"))
    assert_rows(run("top_signal_case_listing", rows), expected)


def test_drug_monthly_trend(run):
    rows = repeated({"Ax": 9, "Bx": 10}, receive_date="2020-01-31")
    rows += repeated({"Ax": 3}, receive_date="2021-01-01", serious="Yes")
    rows += repeated({"Ax": 1, "Bx": 1}, receive_date="2020-02-30")
    gaps = [
        ("A", f"2020-{month:02d}", 0, 0, 9, 9 / month, None) for month in range(2, 13)
    ]
    expected = [
        ("A", "2020-01", 9, 0, 9, 9.0, None),
        *gaps,
        ("A", "2021-01", 3, 3, 12, 0.25, 9),
    ]
    assert_rows(run("drug_monthly_trend", rows), expected)


def test_unmasked_signals(run):
    # A masks B: B's reporting rate of 0.2 is below the 41/150 background rate (1/110 without A).
    rows = repeated(
        {"Ax": 40, "Ay": 10, "Bx": 4, "By": 16, "Cx": 1, "Cy": 49, "Dy": 50}
    )
    expected = [("A", "x", 1, 40, 0.8 / (5 / 120)), ("B", "x", 2, 4, 22.0)]
    assert_rows(run("unmasked_signals", rows), expected)


def test_stratified_odds_ratios(run):
    rows = repeated({"Ax": 3, "Ay": 1, "Bx": 1, "By": 5}, age_group="Adult")
    rows += repeated({"Ay": 1, "Bx": 1, "By": 2})
    adjusted_ratio = (3 * 5 / 10) / (1 / 10 + 1 / 4)
    expected = [
        ("A", "x", 3, 21 / 4, adjusted_ratio),
        ("B", "y", 7, 21 / 4, adjusted_ratio),
    ]
    assert_rows(run("stratified_odds_ratios", rows), expected)


def test_signal_first_detection(run):
    rows = repeated({"Ax": 2, "By": 96}, receive_date="2020-03-31")
    rows += repeated({"Ax": 2}, receive_date="2020-07-01")
    rows += repeated({"Ax": 9}, receive_date="2021-01-01") + repeated(
        {"Ax": 9}, receive_date="n/a"
    )
    lower_bound = math.log2(4.5 / 0.66) - 3.3 / 4.5**0.5 - 2 / 4.5**1.5
    assert_rows(
        run("signal_first_detection", rows),
        [("A", "x", "2020-Q3", 4, 0.16, lower_bound)],
    )


def test_all_reaction_signals(run):
    rows = [report(1, "A", " x ", reactions="x; y;;x"), report(2, "A", "z")]
    rows.append(report(None, "A", "y", reactions="y", is_fatal=True))
    expected = [("A", "x", 1, 1, 0.0, 0.3), ("A", "y", 1, 0, 2.0, 1.7)]
    assert_rows(run("all_reaction_signals", rows), expected)


def test_reaction_outcome_breakdown(run):
    rows = [
        report(reactions="x;; y; x", reaction_outcomes="Fatal; Lost; Well"),
        report(),
    ]
    rows.append(report(None, reactions="x", reaction_outcomes="Unknown; Surplus"))
    expected = [
        ("x", "Fatal", 1, 1 / 3),
        ("x", "Unknown", 2, 2 / 3),
        ("y", "Well", 1, 1.0),
    ]
    assert_rows(run("reaction_outcome_breakdown", rows), expected)


def test_reaction_cooccurrence(run):
    reaction_lists = ["x; y", "y;x;y;z", "x; y; z", "x", "z", " ; "]
    rows = [report(reactions=text) for text in reaction_lists] + [
        report(None, reactions="x;z")
    ]
    assert_rows(run("reaction_cooccurrence", rows), [("A", "x", "y", 3, 4, 3, 1.25)])


def test_deduplicated_risk_score(run):
    rows = [
        report(1, "A", receive_date="2020-01-01", is_fatal=True),
        report(1, "B", receive_date="2020-01-02", is_disabling=True),
        report(1, "C", receive_date="2020-13-01", is_fatal=True),
        *(report(2, drug) for drug in ("A", "A", None)),
    ]
    expected = [("A", 3, 1, 0.0, 0.4), ("B", 1, 1, 1.0, 1.0)]
    assert_rows(run("deduplicated_risk_score", rows), expected)


def test_column_profile(run):
    ages = [0.0, -0.0, math.nan, math.nan, math.nan]
    drugs = ["", "\U0001d400b", "a", "a", None]
    rows = [report(drug=drug, patient_age_years=age) for drug, age in zip(drugs, ages)]
    result_df = run("column_profile", rows).filter(
        "column_name IN ('suspect_drug', 'patient_age_years')"
    )
    expected = [
        ("adverse_reports", "suspect_drug", 5, 1, 3, 2, 2),
        ("adverse_reports", "patient_age_years", 5, 0, 2, 3, None),
    ]
    assert_rows(
        result_df,
        expected + [("report_feed", row[1], 0, 0, 0, 0, None) for row in expected],
    )


def test_report_consistency_checks(run):
    rows = [
        report(1, receive_date="2020-02-30", year=1999, patient_age_years=120.0),
        report(1, receive_date="2020-02-29", month=3, patient_weight_kg=0.0),
        report(None, serious="yes", is_fatal=True, patient_recovered=True),
        report(None, event=" x", reactions="x;;x", num_reactions=2, is_disabling=True),
        report(2, reactions="y", num_reactions=2, patient_weight_kg=math.nan),
    ]
    failed_once = "bad_date date_mismatch unmarked_serious fatal_recovered reaction_count primary_unlisted"
    failure_counts = {"missing_id": 2, "repeated_id": 2, "bad_age": 0, "bad_weight": 2}
    failure_counts |= dict.fromkeys(failed_once.split(), 1)
    assert_rows(run("report_consistency_checks", rows), failure_counts.items())


def test_feed_reconciliation(run):
    existing = report(1, patient_age_years=math.nan)
    feed_rows = [existing, report(1, "a"), report(2), report(2), report(None)]
    result_df = run(
        "feed_reconciliation",
        [existing, existing, report(1), report(None)],
        [feed_rows],
    )
    matched = [(1, "1", "unchanged", 3), (2, "1", "changed", 3)]
    assert_rows(
        result_df,
        [*matched, (3, "2", "new", 0), (4, "2", "new", 0), (5, None, "no_id", 0)],
    )


def test_resent_chunks(run):
    row1, row2 = report(1), report(None)
    result_df = run(
        "resent_chunks",
        chunks=[[row1, row2], [row2, row1], [row1, row2, row2], [row1, row1, row2]],
    )
    assert_rows(
        result_df,
        [(1, 2, 1, False), (2, 2, 1, True), (3, 3, 3, False), (4, 3, 4, False)],
    )


def test_stream_manufacturer_windows(run):
    chunks = [[report(1, serious="Yes", is_fatal=True)], [report(None, serious="Yes")]]
    shared_window_starts = [
        *(date(2025, 12, day) for day in range(27, 32)),
        date(2026, 1, 1),
    ]
    expected = [
        (date(2025, 12, 26), None, 1, 1, 4.0),
        (date(2026, 1, 2), None, 0, 0, 0.0),
    ]
    expected += [(day, None, 1, 1, 2.0) for day in shared_window_starts]
    assert_rows(run("stream_manufacturer_windows", chunks=chunks), expected)


def test_stream_new_pair_alerts(run):
    chunks = [
        [report(1), report(None, "a"), report(2, None)],
        [report(3, "a", serious="Yes")],
    ]
    assert_rows(
        run("stream_new_pair_alerts", [report(None)], chunks),
        [("a", "x", 2, None, 1, 1)],
    )


def make_cases(counts: dict[str, int]) -> dict:
    """Build cases from counts keyed by uppercase drug letters (suspect first) and an event letter."""
    cases = list(
        enumerate(case for case, count in counts.items() for _ in range(count))
    )
    return {
        "history": [report(report_id, case[0], case[-1]) for report_id, case in cases],
        "other_drugs": [
            (report_id, drug) for report_id, case in cases for drug in case[:-1]
        ],
    }


def test_drug_interaction_signals(run, monkeypatch):
    monkeypatch.setattr(co_medication, "TILE_SIZE", 1)
    counts = {"ABx": 9, "BAx": 7, "ABy": 2, "Ax": 1, "Ay": 2, "By": 5, "Cx": 1, "Cy": 4}
    # The odds are 1/2 with A alone, 0 with B alone and 1/4 with neither, so expect 1/2 with both.
    ratio = 16.5 / 6.5
    expected = [("A", "B", "x", 16, 18, 6.0, ratio, ratio * math.exp(-0.49), True)]
    assert_rows(run("drug_interaction_signals", **make_cases(counts)), expected)


def test_bystander_signals(run):
    counts = {"ABx": 10, "Ax": 1, "Ay": 9, "Bx": 5, "Cx": 5, "Cy": 45}
    expected = [("A", "x", "B", 11, 0.55 / (10 / 55), 1, 1.0)]
    assert_rows(run("bystander_signals", **make_cases(counts)), expected)


def test_curated_signals_job(run):
    age_and_weight = {"patient_age_years": 5.0, "patient_weight_kg": 20.0}
    patient = {"patient_sex": "Male", "country": "XA", **age_and_weight}
    history = [report(report_id, "ALFA") for report_id in range(3)] + [
        report(9, "ALFAS")
    ]
    history += [report(5, "ALFA", receive_date="2020-01-01", is_fatal=True, **patient)]
    history += [report(10, "B"), report(11, "B", "y")]
    feed_rows = [
        report(6, "ALFA", receive_date="2020-01-08", is_disabling=True, **patient)
    ]
    assert_rows(
        run("curated_signals_job", history, [[*feed_rows, report(0, None)]]),
        [
            ("ALFA", "x", 4, 5, 0.25, 1.375, 2.0, False),
            *(("B", event, 1, 1, 0.0, 0.3, None, False) for event in "xy"),
        ],
    )


def test_periodic_safety_summary(run):
    feed_rows = [
        report(1, receive_date="2026-01-01", reactions="x; y; y", serious="Yes"),
        report(2, receive_date="2026-03-31", reactions="x"),
        report(2, receive_date="2026-04-01", reactions="x", serious="Yes"),
    ]
    history = [report(1, receive_date="2025-12-31", reactions="x")]
    assert_rows(
        run("periodic_safety_summary", history, [feed_rows, feed_rows]),
        [
            (None, "A", "x", 0, 1, 1, 1, date(2025, 12, 31)),
            (None, "A", "y", 1, 0, 1, 0, date(2026, 1, 1)),
        ],
    )

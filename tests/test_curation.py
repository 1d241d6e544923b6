"""Test that curation shuffles only reports from cases with follow-ups or duplicates."""

from medsift.jobs import curation
from medsift.operators.versions import latest_versions
from tests.support import assert_rows, make_feed, report


def test_only_follow_ups_and_duplicates_are_ranked(spark, monkeypatch):
    ranked_counts = []

    def spy_latest_versions(versions, precedence):
        ranked_counts.append(versions.count())
        return latest_versions(versions, precedence)

    monkeypatch.setattr(curation, "latest_versions", spy_latest_versions)
    age_and_weight = {"patient_age_years": 5.0, "patient_weight_kg": 20.0}
    patient = {"patient_sex": "Male", "country": "XA", **age_and_weight}
    duplicates = [
        report(f"t{day}", receive_date=f"2020-01-0{day}", **patient) for day in (1, 2)
    ]
    feed_df = make_feed(spark, [*map(report, range(500)), report(0, "B"), *duplicates])
    columns = ("report_id", "suspect_drug", "cluster_id", "num_ids")
    cases_df = curation.curated_cases(feed_df).select(*columns)
    assert ranked_counts == [4]
    singletons = [
        (str(report_id), "A", str(report_id), 1) for report_id in range(1, 500)
    ]
    assert_rows(cases_df, [*singletons, ("0", "B", "0", 1), ("t2", "A", "t1", 2)])

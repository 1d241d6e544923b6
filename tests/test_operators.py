"""Compare operators with brute-force results, forcing large-data code paths on small inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col
from medsift.operators import skew
from medsift.operators.components import connected_components
from medsift.operators.disproportionality import is_signal, count_pairs
from medsift.operators.drug_names import resolve_canonical_names
from medsift.operators.duplicates import cluster_duplicates, find_duplicate_pairs
from medsift.operators.frame import to_frame
from medsift.operators.rankings import rank_by_score
from medsift.operators.reactions import compute_cooccurrence, find_syndromes
from medsift.operators.similarity import score_candidate_neighbours, find_nearest_drugs
from medsift.operators.skew import banded_rank, id_bands, salted_lookup_join
from medsift.operators.trends import detect_spikes
from medsift.plans import sql_statements
from medsift.sources.tables import history
from tests.support import assert_rows, report, reports, run_sql, to_tuples

PATIENT = {
    "patient_sex": "F",
    "country": "XA",
    "patient_age_years": 5.0,
    "patient_weight_kg": 20.0,
}


def expected_by_sql(name, data_dir):
    return to_tuples(run_sql(sql_statements()[name], data_dir))


def test_banded_rank_matches_standard_rank(spark):
    rng = random.Random(1)
    values = [rng.randint(-5, 5) * 2 ** rng.choice([0, 15, 39, 60]) for _ in range(200)]
    rows = [(rng.choice("ab"), value) for value in values]
    df = spark.createDataFrame(rows, "team string, value bigint")
    expected = [
        (*row, 1 + sum(row[0] == team and v < row[1] for team, v in rows))
        for row in rows
    ]
    assert_rows(
        banded_rank(df, "rank", col("value"), id_bands("value"), ["team"]), expected
    )


def test_tied_scores_share_a_rank_and_leave_a_gap(spark):
    scores = {"A": 1e9, "B": 2.0, "C": 2.0 + 1e-12, "D": 1.9999999, "E": 0.0, "F": 0.0}
    df = spark.createDataFrame(list(scores.items()), "drug_name string, score double")
    actual = rank_by_score(df, "score", "place").drop("score")
    assert_rows(actual, zip(scores, [1, 2, 2, 4, 5, 5]))


def test_salted_lookup_join_matches_left_join(spark):
    keys = ["hot"] * 50 + ["rare", "absent", None]
    df = spark.createDataFrame(list(enumerate(keys)), "id bigint, key string")
    lookup = {"hot": 1, "rare": 2, "unasked": 3}
    lookup_df = spark.createDataFrame(list(lookup.items()), "key string, answer int")
    actual = salted_lookup_join(df, lookup_df, ["key"], spread_by="id").select(
        "id", "answer"
    )
    assert_rows(actual, enumerate(map(lookup.get, keys)))


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_connected_components_on_chain_star_and_cycle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(150)]
    star = [("h999", f"h{n:03d}") for n in range(60)]
    cycle = [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r2", "r1"), ("r2", "r2")]
    edges = chain + star + cycle
    components = {"c": ("c000", 151), "h": ("h000", 61), "r": ("r1", 3)}
    expected = {(node, *components[node[0]]) for edge in edges for node in edge}
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string")),
        expected,
    )


def test_duplicate_clusters_split_on_gaps_over_seven_days(spark):
    days = [0, 7, 14, 14, 22, 29]
    rows = [
        report(12 - i, receive_date=str(date(2020, 1, 1) + timedelta(day)), **PATIENT)
        for i, day in enumerate(days)
    ]
    expected = [(report_id, "10", 4) for report_id in ("12", "11", "10", "9")]
    expected += [("8", "7", 2), ("7", "7", 2)]
    assert_rows(cluster_duplicates(reports(spark, rows)), expected)


def test_tiling_high_volume_days_preserves_duplicate_pairs(spark):
    days = {f"{i:02d}": i % 3 * 5 + 1 for i in range(24)}
    rows = [
        report(key, receive_date=f"2020-01-{day:02d}", **PATIENT)
        for key, day in days.items()
    ]
    gaps = [(a, b, abs(days[a] - days[b])) for a, b in combinations(days, 2)]
    actual = find_duplicate_pairs(reports(spark, rows * 2), tile_size=3)
    assert_rows(actual, [pair for pair in gaps if pair[2] <= 7])


@pytest.mark.parametrize(
    "tables, drugs_per_tile", [("odd", 1), ("odd", 7), ("sf0.01", 50)]
)
def test_nearest_drugs_match_brute_force(spark, data_dirs, tables, drugs_per_tile):
    counts = count_pairs(to_frame(history(spark, data_dirs[tables])))
    profiles = defaultdict(Counter)
    for drug, event, count in to_tuples(counts):
        profiles[drug][event] = count
    norms = {
        drug: math.hypot(*vec.values())
        for drug, vec in profiles.items()
        if vec.total() > 10
    }
    expected = []
    for drug in norms:
        scored = []
        for other in norms.keys() - {drug}:
            if shared := profiles[drug].keys() & profiles[other].keys():
                dot = sum(
                    profiles[drug][event] * profiles[other][event] for event in shared
                )
                scored.append((other, dot / norms[drug] / norms[other], len(shared)))
        scored.sort(key=lambda row: (-round(row[1], 8), row[0]))
        expected += [(drug, rank, *row) for rank, row in enumerate(scored[:5], start=1)]
    assert_rows(find_nearest_drugs(counts, drugs_per_tile=drugs_per_tile), expected)


def test_nearest_drugs_break_ties_by_name_with_many_events(spark):
    counts = spark.range(20_000).selectExpr(
        "'D' || id % 8 AS drug_name", "string(id DIV 8) AS adverse_event", "1L AS a"
    )
    actual = find_nearest_drugs(counts, neighbours=2, drugs_per_tile=3).filter(
        "drug_name = 'D1'"
    )
    assert_rows(actual, [("D1", 1, "D0", 1.0, 2500), ("D1", 2, "D2", 1.0, 2500)])


def test_candidate_count_is_bounded_for_identical_profiles(spark):
    counts = spark.range(100, 400).selectExpr(
        "'D' || id drug_name", "'x' adverse_event", "id a"
    )
    assert (
        score_candidate_neighbours(counts, neighbours=2, drugs_per_tile=100).count()
        <= 300 * 2 * 3
    )
    actual = find_nearest_drugs(counts, neighbours=2, drugs_per_tile=100).filter(
        "drug_name = 'D101'"
    )
    assert_rows(actual, [("D101", 1, "D100", 1.0, 1), ("D101", 2, "D102", 1.0, 1)])


def test_names_differing_only_after_nul_character_remain_distinct(spark):
    rows = [("A\x00a", "x\x00a", 11), ("A\x00b", "x\x00b", 11), ("B", "x\x00b", 11)]
    counts = spark.createDataFrame(
        rows, "drug_name string, adverse_event string, a bigint"
    )
    assert_rows(
        find_nearest_drugs(counts),
        [("A\x00b", 1, "B", 1.0, 1), ("B", 1, "A\x00b", 1.0, 1)],
    )


def test_pruning_long_lists_preserves_cooccurrence(spark, data_dirs):
    actual = compute_cooccurrence(history(spark, data_dirs["odd"]), long_list=2)
    assert_rows(actual, expected_by_sql("reaction_cooccurrence", data_dirs["odd"]))


def test_syndromes_match_brute_force_subset_counts(spark):
    rng = random.Random(2)
    cases = [sorted(rng.sample("abcdefgh", rng.randint(1, 7))) for _ in range(110)]
    fragments = [
        (i, events) for i, case in enumerate(cases) for events in (case[:2], case[1:])
    ]
    rows = [report(i, reactions=";".join(events)) for i, events in fragments]
    subsets = Counter(
        s for case in cases for size in range(2, 6) for s in combinations(case, size)
    )
    expected = [
        ("; ".join(s), len(s), n, n / 110) for s, n in subsets.items() if n > 10
    ]
    assert any(size == 5 for _, size, _, _ in expected) and len(expected) < len(subsets)
    assert_rows(find_syndromes(reports(spark, rows)), expected)


def test_typo_maps_to_most_frequent_dominant_neighbour_in_one_hop(spark):
    counts = {
        "ABCD": 25,
        " abc": 5,
        "AB": 1,
        "ABDC": 1,
        "XBCD": 25,
        "BCD": 5,
        "ABCE": 6,
    }
    counts |= {"A": 5, "": 1}
    df = to_frame(
        reports(spark, [report(drug=name) for name in Counter(counts).elements()])
    )
    corrections = {" abc": "ABCD", "AB": "A", "ABDC": "ABC", "BCD": "ABCD", "": "A"}
    actual = resolve_canonical_names(df).select("drug_name", "preferred_name")
    assert_rows(actual, [(name, corrections.get(name, name)) for name in counts])


def test_is_signal_is_exact_at_thresholds_for_large_counts(spark):
    def meets_rule(a, b, c, d):
        margins = (a + b) * (c + d) * (a + c) * (b + d)
        meets_chi_squared = (a + b + c + d) * (a * d - b * c) ** 2 >= 4 * margins
        return a >= 3 and c > 0 and a * (c + d) >= 2 * c * (a + b) and meets_chi_squared

    tables = [(3, 0, 0, 5), (3, 0, 1, 0), (2, 0, 1, 99), (3, 0, 3, 6)]
    tables += [(10**11, 10**11, 10**11, 3 * 10**11)]
    tables += [(10**11, 10**11, 10**11, 3 * 10**11 - 1)]
    tables += product(range(3, 9), range(9), range(1, 9), range(13))
    # Generate enough borderline tables that some fall within floating-point error of the threshold.
    near_ties = [(900_000 + step, 10**6) for step in range(100)]
    near_ties += [(4 * 10**10 + step, 20) for step in range(100)]
    for b, c in [(700_001, 900_007), (10**6, 10**6), (40, 55), *near_ties]:
        low, high = 0, 10**12
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if meets_rule(3, b, c, middle) else (middle, high)
        tables += [(3, b, c, low), (3, b, c, high)]
    df = spark.createDataFrame(tables, "a long, b long, c long, d long")
    assert_rows(
        df.select("*", is_signal()), [(*table, meets_rule(*table)) for table in tables]
    )


def test_spike_must_strictly_exceed_three_stddevs_for_large_counts(spark):
    unit = 10**10
    rows = [(drug, month, 2 * unit) for drug in "AB" for month in range(0, 12, 2)]
    rows += [("A", 12, 4 * unit), ("B", 12, 4 * unit + 1), ("C", 0, 1), ("C", 30, 11)]
    actual = detect_spikes(
        spark.createDataFrame(rows, "drug_name string, month int, num_reports bigint")
    )
    actual = actual.select("drug_name", "baseline_stddev", "z_score")
    assert_rows(actual, [("B", float(unit), 3.0), ("C", 0.0, None)])

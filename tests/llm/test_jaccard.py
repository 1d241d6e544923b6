import random
import re
import string
from collections import defaultdict

import numpy as np
import pytest

from medsift.llm import jaccard, queries, shards
from medsift.llm.arrays import lengths_to_offsets
from medsift.llm.selection import deduplicate_by_group
from medsift.llm.set_filters import OrderedSets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    read_table_rows,
    with_edge_case_rows,
    words,
)

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compare_all_pairs(rows, shingle_size=5, percent=80):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingle_sets.append(
            {tuple(tokens[start : start + shingle_size]) for start in starts}
        )
    neighbors = defaultdict(list)
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= percent * (
                len(left) + len(right) - overlap
            ):
                neighbors[i].append(j)
                neighbors[j].append(i)
    for i, (doc_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        member_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(member_ids, default=None), len(
            neighbors[i]
        )


def make_near_duplicates():
    rng = random.Random(1)
    base_words = words(90, seed=0)
    texts = []
    for copy_id in range(70):
        edited = list(base_words)
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(90)] = rng.choice([f"own{copy_id}", "common", ""])
        texts.append(" ".join(edited))
    window_source = words(400, seed=2)
    texts += [
        " ".join(window_source[start : start + 100]) for start in range(0, 300, 9)
    ]
    texts += [
        " ".join(base_words[:30] + words(length, seed=length)) for length in range(12)
    ]
    # An overlap of 40/50 shingles is exactly at the threshold; 40/51 is just below it.
    texts += [
        " ".join(words(n, seed)) for n, seed in [(44, 50), (54, 50), (44, 51), (55, 51)]
    ]
    texts += ["Few WORDS", "few\twords ", "few words more", "É", "é"]
    return texts + ["ha " * 50_000, "ha " * 5]


def test_groups_and_link_counts_match_brute_force_across_blocks_shards_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 5000)
    monkeypatch.setattr(jaccard, "TILE_KINDS", 8)
    rows = with_edge_case_rows(EDGE_CASE_TEXTS + make_near_duplicates())
    docs_df = make_dataframe(spark, rows, "kind", "block", "text_hash", "n_links")
    groups_df = jaccard.find_jaccard_groups(docs_df)
    expected = list(compare_all_pairs(rows))
    assert to_multiset(groups_df.drop("group_key", "text_hash")) == to_multiset(
        expected
    )

    deduplicated_df = deduplicate_by_group(docs_df, groups_df)
    singletons = [(doc_id,) for doc_id, _, _, n_links in expected if not n_links]
    representatives = {
        (component_id,) for _, _, component_id, n_links in expected if n_links
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [*singletons, *representatives]
    )


def make_duplicate_cluster(size, seed):
    """Yield near-duplicates of a text, each with three random words replaced by its own token."""
    rng = random.Random(seed)
    base_words = words(300, seed)
    for copy_id in range(size):
        positions = rng.sample(range(300), 3)
        yield " ".join(
            f"own{copy_id}" if i in positions else word
            for i, word in enumerate(base_words)
        )


def test_groups_without_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_KINDS", 3)
    rows = with_edge_case_rows(
        [*EDGE_CASE_TEXTS, *make_duplicate_cluster(60, seed=7), *make_near_duplicates()]
    )
    groups_df = jaccard.find_jaccard_groups(
        make_dataframe(spark, rows, "cluster", "place"), count_links=False
    )
    expected = [(*row, n_links > 0) for *row, n_links in compare_all_pairs(rows)]
    result_df = groups_df.selectExpr(
        "* EXCEPT (group_key, text_hash)", "group_key IS NOT NULL"
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_prunes_tile_pairs_in_large_cluster_when_link_counts_are_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_KINDS", 16)
    original_compare = jaccard._compared
    pair_counts = []

    def count_and_compare(tiled_df, pairs_df, percent):
        pair_counts.append(pairs_df.count())
        return original_compare(tiled_df, pairs_df, percent)

    monkeypatch.setattr(jaccard, "_compared", count_and_compare)
    docs_df = make_dataframe(
        spark, list(enumerate(make_duplicate_cluster(3200, seed=8)))
    )
    groups_df = jaccard.find_jaccard_groups(docs_df, count_links=False)
    assert to_multiset(groups_df.select("component_id")) == {(0,): 3200}
    # Without pruning, the 200 tiles would produce 19,900 pairs.
    assert sum(pair_counts) < 1000


def test_candidate_tile_pairs_exclude_only_same_cluster_pairs(spark):
    tiles = [(1, "a"), (2, "a"), (3, None), (4, "b"), (5, None)]
    tiled_df = spark.createDataFrame(tiles, "tile long, cluster string").selectExpr(
        "*", "1L AS n_shingles", "1L AS n_shared", "array(7L) AS shared"
    )
    candidate_pairs = map(
        sorted, jaccard._find_candidate_tile_pairs(tiled_df, 80).collect()
    )
    assert to_multiset(candidate_pairs) == to_multiset(
        (i, j) for j in range(3, 6) for i in range(1, j)
    )


def test_near_duplicate_query_matches_brute_force(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.near_duplicate_groups(spark, corpus_dir)) == to_multiset(
        compare_all_pairs(rows)
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
@pytest.mark.parametrize("first_indexed", [0, 40])
def test_set_filters_have_no_false_negatives(percent, first_indexed):
    rng = random.Random(percent)
    sets = [sorted(rng.sample(range(12), rng.randint(1, 12))) for _ in range(120)]
    sizes = np.array(list(map(len, sets)))
    ordered_sets = OrderedSets(
        np.concatenate(sets), lengths_to_offsets(sizes), sizes, percent
    )
    assert [
        (i, j) for i, neighbors in ordered_sets.links(first_indexed) for j in neighbors
    ] == [
        (i, j)
        for i in range(first_indexed or 120)
        for j in range(max(i + 1, first_indexed), 120)
        if 100 * len({*sets[i]} & {*sets[j]}) >= percent * len({*sets[i], *sets[j]})
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_jaccard_groups(make_dataframe(spark, [])).count() == 0

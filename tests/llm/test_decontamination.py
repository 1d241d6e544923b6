import random
import re

import numpy as np
import pytest

from medsift.llm import queries
from medsift.llm.alignment import align
from medsift.llm.decontamination import find_contamination, flag_contaminated
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    read_table_rows,
    with_edge_case_rows,
    words,
)

ITEM_COLUMNS = ("item_id", "text")


def reference_alignment(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_alignment_matches_naive_smith_waterman():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item, passage = (rng.integers(0, 4, rng.integers(0, 25)) for _ in range(2))
        score, start, end = align(item, passage)
        assert (
            score
            == reference_alignment(item, passage)
            == reference_alignment(item, passage[start:end])
        )


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [(i, " ".join(words(20 + 8 * i, seed=i))) for i in range(5)]
    texts = []
    for i in range(60):
        edited = items[i % 5][1].split()
        for _ in range(len(edited) * (i // 5) // 22):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([[], ["other"], [edited[pos], "added"]])
        texts.append(" ".join(words(i * 4, 100 + i) + edited + words(30, 200 + i)))
    texts += [
        items[0][1].upper().replace(" ", "’, "),
        f"{items[1][1]} {'far ' * 900}{items[2][1]}",
    ]
    rows = with_edge_case_rows(EDGE_CASE_TEXTS + texts)
    benchmark_df = make_dataframe(
        spark,
        [*items, items[0], (8, None), (9, "far far")],
        "seed",
        columns=ITEM_COLUMNS,
    )

    expected = set()
    for doc_id, text in rows:
        for item_id, item in items:
            score = reference_alignment(
                item.split(), re.findall(r"\w+", (text or "").lower())
            )
            if (normalized_score := score / (2 * len(item.split()))) >= 0.4:
                expected.add((doc_id, item_id, normalized_score))
    matches_df = find_contamination(
        make_dataframe(spark, rows, "item", "words", "score"), benchmark_df
    )
    assert len(expected) > 50 and to_multiset(
        matches_df.select("doc_id", "item_id", "score")
    ) == to_multiset(expected)
    second_match = matches_df.filter(f"doc_id = {rows[-5][0]} AND item_id = 2").first()
    assert (second_match.first_word, second_match.end_word) == (928, 964)


def test_detects_item_in_most_documents_and_at_end_of_long_document(spark):
    item = " ".join(words(12, seed=0))
    rows = [(doc_id, f"{item} number {doc_id}") for doc_id in range(200)]
    rows += [
        (None, "filler " * 200_000 + item),
        (300, " ".join(words(7, seed=0))),
        rows[0],
    ]
    flags_df = flag_contaminated(
        make_dataframe(spark, rows),
        make_dataframe(spark, [(None, item)], columns=ITEM_COLUMNS),
    )
    assert to_multiset(flags_df.select("doc_id", "contaminated")) == to_multiset(
        (doc_id, doc_id != 300) for doc_id, _ in rows
    )


def test_contamination_query_flags_match_ngram_overlap(spark, corpus_dir):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[offset:] for offset in range(5))))

    benchmark_ngrams = [
        extract_ngrams(text)
        for (text,) in read_table_rows(corpus_dir, "benchmark", "text")
    ]
    texts_by_id = dict(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    results = queries.benchmark_contamination(spark, corpus_dir).collect()
    assert len(results) == len(texts_by_id) and any(row.contaminated for row in results)
    for row in results:
        doc_ngrams = extract_ngrams(texts_by_id[row.doc_id])
        assert row.contaminated == any(
            len(doc_ngrams & item_ngrams) > 0.3 * len(item_ngrams)
            for item_ngrams in benchmark_ngrams
        )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b c")]), ([(1, "a b c")], [])]
)
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    flags_df = flag_contaminated(
        make_dataframe(spark, rows), make_dataframe(spark, items, columns=ITEM_COLUMNS)
    )
    assert to_multiset(flags_df.select("doc_id", "contaminated")) == to_multiset(
        (doc_id, False) for doc_id, _ in rows
    )


def test_detects_excerpt_of_long_item_but_ignores_short_phrase(spark):
    long_item = words(600, seed=1)
    short_item = words(20, seed=2)
    excerpts = [long_item[300:330], long_item[300:312], long_item, short_item]
    rows = [
        (doc_id, " ".join(words(500, 3) + excerpt + words(500, 4)))
        for doc_id, excerpt in enumerate(excerpts)
    ]
    benchmark_df = make_dataframe(
        spark,
        [(1, " ".join(long_item)), (2, " ".join(short_item))],
        columns=ITEM_COLUMNS,
    )
    matches_df = find_contamination(make_dataframe(spark, rows), benchmark_df).drop(
        "text_hash"
    )
    assert to_multiset(matches_df) == to_multiset(
        [(0, 1, 0.05, 500, 530), (2, 1, 1, 500, 1100), (3, 2, 1, 500, 520)]
    )

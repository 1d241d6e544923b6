import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from medsift.llm import queries, repeats, shards
from medsift.llm.arrays import flatten_binary
from medsift.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    random_strings,
    read_table_rows,
    with_edge_case_rows,
    words,
)


def count_every_window(rows, length):
    contents = [(text or "").encode() for _, text in rows]
    counts = Counter(
        c[i : i + length] for c in contents for i in range(len(c) - length + 1)
    )
    for (doc_id, _), content in zip(rows, contents):
        removal_mask = bytearray(len(content))
        for i in range(len(content) - length + 1):
            if counts[content[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(content), spans, bytes(
            b for b, is_removed in zip(content, removal_mask) if not is_removed
        )


def compare_every_passage(rows, width):
    def extract_passages(content):
        matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", content))
        tokens = [match[0] for match in matches]
        return [
            (
                tuple(tokens[i : i + width]),
                matches[i].start(),
                matches[i + width - 1].end(),
            )
            for i in range(len(matches) - width + 1)
        ]

    contents = [(text or "").encode() for _, text in rows]
    doc_frequencies = Counter(
        ngram
        for c in contents
        for ngram in {passage[0] for passage in extract_passages(c)}
    )
    for content in contents:
        shared_mask = bytearray(len(content))
        for passage, start, end in extract_passages(content):
            if doc_frequencies[passage] > 1:
                shared_mask[start:end] = b"\1" * (end - start)
        yield [match.span() for match in re.finditer(b"\1+", shared_mask)]


def make_texts_with_repeats(length):
    def make_text(size, seed):
        return " ".join(words(size, seed))[:size]

    boilerplate = make_text(length + 150, 0)
    strings = [
        make_text(60, seed) + boilerplate + make_text(80, 100 + seed)
        for seed in range(1, 40)
    ]
    for size in (length - 1, length, length + 1):
        strings += [f"<{make_text(size, size)}>", f"[{make_text(size, size)}]"]
    repeated_text = make_text(length, 500)
    split_text = make_text(length, 501)
    strings += [
        f"{repeated_text}|{repeated_text}",
        split_text[: length // 2],
        split_text[length // 2 :],
        split_text,
    ]
    strings += ["x" * length, "y" * (length + 1), "ab" * 30_000, "abc" * length + "!"]
    return strings + [
        "é" + make_text(length, 502),
        "©" + make_text(length, 502),
        make_text(2 * length, 503),
    ]


@pytest.mark.parametrize(("length", "crowded"), [(400, 3000), (40, 1 << 20)])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 1000)
    monkeypatch.setattr(repeats, "CROWDED_KEY_BYTES", crowded)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 20_000)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 50_000)
    rows = with_edge_case_rows(EDGE_CASE_TEXTS + make_texts_with_repeats(length))
    result_df = repeats.remove_repeats(
        make_dataframe(spark, rows, "block", "content", "kept"), length
    )
    assert to_multiset(result_df) == to_multiset(count_every_window(rows, length))


def test_query_matches_brute_force(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(removed_spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        + (sum(end - start for start, end in shared_spans), len(shared_spans))
        for (doc_id, size, removed_spans, deduplicated), shared_spans in zip(
            count_every_window(rows, 400), compare_every_passage(rows, 51)
        )
    )


def test_query_reports_shared_passages_below_removal_threshold(spark, tmp_path):
    long_text, short_text, intra_doc_text = (
        " ".join(words(size, seed=size)) for size in (51, 50, 52)
    )
    strings = [
        f"a {long_text} b",
        f"c {long_text}",
        f"d {short_text} e",
        f"f {short_text} g",
        f"{intra_doc_text} h {intra_doc_text}",
    ]
    make_dataframe(spark, list(enumerate(strings))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert to_multiset(
        result_df.select("doc_id", "n_removed", "n_shared_bytes", "n_shared_spans")
    ) == to_multiset(
        [
            (0, 0, len(long_text), 1),
            (1, 0, len(long_text), 1),
            (2, 0, 0, 0),
            (3, 0, 0, 0),
            (4, 0, 0, 0),
        ]
    )


@pytest.mark.parametrize("width", [1, 3, 51])
def test_shared_spans_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(shards, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 1000)
    passage = [*words(59, seed=900), "été"]
    split_passage = words(60, seed=901)
    whitespace_cases = [
        " ".join(passage),
        "à\t" + " \n".join(passage) + "\r\n",
        "x " * 200,
    ]
    split_cases = [
        " ".join(part)
        for part in (split_passage[:30], split_passage[30:], split_passage)
    ]
    rows = with_edge_case_rows(
        EDGE_CASE_TEXTS + whitespace_cases + split_cases + make_texts_with_repeats(400)
    )
    result_df = repeats.remove_repeats(
        make_dataframe(spark, rows, "cut", "shared_spans"), passage_words=width
    )
    expected = zip(count_every_window(rows, 400), compare_every_passage(rows, width))
    assert to_multiset(result_df) == to_multiset(
        (*removal, shared_spans) for removal, shared_spans in expected
    )


@pytest.mark.parametrize("strings", [[], [None, "", " ", "two words", "two words"]])
def test_texts_shorter_than_a_passage_have_no_shared_spans(spark, strings):
    result_df = repeats.remove_repeats(
        make_dataframe(spark, list(enumerate(strings))), passage_words=3
    )
    assert [row.shared_spans for row in result_df.collect()] == [[]] * len(strings)


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_match_brute_force(seed):
    strings = random_strings(20, seed, ["a", "b", "ab", "\0", "abba"], longest=12)
    suffixes = [string[i:] for string in strings for i in range(len(string))]
    index = RunLengthIndex(*flatten_binary(pa.array(strings)))
    assert index.matching_statistics(np.arange(20)).tolist() == [
        max(
            len(os.path.commonprefix([suffix, other]))
            for other in suffixes[:i] + suffixes[i + 1 :]
        )
        for i, suffix in enumerate(suffixes)
    ]


def test_each_duplicate_adds_one_run_to_index():
    text = " ".join(words(200, seed=0))
    base_runs, runs_with_duplicates = (
        RunLengthIndex(*flatten_binary(pa.array([text] * n))).runs for n in (1, 100)
    )
    assert runs_with_duplicates == base_runs + 99


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_dataframe(spark, [])).count() == 0

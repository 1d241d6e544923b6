from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from medsift.llm import queries, transducers
from medsift.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    random_strings,
    read_table_rows,
    tokenizer_path,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(Path(tokenizer_path(queries.WORD_TOKENIZER)).read_bytes())


def test_edge_case_counts_match_reference_tokenizer(spark, library_count):
    rows = with_edge_case_rows(EDGE_CASE_TEXTS)
    counts_df = count_tokens(
        make_dataframe(spark, rows, "n_tokens"), queries.WORD_TOKENIZER
    )
    assert to_multiset(counts_df) == to_multiset(
        (n, len((t or "").encode()), library_count(t)) for n, t in rows
    )


def test_query_matches_reference_tokenizer(spark, corpus_dir, library_count):
    assert to_multiset(queries.token_counts(spark, corpus_dir)) == to_multiset(
        (doc_id, len(text.encode()), count := library_count(text), count > 2048)
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )


def test_random_string_counts_match_reference_tokenizer(counter, library_count):
    fragments = [
        *"''' strevmldRE1.!\n\xa0éΣİ日🙂",
        "the",
        "ing",
        "\N{COMBINING TILDE}",
        "<|endoftext|>",
    ]
    strings = random_strings(5000, 0, fragments)
    assert counter.count(strings).tolist() == list(map(library_count, strings))


def test_counts_match_reference_tokenizer_across_unicode_planes(counter, library_count):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, 0x32000, 11),
    ]
    strings = [
        f"a{chr(code_point)}b {chr(code_point) * 2}." for code_point in code_points
    ]
    assert counter.count(strings).tolist() == list(map(library_count, strings))


def test_very_long_words_are_counted_across_chunks_and_windows(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr(transducers, "_WINDOW", 1 << 16)
    monkeypatch.setattr(transducers, "_MAX_STATES", 100)
    strings = [
        "x" + "a" * 200_001,
        "-" * 70_003,
        "hah" * 30_000,
        "".join(random_strings(3000, 1, "etaoin")),
    ]
    assert counter.count(strings).tolist() == list(map(library_count, strings))


def test_scan_handles_non_synchronizing_transducer():
    symbols = np.random.default_rng(0).integers(0, 7, 50 * transducers.CHUNK_SIZE)
    outputs, state = transducers.transduce(
        lambda s, x: ((s + x) % 7, (s + x) % 7), symbols, 3
    )
    assert (
        outputs.tolist() == ((3 + symbols.cumsum()) % 7).tolist()
        and state == outputs[-1]
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end"):
        count_tokens(make_dataframe(spark, []), queries.BYTE_TOKENIZER)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_dataframe(spark, []), queries.WORD_TOKENIZER).count() == 0

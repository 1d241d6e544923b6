import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from medsift.llm import byte_pairs, queries, word_memo
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    random_strings,
    read_table_rows,
    tokenizer_path,
    with_edge_case_rows,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PIECES = [
    *"''    strevmldaaa10.-=\n\t\xa0\x85\x1cé日🙂",
    "the",
    "ing",
    "\N{EM SPACE}",
    "----",
]


def load_reference_encoder(name=queries.BYTE_RANKS):
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def library_ids():
    return load_reference_encoder()


@pytest.fixture(scope="module")
def encoder():
    return byte_pairs.PrefixEncoder(
        Path(tokenizer_path(queries.BYTE_RANKS)).read_bytes()
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, library_ids):
    rows = with_edge_case_rows(
        ["a" * 50_001, "=" * 9000 + " \n" * 4000, *EDGE_CASE_TEXTS]
    )
    encoded_df = byte_pairs.encode(
        make_dataframe(spark, rows, "ids"), queries.BYTE_RANKS
    ).cache()
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, library_ids(text)) for doc_id, text in rows
    )
    decoded_df = byte_pairs.decode(
        encoded_df.selectExpr("*", "1 AS decoded"), queries.BYTE_RANKS
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    encoded_df.unpersist()


def test_round_trip_query_matches_tiktoken(spark, corpus_dir, library_ids):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert to_multiset(queries.byte_pair_round_trip(spark, corpus_dir)) == to_multiset(
        (
            doc_id,
            len(ids := library_ids(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in read_table_rows(corpus_dir, "documents", "doc_id", "text")
    )


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_random_strings_match_tiktoken_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 20_000)
    prefix_encoder = byte_pairs.PrefixEncoder(Path(tokenizer_path(name)).read_bytes())
    reference_encoder = load_reference_encoder(name)
    for seed in range(4):
        texts = random_strings(1500, seed, PIECES)
        assert prefix_encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference_encoder, texts)
        )


def test_tokenization_matches_tiktoken_across_unicode_planes(encoder, library_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 13),
        *range(0xE000, 0x34000, 11),
    ]
    texts = [f"{chr(cp)}'s a{chr(cp)}  1{chr(cp)}" for cp in code_points]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library_ids, texts))


def test_prefix_table_stores_last_token_of_each_prefix(encoder, library_ids):
    word = "uncharacteristicallyaaaaaaaaa"
    (table,) = encoder.prefix_tables(pa.array([word])).to_pylist()
    assert table == [library_ids(word[:end])[-1] for end in range(1, len(word) + 1)]


def test_incremental_edits_match_recomputed_prefix_table(encoder):
    rng = random.Random(0)
    text = ""
    table = np.zeros(0, np.int32)
    for replacement in random_strings(1500, 1, PIECES, longest=4):
        start = rng.randint(0, len(text))
        end = start + rng.randrange(5)
        expected = text[:start] + replacement + text[end:]
        text, table = encoder.edit(table, text, start, end, replacement)
        assert text == expected
        assert [table.tolist()] == encoder.prefix_tables(pa.array([text])).to_pylist()


def test_stored_prefix_tables_support_appends_and_edits(spark, library_ids):
    docs_df = make_dataframe(
        spark, [(1, "they'r"), (2, "an old word"), (3, None), (4, "abc")]
    )
    edits_df = spark.createDataFrame(
        [
            (1, None, None, "e here"),
            (2, 1, 6, " new"),
            (3, 5, 9, "text"),
            (4, 0, 3, None),
        ],
        "doc_id long, start int, end int, replacement string",
    )
    encoded_df = byte_pairs.encode(docs_df, queries.BYTE_RANKS, keep_table=True)
    edited_df = byte_pairs.apply_edits(
        encoded_df.join(edits_df, "doc_id"), queries.BYTE_RANKS
    )
    expected = ["they're here", "a new word", "text", ""]
    assert to_multiset(edited_df.select("text", "ids")) == to_multiset(
        (text, library_ids(text)) for text in expected
    )


def test_empty_input_returns_no_rows(spark):
    encoded_df = byte_pairs.encode(make_dataframe(spark, []), queries.BYTE_RANKS)
    assert byte_pairs.decode(encoded_df, queries.BYTE_RANKS).count() == 0

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from medsift.llm import queries
from medsift.llm.token_store import (
    HuggingFaceEncoder,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_dataframe,
    random_strings,
    read_table_rows,
    tokenizer_path,
    with_edge_case_rows,
)

PHRASES = [
    f" the {colour} {animal} sleeps"
    for colour in ("red", "pale")
    for animal in ("fox", "owl")
]
ROWS = with_edge_case_rows(
    [
        *random_strings(600, 0, PHRASES, longest=12),
        "long text " * 40_000,
        *EDGE_CASE_TEXTS,
    ]
)


@pytest.fixture(scope="module")
def serialized():
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))

    def serialize(text, dtype="<u4"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], dtype).tobytes()

    return serialize


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("token store")
    write_token_store(
        make_dataframe(spark, ROWS, "shard", "text_hash"),
        str(path),
        queries.BYTE_TOKENIZER,
    )
    return path


def test_all_rows_round_trip_in_doc_id_order(spark, folder, serialized):
    stored_rows = read_token_store(spark, str(folder)).orderBy("start").collect()
    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (n, serialized(t)) for n, t in ROWS
    )
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(r.ids) // 4 for r in stored_rows[:-1]),
    ]
    non_null_ids = sorted(doc_id for doc_id, _ in ROWS if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]


def test_reads_individual_documents_via_index(spark, folder, serialized):
    result_df = read_token_store(spark, str(folder), "doc_id IN (7, 9, 400)").select(
        "doc_id", "ids"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, serialized(ROWS[doc_id][1])) for doc_id in (7, 9, 400)
    )


def test_dictionary_improves_compression_of_short_documents(folder, serialized):
    index = pq.read_table(folder / "index").to_pandas()
    size_without_dictionary = sum(
        len(zstandard.compress(serialized(text, "<u2"))) for _, text in ROWS[1:600]
    )
    assert (
        index[index.doc_id.between(1, 599)]["size"].sum()
        < 0.8 * size_without_dictionary
    )


def test_rejects_mismatched_dictionary_and_existing_store(spark, folder, tmp_path):
    (tmp_path / "manifest.json").write_bytes((folder / "manifest.json").read_bytes())
    # Write a dummy dictionary that does not match the manifest.
    (tmp_path / "dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(
            make_dataframe(spark, []), str(folder), queries.BYTE_TOKENIZER
        )


@pytest.mark.parametrize("rows", [[], [(5, "one short text")]])
def test_stores_corpus_too_small_to_train_dictionary(spark, tmp_path, rows, serialized):
    write_token_store(
        make_dataframe(spark, rows), str(tmp_path), queries.BYTE_TOKENIZER
    )
    assert to_multiset(read_token_store(spark, str(tmp_path))) == to_multiset(
        (n, 0, serialized(t)) for n, t in rows
    )


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    fragments = [
        *"''    sre1.\n\t\xa0\x85\x1cé日",
        "the",
        "\N{EM SPACE}",
        "<|endoftext|>",
    ]
    strings = random_strings(3000, 2, fragments)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    actual = HuggingFaceEncoder(Path(tokenizer_path(name)).read_bytes()).encode(
        pa.array(strings)
    )
    assert actual.to_pylist() == [
        tokenizer.encode(s, add_special_tokens=False).ids for s in strings
    ]


def test_query_matches_reference_tokenizer(spark, corpus_dir, serialized):
    rows = sorted(read_table_rows(corpus_dir, "documents", "doc_id", "text"))
    serialized_ids = [serialized(text) for _, text in rows]
    start_offsets = accumulate((len(ids) // 4 for ids in serialized_ids), initial=0)
    assert to_multiset(queries.stored_token_ids(spark, corpus_dir)) == to_multiset(
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, start_offsets, serialized_ids)
    )

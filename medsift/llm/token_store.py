"""Token id storage, with each document compressed separately using a shared zstandard dictionary.

A store is a directory containing:

- ``dictionary.zdict``: trained on serialized id arrays, so that even short documents compress;
- ``frames/*.zst``: one zstandard frame per document, holding its ids as little-endian unsigned
  integers, sorted by ascending ``doc_id`` within each file and across shards;
- ``index/``: a Parquet table of ``doc_id``, ``start`` (the document's global token offset),
  ``n_tokens``, and the ``shard``, ``file``, ``offset`` and ``size`` of its frame;
- ``manifest.json``: the SHA-256 of the dictionary and tokenizer, the id width and the
  end-of-document id. It is written last, so its presence marks the store as complete.
"""

import hashlib
import json
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lit, pmod, substring, xxhash64
from tokenizers import Tokenizer

from medsift.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_list,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from medsift.llm.merges import TokenizerFile
from medsift.llm.tasks import (
    prepare_arrow_schema,
    map_slices,
    slice_batch,
    staged,
    text_hash,
    select_texts,
)
from medsift.llm.word_memo import WordCache
from medsift.operators.skew import lookup_join, rows_before
from medsift.session import task_slots
from medsift.sources.files import FileSystemClient
from medsift.workspace import release

DICTIONARY_BYTES = 110 * 1024
SAMPLE_BYTES = 4096

_BATCH_BYTES = 4 * 1024 * 1024
_READ_BYTES = 2 * 1024 * 1024
_INDEX_ENTRY_SCHEMA = "doc_id long, shard long, start long, n_tokens long, file string, offset long, size long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    sample_documents: int = 2000,
    level: int = 3,
) -> None:
    """Encode every text with the tokenizers library, append ``end_id``, and write a new store.

    The dictionary is trained on up to ``SAMPLE_BYTES`` of ids from each of at most
    ``sample_documents`` documents, sampled by hash. It only affects the compression ratio. The
    shard count equals the number of shuffle partitions, or the number of cores on a single machine.

    A null text is treated as empty and stored as just ``end_id``. Null document ids sort last. Rows
    that share an id, including exact duplicates, are all stored, ordered by text hash. Empty input
    produces an empty store. Raises FileExistsError if ``folder`` is not empty.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(spark, folder)
    tokenizer = TokenizerFile(spark, tokenizer_file)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty.")
    id_bytes = (
        2
        if max(tokenizer.build(HuggingFaceEncoder).largest_id, end_id) < 1 << 16
        else 4
    )

    def serialize(batch: pa.RecordBatch) -> list:
        ids, offsets = flatten_list(
            tokenizer.build(HuggingFaceEncoder).encode(batch["text"])
        )
        terminated_ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
        return [
            to_binary_array(
                terminated_ids.view(np.uint8),
                (offsets + np.arange(len(offsets))) * id_bytes,
            )
        ]

    texts_df = select_texts(docs, text_hash())
    dictionary = _train_dictionary(
        map_slices(
            _sample_documents(texts_df, sample_documents), serialize, "ids binary"
        ),
        level,
    )
    fs.make_folder(f"{folder}/frames")
    fs.write_bytes(f"{folder}/dictionary.zdict", dictionary)
    frames_uri = fs.arrow_uri(f"{folder}/frames")
    arrow_schema = prepare_arrow_schema(spark, _INDEX_ENTRY_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in slice_batch(batch, "text", _BATCH_BYTES)
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        # Each task attempt writes its own file. The index only references the successful attempt.
        shard = TaskContext.get().partitionId()
        file_name = f"{shard:06d}-{uuid4().hex}.zst"
        token_count = 0
        compressor = zstandard.ZstdCompressor(
            level,
            _load_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        arrow_fs, path = FileSystem.from_uri(f"{frames_uri}/{file_name}")
        with arrow_fs.open_output_stream(path, compression=None) as stream:
            for chunk in chain([first_chunk], chunks):
                id_arrays = serialize(chunk)[0].to_pylist()
                frames = [compressor.compress(ids) for ids in id_arrays]
                starts = token_count + lengths_to_offsets(
                    [len(ids) // id_bytes for ids in id_arrays]
                )
                offsets = stream.tell() + lengths_to_offsets(
                    [len(frame) for frame in frames]
                )
                stream.write(b"".join(frames))
                token_count = starts[-1]
                doc_columns = [
                    chunk["doc_id"],
                    [shard] * len(frames),
                    starts[:-1],
                    np.diff(starts),
                ]
                frame_columns = [
                    [file_name] * len(frames),
                    offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(doc_columns + frame_columns, schema=arrow_schema)

    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = texts_df.repartitionByRange(
        task_slots(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    entries_df = staged(sorted_df.mapInArrow(write_shard, _INDEX_ENTRY_SCHEMA))
    shard_sizes_df = entries_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    index_df = lookup_join(
        entries_df,
        rows_before(shard_sizes_df, ["shard"], 1),
        ["shard"],
        spread_by="offset",
    )
    index_df.withColumn("start", expr("start + rows_before")).select(
        *entries_df.columns
    ).write.parquet(f"{folder}/index")
    release(entries_df)
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": tokenizer.sha256,
        "id_bytes": id_bytes,
        "end_id": end_id,
    }
    fs.write_text(f"{folder}/manifest.json", json.dumps(manifest, indent=2))


def read_token_store(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit).

    ``where`` filters the index, so only the frames of matching documents are read. Raises
    ValueError if the dictionary's checksum does not match the manifest.
    """
    fs = FileSystemClient(spark, folder)
    manifest = json.loads(fs.read_text(f"{folder}/manifest.json"))
    dictionary = fs.read_bytes(f"{folder}/dictionary.zdict")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its frames need."
        )
    schema = "doc_id long, start long, ids binary"
    frames_uri = fs.arrow_uri(f"{folder}/frames")
    arrow_schema = prepare_arrow_schema(spark, schema)

    def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, path = FileSystem.from_uri(frames_uri)
        decompress = zstandard.ZstdDecompressor(_load_dictionary(dictionary)).decompress
        for entries in chain.from_iterable(map(_group_adjacent_frames, batches)):
            bounds = lengths_to_offsets(entries["size"]).tolist()
            with arrow_fs.open_input_file(f"{path}/{entries['file'][0]}") as source:
                compressed = source.read_at(bounds[-1], entries["offset"][0].as_py())
            id_arrays = [
                decompress(compressed[start:end])
                for start, end in zip(bounds, bounds[1:])
            ]
            ids = np.frombuffer(
                b"".join(id_arrays), f"<u{manifest['id_bytes']}"
            ).astype("<u4")
            offsets = (
                lengths_to_offsets([len(array) for array in id_arrays])
                * 4
                // manifest["id_bytes"]
            )
            ids_column = to_binary_array(ids.view(np.uint8), offsets)
            yield pa.record_batch(
                [entries["doc_id"], entries["start"], ids_column], schema=arrow_schema
            )

    index_df = (
        spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(f"{folder}/index").filter(where)
    )
    offset_bucket = expr(f"offset DIV {_READ_BYTES}")
    partitioned_df = index_df.repartition(task_slots(spark), "shard", offset_bucket)
    return partitioned_df.sortWithinPartitions("shard", "offset").mapInArrow(
        read_frames, schema
    )


class HuggingFaceEncoder:
    """Encoder for a Hugging Face tokenizer file, with per-word caching for plain byte-level BPE."""

    def __init__(self, tokenizer_file: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        config = json.loads(tokenizer_file)
        self.largest_id = max(vocabulary.values())
        self._memo = WordCache(self._encode_words) if _splits_at_words(config) else None
        self._lengths = np.zeros(self.largest_id + 1, np.int64)
        self._lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding BOS or EOS tokens."""
        if self._memo:
            return self._memo.encode(texts)
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the ids per word using token byte lengths."""
        strings = words.cast(pa.string()).to_pylist()
        id_batches = (
            self._ids(strings[start : start + 256])
            for start in range(0, len(strings), 256)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._lengths[ids]), flatten_binary(words)[1]
            ),
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        encoded = self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), False
        )
        return encoded[0].ids


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get, ("end_of_word_suffix", "continuing_subword_prefix")
            )
        )
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and all(
            token["content"].isascii()
            and not (" " in token["content"] or token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _sample_documents(df: DataFrame, sample_size: int) -> DataFrame:
    num_buckets = max(-(-df.count() // max(sample_size, 1)), 1)
    return df.filter(
        pmod(xxhash64("doc_id", "text_hash"), lit(num_buckets)) == 0
    ).limit(sample_size)


def _train_dictionary(sample_df: DataFrame, level: int) -> bytes:
    prefixes_df = sample_df.select(substring("ids", 1, SAMPLE_BYTES))
    samples = sorted(bytes(ids) for (ids,) in prefixes_df.collect())
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so use them as a raw content dictionary instead.
        return b"".join(samples)[:DICTIONARY_BYTES]


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index entries whose frames are contiguous and fit in a single bounded read."""
    offsets = entries["offset"].to_numpy()
    gaps = offsets - lengths_to_offsets(entries["size"])[:-1]
    bounds = run_offsets(entries["shard"].to_numpy(), gaps, offsets // _READ_BYTES)
    return (entries[start:end] for start, end in zip(bounds, bounds[1:]))

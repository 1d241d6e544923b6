"""Sharded count joins between blocks of documents and tables with one row per n-gram.

One Spark row per n-gram occurrence would shuffle many times the corpus size and cause skew by
sending every occurrence of a common n-gram to one task. Instead, each *block* of documents
deduplicates its keys and sends one packed request row per *shard* of the key space. Each shard
responds with the requested counts, and the responses are cogrouped with their block. Even a hot key
reaches its shard only once per block. Keys are non-negative 64-bit integers.

Repeat counts are partitioned by key modulo the shard count, which works for hashes of any width.
Materialized tables are range-partitioned on 63-bit hashes, so sorting also groups keys by shard.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from medsift.llm.arrays import (
    run_start_mask,
    flatten_binary,
    offsets_to_row_indices,
    run_offsets,
)
from medsift.llm.keys import KeyIndex, factorize_keys
from medsift.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from medsift.llm.tasks import (
    prepare_arrow_schema,
    map_slices,
    slice_batch,
    staged,
    stage_with_metrics,
)
from medsift.workspace import union_materialized, release

BLOCK_BYTES = 4 * 1024 * 1024
KEYS_PER_SHARD = 1_000_000
WAVE_BYTES = 48 * 1024 * 1024
MAX_WAVES = 6

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]
ChunkedKeyExtractor = Callable[[pa.RecordBatch], Iterable[np.ndarray]]
LookupCallback = Callable[[pa.RecordBatch, "Answers"], list]

_CPU_CACHE_BYTES = 512 * 1024
_LOOKUP_SCHEMA = "block long, shard long, keys binary"
_REQUEST_SCHEMA = f"{_LOOKUP_SCHEMA}, count binary"


class Blocks(NamedTuple):
    """A materialized table of ``block`` ids and compressed ``content``, plus total text bytes."""

    table: DataFrame
    text_bytes: int


class ShardedTable(NamedTuple):
    """Materialized ``pieces`` with a row per ``shard`` of packed ``keys`` and non-negative ints."""

    pieces: list[DataFrame]
    shards: int


class Answers:
    """Lookup results for one block. ``indexer`` maps keys to their index in the responses or -1."""

    def __init__(
        self,
        block_id: int,
        responses: pa.Table,
        indexer: Callable[[np.ndarray], np.ndarray],
    ):
        self.block = block_id
        self._messages = responses
        self._find = indexer
        self._columns = {}

    def values(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Return the values of each requested column for ``keys``, with 0 for missing keys."""
        indices = self._find(keys)
        for name in set(columns) - self._columns.keys():
            column = np.append(unpack(self._messages[name]), 0)
            self._columns[name] = column.astype(np.min_scalar_type(column.max()))
        return [self._columns[name].take(indices).astype(np.int64) for name in columns]


def store_blocks(
    rows: DataFrame,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
    block_bytes: int | None = None,
) -> Blocks:
    """Split rows into blocks by ``text`` size, apply ``preprocess`` if given, and materialize them.

    No shuffle is needed. Block ids are assigned on write, so a task retry cannot change which block
    an id refers to.
    """

    def pack_block(batch: pa.RecordBatch) -> list:
        content = serialize_batch(preprocess(batch) if preprocess else batch)
        return [[content], [len(flatten_binary(batch["text"])[0])]]

    schema = "content binary, text_bytes long"
    packed = map_slices(rows, pack_block, schema, size=block_bytes or BLOCK_BYTES)
    with_ids = packed.withColumn("block", monotonically_increasing_id())
    table, metrics = stage_with_metrics(with_ids, text_bytes=F.sum("text_bytes"))
    return Blocks(table, metrics["text_bytes"] or 0)


def with_repeat_counts(
    blocks: Blocks,
    expected_keys: int,
    extract_keys: KeyExtractor,
    callback: LookupCallback,
    schema: str,
) -> DataFrame:
    """Count keys across all blocks, apply ``callback`` to each block and materialize the result.

    The callback receives the block's rows and the corpus-wide ``count`` of each repeated key.
    """
    n_shards = shard_count(expected_keys)
    arrow_schema = prepare_arrow_schema(blocks.table.sparkSession, _REQUEST_SCHEMA)

    def count_shard(requests: pa.Table) -> pa.Table:
        keys, offsets = unpack_sorted(requests["keys"])
        codes, _ = pd.factorize(keys)
        counts = np.bincount(codes, unpack(requests["count"])).astype(np.int64)[codes]
        is_repeated = counts > 1
        request_idx = offsets_to_row_indices(offsets)
        return _build_lookup_responses(
            requests,
            arrow_schema,
            request_idx[is_repeated],
            keys[is_repeated],
            [counts[is_repeated]],
        )

    def apply_callback(
        block_id: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> list:
        quotients, offsets = unpack_sorted(responses["keys"])
        keys = quotients * n_shards + responses["shard"].to_numpy().repeat(
            np.diff(offsets)
        )
        return callback(batch, Answers(block_id, responses, pd.Index(keys).get_indexer))

    requests = _build_lookup_requests(blocks.table, extract_keys, n_shards).groupBy(
        "shard"
    )
    responses = staged(requests.applyInArrow(count_shard, _REQUEST_SCHEMA))
    result = staged(map_blocks(blocks.table, responses, apply_callback, schema))
    release(responses)
    return result


def aggregate_by_shard(
    keys: np.ndarray, columns: Iterable[np.ndarray], n_shards: int
) -> list:
    """Sum each column by key and return one row per ``shard`` of packed ``keys`` and sums."""
    keys, ranks = factorize_keys(keys)
    shard_ids, local_keys, bounds = _range_partition_keys(keys, n_shards)
    values = (pack(_sum_by_key(column, ranks, len(keys)), bounds) for column in columns)
    return [shard_ids, pack_sorted(local_keys, bounds), *values]


def merge_partial_aggregates(
    partials: DataFrame, n_shards: int, n_waves: int
) -> ShardedTable:
    """Sum materialized :func:`aggregate_by_shard` rows by key, one subset of shards per wave."""
    arrow_schema = prepare_arrow_schema(partials.sparkSession, partials.schema)

    def sum_shard(rows: pa.Table) -> pa.Table:
        keys, ranks = factorize_keys(unpack_sorted(rows["keys"])[0])
        bounds = np.array([0, len(keys)])
        values = (
            pack(_sum_by_key(unpack(column), ranks, len(keys)), bounds)
            for column in rows.columns[2:]
        )
        return pa.table(
            [rows["shard"][:1], pack_sorted(keys, bounds), *values], schema=arrow_schema
        )

    wave_groups = (
        partials.where(col("shard") % n_waves == wave).groupBy("shard")
        for wave in range(n_waves)
    )
    pieces = [
        staged(grouped.applyInArrow(sum_shard, partials.schema))
        for grouped in wave_groups
    ]
    return ShardedTable(pieces, n_shards)


def with_table_values(
    blocks: Blocks,
    table: ShardedTable,
    expected_requests: int,
    extract_keys: ChunkedKeyExtractor,
    callback: LookupCallback,
    schema: str,
) -> DataFrame:
    """Like :func:`with_repeat_counts`, but look up values in the columns of a sharded table.

    A large corpus queries a subset of the shards in each wave, so only part of the requests and the
    table is shuffled at a time. If more keys are requested than the shards are sized for, each
    shard is replicated and the blocks are distributed across the replicas.
    """
    rows = union_materialized(*table.pieces)
    n_shards = table.shards
    n_waves = wave_count(blocks.text_bytes)
    columns = rows.columns[2:]
    response_schema = f"block long, {rows.schema.toDDL()}"
    arrow_schema = prepare_arrow_schema(rows.sparkSession, response_schema)

    def build_requests(block: pa.RecordBatch) -> list:
        shard_group = block["turn"][0].as_py()
        chunks = extract_keys(deserialize_batch(block["content"][0]))
        low, high = (
            -(-group * n_shards // n_waves) * _shard_range_size(n_shards)
            for group in (shard_group, shard_group + 1)
        )
        keys = _sorted_unique_keys(
            chunk.compress((chunk >= low) & (chunk < high)) for chunk in chunks
        )
        shard_ids, local_keys, bounds = _range_partition_keys(keys, n_shards)
        block_ids = np.repeat(block["block"][0].as_py(), len(shard_ids))
        return [block_ids, shard_ids, pack_sorted(local_keys, bounds)]

    def join_shard(requests: pa.Table, entries: pa.Table) -> pa.Table:
        index = KeyIndex(unpack_sorted(entries["keys"])[0])
        responses = [arrow_schema.empty_table()]
        value_columns = [unpack(entries[name]) for name in columns]
        for batch in requests.to_batches():
            for chunk in slice_batch(batch, "keys", _CPU_CACHE_BYTES):
                keys, offsets = unpack_sorted(chunk["keys"])
                positions = index.places(keys)
                hits = np.flatnonzero(positions >= 0)
                request_idx, entry_idx = (
                    offsets_to_row_indices(np.searchsorted(hits, offsets)),
                    positions[hits],
                )
                values = (column[entry_idx] for column in value_columns)
                responses.append(
                    _build_lookup_responses(
                        chunk,
                        arrow_schema,
                        request_idx,
                        hits - offsets[request_idx],
                        values,
                    )
                )
        return pa.concat_tables(responses).combine_chunks()

    def apply_callback(
        block_id: int, batch: pa.RecordBatch, responses: pa.Table
    ) -> list:
        # Responses identify each key by its position in the request.
        requested_keys = _sorted_unique_keys(extract_keys(batch))
        responses = responses.sort_by("shard")
        positions, offsets = unpack_sorted(responses["keys"])
        positions += _range_offsets(requested_keys, n_shards)[
            responses["shard"].to_numpy()
        ][offsets_to_row_indices(offsets)]
        return callback(
            batch,
            Answers(block_id, responses, KeyIndex(requested_keys[positions]).places),
        )

    n_replicas = expected_requests // (n_shards * KEYS_PER_SHARD) + 1
    replica_id = pmod(F.hash("block"), lit(n_replicas))
    replicated = rows.withColumn("copy", explode(sequence(lit(0), lit(n_replicas - 1))))
    staged_responses, results = [], []
    for wave in range(n_waves):
        scheduled = blocks.table.withColumn("turn", (replica_id + wave) % n_waves)
        requests = map_slices(
            scheduled, build_requests, _LOOKUP_SCHEMA, "content", 1
        ).withColumn("copy", replica_id)
        entries = replicated.where(
            f"shard * {n_waves} div {n_shards} = (copy + {wave}) % {n_waves}"
        )
        cogrouped = requests.groupBy("shard", "copy").cogroup(
            entries.groupBy("shard", "copy")
        )
        staged_responses.append(
            staged(cogrouped.applyInArrow(join_shard, response_schema))
        )
    for wave in range(n_waves):
        in_wave = pmod(xxhash64("block"), lit(n_waves)) == wave
        wave_blocks, responses = blocks.table.where(in_wave), union_materialized(
            *staged_responses
        ).where(in_wave)
        results.append(
            staged(map_blocks(wave_blocks, responses, apply_callback, schema))
        )
    release(*staged_responses)
    return union_materialized(*results)


def map_blocks(
    blocks: DataFrame,
    side_input: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block's id, its rows and the matching rows of ``side_input``."""
    arrow_schema = prepare_arrow_schema(blocks.sparkSession, schema)

    def process_block(block: pa.Table, side_rows: pa.Table) -> pa.Table:
        columns = func(
            block["block"][0].as_py(), deserialize_batch(block["content"][0]), side_rows
        )
        return pa.table(columns, schema=arrow_schema)

    return (
        blocks.groupBy("block")
        .cogroup(side_input.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def shard_count(expected_keys: int) -> int:
    """Return the number of shards needed for ``expected_keys`` keys."""
    # An odd shard count makes every bit of a key affect its shard assignment.
    return (expected_keys // KEYS_PER_SHARD + 1) | 1


def wave_count(text_bytes: int) -> int:
    """Return the number of waves used to shuffle the n-grams of ``text_bytes`` bytes of text."""
    return min(text_bytes // WAVE_BYTES + 1, MAX_WAVES)


def partition_batch(batch: pa.RecordBatch, keys: np.ndarray, n_shards: int) -> list:
    """Range-partition a batch sorted by ``keys``, returning shard ids and their serialized rows."""
    shard_ids, _, bounds = _range_partition_keys(keys, n_shards)
    return [
        shard_ids,
        [serialize_batch(batch[start:end]) for start, end in zip(bounds, bounds[1:])],
    ]


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(content: pa.Scalar) -> pa.RecordBatch:
    """Deserialize a batch written by :func:`serialize_batch`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _shard_range_size(n_shards: int) -> int:
    """Return the size of each shard's key range."""
    return -(-(1 << 63) // n_shards)


def _range_offsets(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the offsets of all shard boundaries in sorted ``keys``."""
    range_starts = np.arange(n_shards, dtype=np.uint64) * _shard_range_size(n_shards)
    return np.append(np.searchsorted(keys, range_starts.view(np.int64)), len(keys))


def _range_partition_keys(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, ...]:
    """Return the non-empty shard ids, shard-relative keys and shard offsets for sorted ``keys``."""
    offsets = _range_offsets(keys, n_shards)
    shard_ids = np.flatnonzero(np.diff(offsets))
    bounds = offsets[run_start_mask(offsets)]
    range_starts = (shard_ids.view(np.uint64) * _shard_range_size(n_shards)).view(
        np.int64
    )
    return shard_ids, keys - range_starts.repeat(np.diff(bounds)), bounds


def _sorted_unique_keys(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Return the distinct keys across all chunks in ascending order."""
    keys = np.concatenate([*chunks])
    keys.sort()
    return keys[run_start_mask(keys)]


def _sum_by_key(column: np.ndarray, ranks: np.ndarray, length: int) -> np.ndarray:
    totals = np.zeros(length, np.int64)
    if column.any():
        np.add.at(totals, ranks, column.astype(np.int64, copy=False))
    return totals


def _divmod_keys(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's quotient and shard id. NumPy division is much faster than modulo."""
    quotients = keys // n_shards
    return quotients, keys - quotients * n_shards


def _argsort_by_shard(shard_ids: np.ndarray, n_shards: int) -> np.ndarray:
    return np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")


def _hash_partition_keys(keys: np.ndarray, n_shards: int) -> tuple[np.ndarray, ...]:
    """Group distinct keys by shard, returning quotients, counts, shard ids and shard offsets."""
    keys = np.sort(keys)
    runs = run_offsets(keys)
    keys, shard_ids = _divmod_keys(keys[runs[:-1]], n_shards)
    order = _argsort_by_shard(shard_ids, n_shards)
    shard_ids = shard_ids[order]
    bounds = run_offsets(shard_ids)
    return keys[order], np.diff(runs)[order], shard_ids[bounds[:-1]], bounds


def _build_lookup_requests(
    blocks: DataFrame, extract_keys: KeyExtractor, n_shards: int
) -> DataFrame:
    """Build one request row of packed keys and counts per block and shard."""

    def build_requests(block: pa.RecordBatch) -> list:
        keys = extract_keys(deserialize_batch(block["content"][0]))
        quotients, counts, shard_ids, bounds = _hash_partition_keys(keys, n_shards)
        block_ids = np.repeat(block["block"][0].as_py(), len(shard_ids))
        return [
            block_ids,
            shard_ids,
            pack_sorted(quotients, bounds),
            pack(counts, bounds),
        ]

    return map_slices(blocks, build_requests, _REQUEST_SCHEMA, by="content", size=1)


def _build_lookup_responses(
    requests: pa.Table | pa.RecordBatch,
    arrow_schema: pa.Schema,
    request_idx,
    keys,
    values,
) -> pa.Table:
    bounds = run_offsets(request_idx)
    matched_requests = requests.select(["block", "shard"]).take(
        request_idx[bounds[:-1]]
    )
    packed = [pack_sorted(keys, bounds), *(pack(column, bounds) for column in values)]
    return pa.table([*matched_requests.columns, *packed], schema=arrow_schema)

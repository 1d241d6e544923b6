"""Exact substring deduplication across a corpus, using run-length indexes.

The corpus is too large to index on one machine, so it is partitioned in a way that co-locates
identical *windows* (substrings of the minimum length):

1. Short, content-defined probes are counted across the corpus. A window that contains a unique
   probe cannot repeat, which prunes most text with no false negatives.
2. The remaining windows are keyed by their minimizer, the smallest hash among their fixed-length
   substrings. Adjacent windows with the same key form a *segment*, and identical segments are
   pre-aggregated before the shuffle.
3. The distinct segments of a key go into one run-length index, whose matching statistics identify
   the long matches. A skewed key, such as one at the boundary of a licence text, is split again
   using longer substrings, until the key is the hash of the whole window.

Hashes are used only for partitioning and pruning. All removed text is verified byte for byte.

A passage of many short words can fall below the minimum length. Such passages can also be reported
when shared between documents, by counting the documents that contain each word n-gram hash.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, pmod

from medsift.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_binary,
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    sum_by_row,
)
from medsift.llm.hashing import (
    ODD_MULTIPLIER,
    HashedWords,
    uint64_windows,
    find_words,
    mix,
    non_whitespace_mask,
)
from medsift.llm.run_index import RunLengthIndex
from medsift.llm.shards import (
    Answers,
    Blocks,
    map_blocks,
    store_blocks,
    with_repeat_counts,
)
from medsift.llm.tasks import (
    prepare_arrow_schema,
    map_slices,
    staged,
    stage_with_metrics,
    select_texts,
)
from medsift.operators.skew import lookup_join, materialize_with_size
from medsift.session import task_slots
from medsift.workspace import release

INDEX_BYTES = 512 * 1024
CROWDED_KEY_BYTES = 1024 * 1024
SHARD_BYTES = 4 * 1024 * 1024

_PROBE_BYTES = 32
_PROBE_SPACING = 32
_NARROWING = 20
_BYTES_PER_WORD = 6
_POSITION_SCHEMA = "block long, start long"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    docs: DataFrame, min_length: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. Matches may overlap or lie within a single
    document, but never cross document boundaries. For each row, returns ``doc_id``, ``n_bytes``,
    ``spans`` (the maximal removed ranges as byte offsets, end exclusive) and ``kept`` (the
    remaining bytes, as binary because a span may end inside a character).

    If ``passage_words`` is set, also returns ``shared_spans``: the maximal byte ranges covered by
    passages of that many words that also occur in another row, whether removed or not. Words are
    split on ASCII whitespace and are case-sensitive. This does not affect what is removed.

    A null text is treated as empty. Duplicate rows count as repeats, so their text is removed. Ids
    are passed through and may be null or duplicated. Empty input produces empty output.
    """
    if not _PROBE_BYTES <= min_length <= 100_000:
        raise ValueError(
            f"min_length must be between {_PROBE_BYTES} and 100,000 bytes."
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive.")
    blocks = store_blocks(select_texts(docs))
    candidates_df = _find_candidate_ranges(blocks, min_length)
    repeated_dfs = []
    choices = min_length - _PROBE_BYTES + 1
    while candidates_df is not None:
        repeated_df, candidates_df = _find_repeated_ranges(
            candidates_df, min_length, choices
        )
        repeated_dfs.append(repeated_df)
        choices = -(-choices // _NARROWING)
    removals_df = reduce(DataFrame.union, repeated_dfs)
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    if passage_words is None:
        return map_blocks(blocks.table, removals_df, _remove_spans, schema)
    shared_df = _find_shared_passages(blocks, passage_words)
    ranges_df = removals_df.withColumn("cut", lit(True)).union(
        shared_df.withColumn("cut", lit(False))
    )
    return map_blocks(
        blocks.table,
        ranges_df,
        _remove_spans_and_report,
        f"{schema}, shared_spans {_SPANS_TYPE}",
    )


def _find_candidate_ranges(blocks: Blocks, length: int) -> DataFrame:
    """Return the ranges, at least one window long, in which no window contains a unique probe."""
    expected_keys = blocks.text_bytes // _PROBE_SPACING
    key_bits = min(expected_keys.bit_length() + 12, 63)

    def split_at_unique_probes(batch: pa.RecordBatch, repeat_counts: Answers) -> list:
        data, offsets = flatten_binary(batch["text"])
        positions, keys = _compute_probes(batch, key_bits)
        unique_positions = positions[repeat_counts.values(keys, "count")[0] == 0]
        starts = np.sort(np.concatenate([offsets[:-1], unique_positions + 1]))
        ends = np.sort(
            np.concatenate([offsets[1:], unique_positions + _PROBE_BYTES - 1])
        )
        is_long_enough = ends - starts >= length
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        return [
            np.repeat(repeat_counts.block, len(starts)),
            starts,
            _extract_byte_ranges(data, starts, ends),
        ]

    def get_probe_keys(batch: pa.RecordBatch) -> np.ndarray:
        return _compute_probes(batch, key_bits)[1]

    schema = f"{_POSITION_SCHEMA}, content binary"
    return with_repeat_counts(
        blocks, expected_keys, get_probe_keys, split_at_unique_probes, schema
    )


def _compute_probes(
    batch: pa.RecordBatch, key_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary(batch["text"])
    byte_ngrams = uint64_windows(data)
    positions = np.flatnonzero(
        byte_ngrams * ODD_MULTIPLIER < (1 << 64) // _PROBE_SPACING
    )
    positions = positions[
        positions + _PROBE_BYTES
        <= offsets[np.searchsorted(offsets, positions, "right")]
    ]
    hashes = np.zeros(len(positions), np.uint64)
    for step in range(0, _PROBE_BYTES, 8):
        hashes = mix(hashes + byte_ngrams[positions + step])
    return positions, (hashes >> 64 - key_bits).view(np.int64)


def _find_repeated_ranges(
    candidates_df: DataFrame, length: int, choices: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the repeated ranges in the staged candidates, and any skewed segments to re-split."""
    split_fn = partial(_split_segments, length=length, choices=choices)
    schema = f"{_POSITION_SCHEMA}, end long, key long, content binary"
    segments_df = staged(
        map_slices(candidates_df, split_fn, schema, "content", 1024 * choices)
    )
    distinct_df = staged(
        segments_df.groupBy("key", "content")
        .agg(
            count("*").alias("copies"),
            expr("min(block) block"),
            expr("min(start) start"),
        )
        .selectExpr("*", "length(content) + 1 AS symbols")
    )
    # Skip keys whose segments all have exact duplicates: their windows are already known to repeat.
    keys_df, metrics = stage_with_metrics(
        distinct_df.groupBy("key")
        .agg(F.sum("symbols").alias("load"), F.min("copies").alias("fewest"))
        .filter("fewest = 1")
        .selectExpr(
            "key", "load", f"load > {CROWDED_KEY_BYTES} AND {choices} > 1 AS crowded"
        ),
        load=expr("ifnull(sum(if(crowded, 0, load)), 0)"),
        crowded=count_if("crowded"),
    )
    unresolved_df = distinct_df.join(keys_df.filter("NOT crowded").select("key"), "key")
    matches_df = staged(
        _find_long_matches(unresolved_df, metrics["load"] // SHARD_BYTES + 1, length)
    )
    release(candidates_df, distinct_df)

    resolved_df = segments_df
    resplit_df = None
    intermediate_dfs = [segments_df, keys_df, matches_df]
    if metrics["crowded"]:
        skewed_keys_df, size = materialize_with_size(
            keys_df.filter("crowded").select("key", "crowded")
        )
        flagged_df = lookup_join(segments_df, skewed_keys_df, ["key"], "start", size)
        resolved_df = flagged_df.filter("crowded IS NULL")
        resplit_df = staged(
            flagged_df.filter("crowded").select("block", "start", "content")
        )
        intermediate_dfs.append(skewed_keys_df)
    repeated_df = staged(
        resolved_df.join(matches_df, ["block", "start"], "left")
        .selectExpr(
            "block",
            "start + ifnull(low, 0) AS low",
            "ifnull(start + high, end) AS high",
        )
        .filter("low < high")
    )
    release(*intermediate_dfs)
    return repeated_df, resplit_df


def _split_segments(batch: pa.RecordBatch, length: int, choices: int) -> list:
    """Split ranges where the minimizer (smallest of a window's ``choices`` hashes) changes."""
    data, offsets = flatten_binary(batch["content"])
    hashes = _sliding_window_reduce(
        mix(uint64_windows(data)), 8, length - choices + 1, _combine_hashes
    )
    minimizers = _sliding_window_reduce(hashes, 1, choices, np.minimum)
    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    indices = np.arange(len(window_starts))
    is_start = run_start_mask(minimizers[window_starts], window_starts - indices)
    # In periodic text the minimizer never changes, so segments are also capped at a fixed length.
    is_start |= (indices - np.maximum.accumulate(indices * is_start)) % choices == 0
    starts = window_starts[is_start]
    ends = window_starts[np.roll(is_start, -1)] + length
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shifts = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    keys = mix(minimizers[starts]).view(np.int64)
    position_columns = [
        batch["block"].take(row_indices),
        starts + shifts,
        ends + shifts,
    ]
    return [*position_columns, keys, _extract_byte_ranges(data, starts, ends)]


def _sliding_window_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * ODD_MULTIPLIER + right)


def _find_long_matches(segments_df: DataFrame, n_shards: int, length: int) -> DataFrame:
    """Return each single-copy segment's repeated ``[low, high)`` ranges, plus one empty range."""
    schema = f"{_POSITION_SCHEMA}, low long, high long"
    arrow_schema = prepare_arrow_schema(segments_df.sparkSession, schema)
    index_bytes = INDEX_BYTES

    def find_matches(segments: pa.Table) -> pa.Table:
        singletons = np.flatnonzero(segments["copies"].to_numpy() == 1)
        row_indices, low, high = RunLengthIndex(
            *flatten_binary(segments["content"])
        ).long_matches(singletons, length)
        positions = segments.select(["block", "start"]).take(
            np.append(row_indices, singletons)
        )
        bounds = (np.append(bound, np.zeros_like(singletons)) for bound in (low, high))
        return pa.table([*positions.columns, *bounds], schema=arrow_schema)

    def index_shard(segments: pa.Table) -> pa.Table:
        segments = segments.sort_by("key")
        key_starts = run_offsets(segments["key"].to_numpy())
        index_ids = (
            lengths_to_offsets(segments["symbols"].to_numpy())[key_starts[:-1]]
            // index_bytes
        )
        splits = key_starts[run_offsets(index_ids)]
        return pa.concat_tables(
            find_matches(segments[start:end]) for start, end in zip(splits, splits[1:])
        )

    return (
        segments_df.withColumn("shard", pmod("key", lit(n_shards)))
        .repartition(task_slots(segments_df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(index_shard, schema)
    )


def _find_shared_passages(blocks: Blocks, passage_words: int) -> DataFrame:
    """Return the ``[low, high)`` ranges of ``passage_words``-word n-grams found in several rows."""

    def get_distinct_keys_per_row(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_binary(batch["text"])
        _, keys, key_offsets = _hash_passages(
            find_words(data, offsets, non_whitespace_mask(data)), passage_words
        )
        for start, end in zip(key_offsets[:-1].tolist(), key_offsets[1:].tolist()):
            keys[start:end].sort()
        return keys[run_start_mask(keys, offsets_to_row_indices(key_offsets))]

    def find_shared_ranges(batch: pa.RecordBatch, repeat_counts: Answers) -> list:
        data, offsets = flatten_binary(batch["text"])
        word_mask = non_whitespace_mask(data)
        words = find_words(data, offsets, word_mask)
        first_words, keys, key_offsets = _hash_passages(words, passage_words)
        is_shared = repeat_counts.values(keys, "count")[0] > 0
        row_indices = offsets_to_row_indices(key_offsets)[is_shared]
        first_words = first_words[is_shared]
        spaces = np.append(np.flatnonzero(~word_mask), len(data))
        next_space = spaces[
            np.searchsorted(spaces, words.starts[first_words + passage_words - 1])
        ]
        ends = np.minimum(next_space, offsets[row_indices + 1])
        _, low, high = merge_ranges(row_indices, words.starts[first_words], ends)
        return [np.repeat(repeat_counts.block, len(low)), low, high]

    expected_keys = blocks.text_bytes // _BYTES_PER_WORD
    schema = "block long, low long, high long"
    return with_repeat_counts(
        blocks, expected_keys, get_distinct_keys_per_row, find_shared_ranges, schema
    )


def _hash_passages(words: HashedWords, passage_words: int) -> tuple[np.ndarray, ...]:
    """Return the first word index and hash key of each word n-gram, and the row offsets."""
    counts = np.maximum(np.diff(words.offsets) - passage_words + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    hashes = _sliding_window_reduce(words.hashes, 1, passage_words, _combine_hashes)[
        first_words
    ]
    return first_words, (hashes >> 1).view(np.int64), lengths_to_offsets(counts)


def _merge_spans(ranges: pa.Table, offsets: np.ndarray) -> tuple:
    """Merge ranges and return a column of spans, their starts and ends, and the row offsets."""
    low = ranges["low"].to_numpy()
    high = ranges["high"].to_numpy()
    row_indices, low, high = merge_ranges(
        np.searchsorted(offsets, low, "right") - 1, low, high
    )
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [low - offsets[row_indices], high - offsets[row_indices]], ["start", "end"]
    )
    return to_list_array(spans, span_offsets), low, high, span_offsets


def _remove_spans(block: int, batch: pa.RecordBatch, ranges: pa.Table) -> list:
    data, offsets = flatten_binary(batch["text"])
    spans, low, high, span_offsets = _merge_spans(ranges, offsets)
    retained_bytes, _ = flatten_binary(
        _extract_byte_ranges(data, np.append(0, high), np.append(low, len(data)))
    )
    retained_offsets = offsets - lengths_to_offsets(
        sum_by_row(high - low, span_offsets)
    )
    return [
        batch["doc_id"],
        np.diff(offsets),
        spans,
        to_binary_array(retained_bytes, retained_offsets),
    ]


def _remove_spans_and_report(
    block: int, batch: pa.RecordBatch, ranges: pa.Table
) -> list:
    should_remove = ranges["cut"].to_numpy()
    shared_spans, *_ = _merge_spans(
        ranges.filter(~should_remove), flatten_binary(batch["text"])[1]
    )
    return [*_remove_spans(block, batch, ranges.filter(should_remove)), shared_spans]


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )

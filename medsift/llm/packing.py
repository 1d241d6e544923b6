"""Compact binary encodings for rows of non-negative 64-bit integers."""

import numpy as np
import pyarrow as pa

from medsift.llm.arrays import (
    to_binary_array,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sum_by_row,
)


def pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of mostly small integers as LEB128 varints (7 data bits, 1 continuation bit)."""
    final_bytes = numbers.astype(np.uint8)
    indices = np.flatnonzero(numbers > 127)
    if not len(indices):
        return to_binary_array(final_bytes, offsets)
    remaining = numbers[indices]
    insert_indices = []
    continuation_bytes = []
    while len(indices):
        insert_indices.append(indices)
        continuation_bytes.append(remaining.astype(np.uint8) | 128)
        final_bytes[indices] = remaining = remaining >> 7
        indices = indices[remaining > 127]
        remaining = remaining[remaining > 127]
    indices = np.concatenate(insert_indices)
    data = np.insert(final_bytes, indices, np.concatenate(continuation_bytes))
    return to_binary_array(data, offsets + np.searchsorted(np.sort(indices), offsets))


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`pack` into one flat array of integers."""
    data, _ = flatten_binary(column)
    continuations = np.flatnonzero(data > 127)
    numbers = np.delete(data, continuations).astype(np.int64)
    number_indices = continuations - np.arange(len(continuations))
    runs = run_offsets(number_indices)
    multibyte_indices = number_indices[runs[:-1]]
    lengths = np.diff(runs)
    low_bits = (data[continuations] & 127).astype(np.int64) << 7 * concat_ranges(
        0, lengths
    )
    numbers[multibyte_indices] = numbers[multibyte_indices] << 7 * lengths | sum_by_row(
        low_bits, runs
    )
    return numbers


def pack_sorted(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode ascending, non-empty rows as fixed-width fields: the width, then the deltas.

    Deltas between hashes are similar in size, so variable widths would be slower and save little.
    """
    deltas = np.diff(numbers, prepend=0)
    deltas[offsets[:-1]] = numbers[offsets[:-1]]
    width = (int(deltas.max(initial=1)).bit_length() + 7) // 8
    fields = np.insert(deltas.astype("<i8", copy=False), offsets[:-1], width)
    data = (
        np.ndarray(len(fields), f"V{width}", fields, strides=(8,)).copy().view(np.uint8)
    )
    return to_binary_array(data, (offsets + np.arange(len(offsets))) * width)


def unpack_sorted(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_sorted` into integers and row offsets."""
    data, byte_offsets = flatten_binary(column)
    widths = data[byte_offsets[:-1]]
    starts = lengths_to_offsets(np.diff(byte_offsets) // widths)
    fields = np.empty(starts[-1], np.uint64)
    width_runs = run_offsets(widths)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    for start_row, end_row in zip(width_runs, width_runs[1:]):
        width = int(widths[start_row])
        run = fields[starts[start_row] : starts[end_row]]
        strided_view = np.ndarray(
            len(run), "<u8", padded, byte_offsets[start_row], (width,)
        )
        np.bitwise_and(strided_view, (1 << 8 * width) - 1, out=run)
    deltas = np.delete(fields.view(np.int64), starts[:-1])
    offsets = starts - np.arange(len(starts))
    # Subtract the previous row's total at each row start, so a single cumsum decodes all rows.
    deltas[offsets[1:-1]] -= sum_by_row(deltas, offsets)[:-1]
    return np.cumsum(deltas, out=deltas), offsets

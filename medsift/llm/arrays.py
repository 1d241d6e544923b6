"""Helpers for ragged arrays: variable-length rows stored as a flat array plus row offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sum_by_row(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal elements."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def merge_ranges(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping ranges within each row. Positions must increase across rows."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = run_start_mask(rows)
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return rows[is_start], starts[is_start], max_ends[np.roll(is_start, -1)]


def flatten_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    column = _combine_chunks(column).cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list column, treating nulls as empty."""
    column = _combine_chunks(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().fill_null(0)
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_binary`."""
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_list`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_utf8(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column

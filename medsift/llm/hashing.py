"""64-bit hashes of the words and word n-grams of a batch of texts."""

from typing import NamedTuple

import numpy as np

from medsift.llm.arrays import lengths_to_offsets, concat_ranges, sum_by_row

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """The hash and starting byte position of each word, with per-text offsets into those arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return True for each byte except ASCII whitespace (space and tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> HashedWords:
    """Find and hash words, defined as maximal runs of ``word_mask`` bytes within a single text."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return HashedWords(
        _span_hashes(data, starts, ends), starts, np.searchsorted(starts, offsets)
    )


def ngram_hashes(words: HashedWords, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram starting at each word, truncating it at the end of the text.

    Returns the hashes and a mask of the n-grams that have all ``ngram_size`` words.
    """
    n_remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        len(words.hashes)
    )
    hashes = words.hashes.copy()
    for step in range(1, ngram_size):
        hashes *= ODD_MULTIPLIER
        hashes[:-step] += words.hashes[step:] * (n_remaining[:-step] > step)
    return mix(hashes), n_remaining >= ngram_size


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = mix(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64) * ODD_MULTIPLIER

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    byte_offset = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        windows[starts[span_idx] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offset, 8)]
    )
    hashes[long_spans] += sum_by_row(
        mix(mix(chunks) + byte_offset.view(np.uint64)),
        lengths_to_offsets(n_extra_chunks),
        np.uint64,
    )
    return mix(hashes)

"""Per-word encoding cache for tokenizers that never merge a word with the following space."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medsift.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_list,
    to_list_array,
)

MEMO_BYTES = 48 * 1024 * 1024


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces known to follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts by concatenating the cached results of a per-word encoder.

    When the cache exceeds ``MEMO_BYTES``, the newer half is evicted, since frequent words tend to
    be seen first. The cache only affects performance, never the result.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._codes = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated word encodings of each text."""
        data, offsets = flatten_binary(texts)
        word_offsets = find_word_boundaries(data, offsets)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        cache_indices = self._entries(words.dictionary)
        codes, code_offsets = flatten_list(
            self._codes.take(cache_indices).take(words.indices)
        )
        while self._words.nbytes + self._codes.nbytes > MEMO_BYTES:
            half = len(self._words) // 2
            self._words, self._codes = self._words[:half], self._codes[:half]
        return to_list_array(
            codes, code_offsets[np.searchsorted(word_offsets, offsets)]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            codes = pa.concat_arrays([self._codes, self._encode_words(new_words)])
            self._words, self._codes = pa.concat_arrays([self._words, new_words]), codes
        return cache_indices

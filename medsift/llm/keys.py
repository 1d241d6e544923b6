"""Sorting and lookup of non-negative 64-bit keys. Exact for any keys, but optimized for hashes."""

import numpy as np

from medsift.llm.arrays import run_start_mask


class KeyIndex:
    """Lookup index over unique keys sorted in ascending order.

    Hashes are uniformly distributed, so a key's leading bits closely predict its position. The few
    keys located past the probed positions fall back to binary search.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._shift = (int(keys.max(initial=0)) // (4 * len(keys) + 1)).bit_length()
        bucket_counts = np.bincount((keys >> self._shift) + 1, minlength=1)
        self._firsts = np.cumsum(bucket_counts, out=bucket_counts).astype(
            np.min_scalar_type(len(keys))
        )

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        positions = self._firsts.take(keys >> self._shift, mode="clip").astype(np.int64)
        positions += self._keys.take(positions) < keys
        probed_keys = self._keys.take(positions)
        unresolved = np.flatnonzero(probed_keys < keys)
        positions[unresolved] = np.searchsorted(self._keys, keys[unresolved])
        probed_keys[unresolved] = self._keys[positions[unresolved]]
        return (positions + 1) * (
            (probed_keys == keys) & (positions < len(self._keys) - 1)
        ) - 1


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices that map each input key to them."""
    order = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    if (keys[1:] > keys[:-1]).all():
        return keys, order
    # A plain sort is much faster than argsort, so pack each key's index into its low bits.
    order |= keys & -1 << index_bits
    order.sort()
    order &= (1 << index_bits) - 1
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        # Keys that differ only in those low bits are now adjacent, so a stable sort is cheap.
        fixup_order = np.argsort(sorted_keys, kind="stable")
        order = order[fixup_order]
        sorted_keys = sorted_keys[fixup_order]
    is_first = run_start_mask(sorted_keys)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys.compress(is_first), inverse

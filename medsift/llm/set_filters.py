"""Filters that prune candidate pairs of a Jaccard similarity join before verification."""

from collections.abc import Iterator

import numpy as np

from medsift.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    sum_by_row,
)

# The suffix filter splits each suffix into quarters, equivalent to two levels of bisection.
_QUARTERS = np.array([[1], [2], [3]])


def prefix_length(sizes: np.ndarray, n_shared: np.ndarray, percent: int) -> np.ndarray:
    """Return the number of shared items in each set's prefix, where unshared items sort first."""
    return n_shared - (sizes * percent + 99) // 100 + 1


class OrderedSets:
    """A few hundred sets, each stored as its size and its sorted, potentially shared items."""

    def __init__(
        self, items: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int
    ):
        distinct, self._items = np.unique(items, return_inverse=True)
        self._starts = offsets[:-1]
        self._ends = offsets[1:]
        self._sizes = sizes
        self._percent = percent
        self._universe = len(distinct)
        self._owners = offsets_to_row_indices(offsets)
        self._prefixes = prefix_length(sizes, np.diff(offsets), percent)
        self._by_set = self._owners * self._universe + self._items

    def links(self, first_indexed: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with those of the later sets that meet the similarity threshold.

        If ``first_indexed`` is set, only compare sets before that index with sets at or after it.
        """
        postings = concat_ranges(
            self._starts[first_indexed:], self._prefixes[first_indexed:]
        )
        postings = postings[np.argsort(self._items[postings])]
        posting_items = self._items[postings]
        for probe in range(first_indexed or len(self._sizes) - 1):
            pairs = self._candidates(probe, postings, posting_items)
            for bound_fn in (
                self._by_length,
                self._by_position,
                self._by_suffix,
                self._overlap,
            ):
                if pairs.size:
                    total_size = self._sizes[probe] + self._sizes[pairs[0]]
                    max_overlap = bound_fn(probe, *pairs)
                    pairs = pairs[
                        :,
                        100 * max_overlap >= self._percent * (total_size - max_overlap),
                    ]
            if pairs.size:
                yield probe, pairs[0]

    def _candidates(
        self, probe: int, postings: np.ndarray, posting_items: np.ndarray
    ) -> np.ndarray:
        """Prefix filter: find the later sets whose prefix overlaps the probe's.

        Returns three rows: the candidate indices, then the position of the first common item in
        the probe and in each candidate.
        """
        start = self._starts[probe]
        sentinel = len(self._items)
        prefix = self._items[start : start + self._prefixes[probe]]
        hit_starts = np.searchsorted(posting_items, prefix)
        hits = postings[
            concat_ranges(
                hit_starts, np.searchsorted(posting_items, prefix, "right") - hit_starts
            )
        ]
        first_hit = np.full(len(self._sizes), sentinel)
        np.minimum.at(first_hit, self._owners[hits], hits)
        candidates = probe + 1 + np.flatnonzero(first_hit[probe + 1 :] < sentinel)
        candidate_pos = first_hit[candidates]
        return np.array(
            [
                candidates,
                start + np.searchsorted(prefix, self._items[candidate_pos]),
                candidate_pos,
            ]
        )

    def _by_length(self, probe, candidates, probe_pos, candidate_pos) -> np.ndarray:
        """Length filter: bound the overlap by the size of the smaller set."""
        return np.minimum(self._sizes[probe], self._sizes[candidates])

    def _by_position(self, probe, candidates, probe_pos, candidate_pos) -> np.ndarray:
        """Positional filter: bound the overlap by the items remaining from the first match."""
        return np.minimum(
            self._ends[probe] - probe_pos, self._ends[candidates] - candidate_pos
        )

    def _by_suffix(self, probe, candidates, probe_pos, candidate_pos) -> np.ndarray:
        """Suffix filter: bound the overlap by summing the shorter segments between pivots."""
        pivots = probe_pos + (self._ends[probe] - probe_pos) * _QUARTERS // 4
        splits = np.searchsorted(
            self._by_set, candidates * self._universe + self._items[pivots]
        )
        probe_lengths = np.diff(
            [probe_pos, *pivots, np.full_like(probe_pos, self._ends[probe])], axis=0
        )
        candidate_lengths = np.diff(
            [candidate_pos, *splits, self._ends[candidates]], axis=0
        )
        return np.minimum(probe_lengths, candidate_lengths).sum(axis=0)

    def _overlap(self, probe, candidates, probe_pos, candidate_pos) -> np.ndarray:
        """Verification: compute the exact intersection size with each candidate."""
        in_probe = np.zeros(self._universe, bool)
        in_probe[self._items[self._starts[probe] : self._ends[probe]]] = True
        lengths = self._ends[candidates] - candidate_pos
        return sum_by_row(
            in_probe[self._items[concat_ranges(candidate_pos, lengths)]],
            lengths_to_offsets(lengths),
        )

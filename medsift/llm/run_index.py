"""Run-length compressed Burrows-Wheeler (BWT) index over short strings (Gagie et al., 2020)."""

import numpy as np

from medsift.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)

# Two ranks and a position are packed into a single 64-bit sort key.
_RANK_BITS = 21
MAX_SYMBOLS = (1 << _RANK_BITS) - 257


class RunLengthIndex:
    """Run-length encoded BWT, with the suffix array sampled at both ends of each run.

    The full suffix array and the text are only needed during construction. The index size grows
    with the number of runs, which is small for repetitive input.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        n_strings = len(offsets) - 1
        if len(data) + n_strings > MAX_SYMBOLS:
            raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols.")
        self._offsets = offsets
        # Terminate each string with a unique sentinel that sorts before all bytes, so matches never
        # cross string boundaries and BWT row i corresponds to the end of string i.
        text = np.insert(
            data.astype(np.int32) + n_strings, offsets[1:], np.arange(n_strings)
        )
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        self._bounds = run_offsets(bwt)
        heads = self._bounds[:-1]
        tails = self._bounds[1:] - 1

        # The LF mapping (one backward step) maps the runs to consecutive rows in this order.
        order = np.argsort(bwt[heads], kind="stable")
        self._shift = np.empty_like(heads)
        self._shift[order] = (
            lengths_to_offsets(np.diff(self._bounds)[order])[:-1] - heads[order]
        )

        # After the LF mapping, each run's head directly follows the previous run's tail.
        head_samples = suffixes[heads[order]]
        tail_samples = suffixes[tails[order]]
        lcp = _common_prefix_lengths(text, head_samples[1:] - 1, tail_samples[:-1] - 1)
        self._above_head, self._below_tail = np.zeros((2, len(heads)), np.int32)
        self._above_head[order[1:]] = self._below_tail[order[:-1]] = lcp

    @property
    def runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._shift)

    def matching_statistics(self, string_ids: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeat starting at each byte of the given strings.

        All strings are traversed backward together. The longest match at another position is with
        the row above or below. Within a run, both neighbours stay adjacent after an LF step and
        their matches grow by one; at a run boundary the sampled neighbour is used instead.
        """
        match_lengths = np.zeros(self._offsets[-1], np.int32)
        lengths = np.diff(self._offsets)[string_ids]
        rows = string_ids[np.argsort(-lengths)]
        ends = self._offsets[rows + 1]
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        for step, n_active in enumerate(active_counts.tolist(), start=1):
            rows = rows[:n_active]
            run = np.searchsorted(self._bounds, rows, "right") - 1
            at_head = rows == self._bounds[run]
            at_tail = rows + 1 == self._bounds[run + 1]
            lcp_above = np.where(
                at_head, self._above_head[run], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                at_tail, self._below_tail[run], lcp_below[:n_active] + 1
            )
            match_lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
            rows = rows + self._shift[run]
        return match_lengths

    def long_matches(
        self, string_ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return string id, start and end of the spans of matches of at least ``length`` bytes."""
        positions = np.flatnonzero(self.matching_statistics(string_ids) >= length)
        matched_ids = offsets_to_row_indices(self._offsets)[positions]
        runs = run_offsets(matched_ids, positions - np.arange(len(positions)))
        matched_ids = matched_ids[runs[:-1]]
        base = self._offsets[matched_ids]
        return (
            matched_ids,
            positions[runs[:-1]] - base,
            positions[runs[1:] - 1] + length - base,
        )


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on ties. The last symbol must be unique."""
    suffixes = np.arange(len(text))
    tied = suffixes.copy()
    ranks = text.astype(np.int32)
    prefix_len = 1
    while len(tied):
        positions = suffixes[tied]
        keys = ranks[positions].astype(np.int64) << _RANK_BITS
        keys |= ranks.take(positions + prefix_len, mode="clip")
        keys <<= _RANK_BITS
        keys |= positions
        keys.sort()
        suffixes[tied] = positions = keys & (1 << _RANK_BITS) - 1
        is_run_start = run_start_mask(keys >> _RANK_BITS)
        ranks[positions] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_len = 2 * prefix_len
    return suffixes


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct text positions."""
    lcp = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    while len(active):
        is_match = text[left] == text[right]
        active = active[is_match]
        left = left[is_match] + 1
        right = right[is_match] + 1
        lcp[active] += 1
    return lcp

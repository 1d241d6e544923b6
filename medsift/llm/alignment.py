"""Smith-Waterman local alignment of two word sequences."""

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end word offsets in ``passage``.

    The scoring matrix is computed one row per query word. Each cell packs its score into the high
    bits and its start offset into the low bits, so taking a maximum also propagates the start. Gaps
    within a row are computed with a cumulative maximum. Ties are broken by the latest start.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * -GAP_SCORE << 32
    row, best = initial_row, initial_row.copy()
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH_SCORE << 32, MISMATCH_SCORE << 32
        )
        row = np.maximum(row + (GAP_SCORE << 32), initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        np.maximum(best, row, out=best)
    end = int(best.argmax())
    return int(best[end] >> 32), int(best[end] & 0xFFFFFFFF), end

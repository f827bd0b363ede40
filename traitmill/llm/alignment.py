"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_SCORE_SHIFT = 32


def align(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end (exclusive) word indices in ``passage``.

    Only one row of the scoring matrix is kept in memory. Each cell packs its score into the high bits and its
    alignment start into the low bits, so no traceback is needed. One cumulative maximum resolves gaps within a row.
    """
    initial_row = np.arange(len(passage) + 1, dtype=np.int64)
    gap_penalties = initial_row * (-GAP << _SCORE_SHIFT)
    row, best = initial_row, (0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _SCORE_SHIFT, MISMATCH << _SCORE_SHIFT
        )
        row = np.maximum(initial_row, row + (GAP << _SCORE_SHIFT))
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _SCORE_SHIFT)
        if score > best[0]:
            best = score, start, end
    return best

"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell packs its alignment's start index into these low bits and its score above them.
_ORIGIN_BITS = 32


class Alignment(NamedTuple):
    """Best local alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment row by row, using memory linear in the passage length.

    With a linear gap penalty, gaps within a row can be scored with a cumulative maximum.
    """
    scale = 1 << _ORIGIN_BITS
    columns = np.arange(len(passage) + 1)
    gap_costs = -GAP * scale * columns
    row, best = columns.copy(), columns.copy()
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, columns)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        np.maximum(best, row, out=best)
    end = int((best >> _ORIGIN_BITS).argmax())
    return Alignment(*divmod(int(best[end]), scale), end)

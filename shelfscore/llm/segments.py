"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    sum_before: float
    sum_after: float
    # Index of the nearest earlier segment with a lower ``sum_before``, or -1 if there is none.
    lower: int


def find_maximal_segments(
    hits: Iterable[tuple[int, float]], cost: float
) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal segment.

    Each position scores ``-cost``, plus its gain if it is in ``hits``. Hits must be sorted by
    position and have gains above ``cost``, so a segment can only start or end at a hit.
    """
    segments: list[_CandidateSegment] = []
    total_gain = 0.0
    for position, gain in hits:
        start = position
        sum_before = total_gain - cost * position
        total_gain += gain
        sum_after = total_gain - cost * (position + 1)
        prev_index = len(segments) - 1
        while True:
            while prev_index >= 0 and segments[prev_index].sum_before >= sum_before:
                prev_index = segments[prev_index].lower
            if prev_index < 0 or segments[prev_index].sum_after >= sum_after:
                break
            previous = segments[prev_index]
            del segments[prev_index:]
            start = previous.start
            sum_before = previous.sum_before
            prev_index = previous.lower
        segments.append(
            _CandidateSegment(start, position + 1, sum_before, sum_after, prev_index)
        )
    return [(s.start, s.end, s.sum_after - s.sum_before) for s in segments]

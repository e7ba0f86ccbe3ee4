"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

Each shingle's hash seeds a Poisson process over time and weight. The weight axis is split into the
ranges (0, 1], (1, 2], (2, 4], ..., each with an independent process, and each point is assigned an
integer weight in its range. A point is accepted if the shingle's count in the bag is at least that
weight. Each accepted point maps to a random register, which keeps the minimum arrival time. The
probability that two bags match in a register is then exactly their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfscore.llm.arrays import (
    GOLDEN_GAMMA,
    enumerate_groups,
    mix64,
    find_run_offsets,
)
from shelfscore.llm.words import split_words

# Shingle hashes leave the high bits free for the text index, so one sort can count all bags.
_SHINGLE_BITS = np.uint64(52)
_POINTS_PER_BATCH = 8192


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for ``n_bags`` texts, grouped by text."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray
    n_bags: int

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleBags:
        """Build a bag of word shingles for each text in a slice."""
        if len(texts) > 2 ** (64 - int(_SHINGLE_BITS)):
            raise ValueError("too many texts for one slice")
        words = split_words(texts)
        ngrams, starts = words.ngrams(shingle_size)
        hash_mask = (np.uint64(1) << _SHINGLE_BITS) - np.uint64(1)
        keys = np.sort(
            words.owners[starts].view(np.uint64) << _SHINGLE_BITS | ngrams & hash_mask
        )
        offsets = find_run_offsets(keys)
        keys = keys[offsets[:-1]]
        return cls(
            (keys >> _SHINGLE_BITS).view(np.int64),
            keys & hash_mask,
            np.diff(offsets),
            len(texts),
        )

    @property
    def weights(self) -> np.ndarray:
        """The number of shingles in each bag, including duplicates."""
        return np.bincount(self.owners, self.counts, self.n_bags).astype(np.int64)

    def occurrences(self) -> np.ndarray:
        """Expand the bags into plain sets by hashing each (shingle, occurrence index) pair."""
        shingle_idx, occurrence_idx = enumerate_groups(self.counts)
        return (
            self.shingles[shingle_idx] + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute the signature matrix, with one row of 32-bit registers per bag.

        Points are sampled only up to a time horizon by which a bag has likely filled all registers.
        The horizon doubles for bags with empty registers, so the result does not depend on it.
        """
        shingle_idx, level = enumerate_groups(np.frexp(self.counts - 1)[1] + 1)
        lower_bounds = (1 << level) >> 1
        seeds = mix64(
            self.shingles[shingle_idx] + (level.view(np.uint64) << _SHINGLE_BITS)
        )
        ranges = _WeightRanges(
            self.owners[shingle_idx],
            seeds,
            np.maximum(lower_bounds, 1),
            self.counts[shingle_idx] - lower_bounds,
        )

        min_times = np.full((self.n_bags, n_registers), np.inf)
        horizons = (
            n_registers * (math.log(n_registers) + 2) / np.maximum(self.weights, 1)
        )
        while len(ranges.owners):
            ranges.draw_until(horizons, min_times)
            ranges = ranges.only(np.isinf(min_times).any(axis=1)[ranges.owners])
            horizons = 2 * horizons
        return (
            (mix64(min_times.view(np.uint64)) >> np.uint64(32))
            .astype(np.uint32)
            .view(np.int32)
        )


class _WeightRanges(NamedTuple):
    """Shingle weight ranges: bag index, RNG seed, width, and count minus the lower bound."""

    owners: np.ndarray
    streams: np.ndarray
    widths: np.ndarray
    reached: np.ndarray

    def only(self, mask: np.ndarray) -> _WeightRanges:
        indices = np.flatnonzero(mask)
        return _WeightRanges(*(column[indices] for column in self))

    def draw_until(self, horizons: np.ndarray, min_times: np.ndarray) -> None:
        """Sample points up to each bag's horizon and update the register minima in place."""
        active = self
        last_times = np.zeros(len(self.owners))
        n_drawn = 0
        n_registers = min_times.shape[1]
        while len(last_times):
            n_points = max(1, min(_POINTS_PER_BATCH // len(last_times), n_drawn))
            counters = (
                np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            random_bits = mix64(counters[:, None] + active.streams)
            uniform = ((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
            times = -np.log(uniform) / active.widths
            times[0] += last_times
            times = times.cumsum(axis=0) if n_points > 1 else times
            before_horizon = times < horizons[active.owners]

            point_idx = np.flatnonzero(before_horizon)
            range_idx = point_idx % len(last_times)
            hashes = (mix64(random_bits.ravel()[point_idx]) >> np.uint64(1)).view(
                np.int64
            )
            accepted = hashes & active.widths[range_idx] - 1 < active.reached[range_idx]
            registers = active.owners[range_idx] * n_registers + (
                (hashes >> 32) * n_registers >> 31
            )
            np.minimum.at(
                min_times.ravel(),
                registers[accepted],
                times.ravel()[point_idx[accepted]],
            )
            active = active.only(before_horizon[-1])
            last_times = times[-1][before_horizon[-1]]
            n_drawn += n_points

"""Build a sparse suffix array by merge sort with hash comparisons, then verify it.

Polynomial prefix hashes test in constant time whether two suffixes match up to a given length.
Binary search finds their longest common prefix (LCP), and the next byte determines their order.
"""

from __future__ import annotations

from itertools import accumulate, count

import numpy as np

from shelfscore.llm.arrays import enumerate_groups

# The largest prime below 2**40. Sums of up to 2**15 terms fit in 64 bits without modular reduction.
MODULUS = 2**40 - 87


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray, first_base: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within the groups delimited by ``group_offsets``.

    Returns the sort order and the LCP array: the length of the prefix each sorted row shares with
    the previous row (-1 at the start of a group). Both are verified against the raw bytes. If a
    hash collision causes verification to fail, the sort is retried with a different base.
    """
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[group_offsets[:-1]] = True
    non_first = np.flatnonzero(~is_group_start)
    for attempt in count():
        random_base = int(np.random.default_rng(attempt).integers(257, MODULUS))
        hashed = _HashedSuffixes(
            suffixes, random_base if attempt or first_base is None else first_base
        )
        order = hashed.merge_sort(group_offsets)
        lcp = np.full(len(suffixes), -1)
        lcp[non_first] = hashed.common_extension(order[non_first - 1], order[non_first])
        if _verify_order_and_lcp(
            suffixes[order[non_first - 1]], suffixes[order[non_first]], lcp[non_first]
        ):
            return order, lcp


class _HashedSuffixes:
    """Suffixes with precomputed polynomial prefix hashes."""

    def __init__(self, suffixes: np.ndarray, base: int):
        self._bytes = suffixes.ravel()
        self._width = suffixes.shape[1]
        powers = accumulate(
            range(self._width - 1), lambda p, _: p * base % MODULUS, initial=1
        )
        terms = suffixes * np.fromiter(powers, np.uint64)
        self._hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of rows, using binary search over the hashes."""
        left = left * self._width - 1
        right = right * self._width - 1
        length = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._width.bit_length())):
            candidate = np.minimum(length + (1 << bit), self._width)
            length = np.where(
                self._hashes[left + candidate] == self._hashes[right + candidate],
                candidate,
                length,
            )
        return length

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left row sorts before its right row, breaking ties by row index."""
        offset = np.minimum(self.common_extension(left, right), self._width - 1)
        left_bytes = self._bytes[left * self._width + offset]
        right_bytes = self._bytes[right * self._width + offset]
        return (left_bytes < right_bytes) | (
            (left_bytes == right_bytes) & (left < right)
        )

    def merge_sort(self, group_offsets: np.ndarray) -> np.ndarray:
        """Merge-sort each group bottom-up, binary searching the left run for each right-run row."""
        _, index_in_group = enumerate_groups(np.diff(group_offsets))
        order = np.arange(len(index_in_group))
        run_length = 1
        while len(right_indices := np.flatnonzero(index_in_group & run_length)):
            left_start = right_indices - index_in_group[right_indices] % (
                2 * run_length
            )
            n_before = np.zeros(len(right_indices), np.int64)
            for bit in reversed(range(run_length.bit_length())):
                candidate = np.minimum(n_before + (1 << bit), run_length)
                is_before = self.precedes(
                    order[left_start + candidate - 1], order[right_indices]
                )
                n_before = np.where(is_before, candidate, n_before)
            # Insert each right-run row just before the first left-run row that sorts after it.
            keys = 2 * np.arange(len(order)) + 1
            keys[right_indices] = 2 * (left_start + n_before)
            order = order[np.argsort(keys, kind="stable")]
            run_length = 2 * run_length
        return order


def _verify_order_and_lcp(
    lower: np.ndarray, upper: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check bytewise that adjacent rows are in order and share exactly ``lcp`` leading bytes."""
    mismatches = lower != upper
    rows = np.arange(len(lcp))
    first_diff = mismatches.argmax(axis=1)
    actual_lcp = np.where(mismatches[rows, first_diff], first_diff, lower.shape[1])
    return bool(
        (actual_lcp == lcp).all()
        and (lower[rows, first_diff] <= upper[rows, first_diff]).all()
    )

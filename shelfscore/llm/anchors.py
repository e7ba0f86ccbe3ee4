"""Minimizer anchors for sliding byte windows (Roberts et al., 2004).

A window's anchor is its k-mer with the smallest hash, taking the leftmost on ties. Identical
windows have their anchors at the same offset, and adjacent windows usually share an anchor. A run
is a sequence of consecutive windows with the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfscore.llm.arrays import get_byte_buffers, hash_ranges, find_run_offsets

_WINDOWS_PER_BLOCK = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def get_anchor_length(window_size: int) -> int:
    """Return the anchor length: a power of two, at most a quarter of the window (minimum 1)."""
    return 1 << max(0, window_size.bit_length() - 3)


def iter_window_runs(
    texts: pa.Array, window_size: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group the sliding windows of each text into runs that share an anchor.

    Yields dicts of columns: ``row`` (text index), ``start`` (offset of the first window),
    ``n_windows``, ``lead`` (anchor offset in the first window) and ``key`` (anchor hash). In
    periodic text, consecutive identical runs are deduplicated; ``n_echoes`` counts those dropped.
    """
    data, offsets = get_byte_buffers(texts)
    anchor_length = get_anchor_length(window_size)
    # A window can start anywhere in a text except in its last ``window_size - 1`` bytes.
    limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    text_bounds = np.column_stack([offsets[:-1], limits]).ravel()
    for low, high in _iter_block_ranges(offsets, limits):
        block = data[low : high + window_size - 1]
        anchors = _find_minimizers(block, window_size, anchor_length)
        local_bounds = (
            text_bounds[text_bounds.searchsorted(low) : text_bounds.searchsorted(high)]
            - low
        )
        bounds = np.union1d(find_run_offsets(anchors), local_bounds)
        rows = offsets.searchsorted(low + bounds[:-1], "right") - 1
        is_valid = low + bounds[:-1] < limits[rows]
        rows = rows[is_valid]
        starts = bounds[:-1][is_valid]
        counts = np.diff(bounds)[is_valid]
        anchor_offsets = anchors[starts] - starts
        keys = hash_ranges(
            block, starts + anchor_offsets, starts + anchor_offsets + anchor_length
        ).view(np.int64)
        deduped_idx = _deduplicate_consecutive_runs(
            block,
            window_size,
            starts,
            counts,
            find_run_offsets(rows, keys, anchor_offsets, counts),
        )
        yield {
            "row": rows[deduped_idx],
            "start": (low + starts - offsets[rows])[deduped_idx],
            "n_windows": counts[deduped_idx],
            "lead": anchor_offsets[deduped_idx],
            "n_echoes": np.diff(deduped_idx, append=len(starts)) - 1,
            "key": keys[deduped_idx],
        }


def _iter_block_ranges(
    offsets: np.ndarray, limits: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield bounded ranges of window starts, splitting long texts independently of batching."""
    low = high = 0
    for text_start, limit in zip(offsets[:-1].tolist(), limits.tolist(), strict=True):
        for chunk_start in range(text_start, limit, _WINDOWS_PER_BLOCK):
            chunk_end = min(chunk_start + _WINDOWS_PER_BLOCK, limit)
            if chunk_end - low > _WINDOWS_PER_BLOCK:
                if high > low:
                    yield low, high
                low = chunk_start
            high = chunk_end
    if high > low:
        yield low, high


def _find_minimizers(
    block: np.ndarray, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return each window's anchor position, computing hashes and sliding minima by doubling."""
    hashes, span = block.astype(np.uint32), 1
    while span < anchor_length:
        hashes = (hashes[:-span] * _HASH_MULTIPLIER + hashes[span:]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint32(15)
        span *= 2
    packed_minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    span = 1
    n_candidates = window_size - anchor_length + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        span += step
    return packed_minima & 2**31 - 1


def _deduplicate_consecutive_runs(
    block: np.ndarray,
    window_size: int,
    starts: np.ndarray,
    counts: np.ndarray,
    group_offsets: np.ndarray,
) -> np.ndarray:
    """Return the indices of runs that are not byte-for-byte duplicates of the previous run."""
    keep_mask = np.ones(len(starts), bool)
    for first, end in (
        pair for pair in pairwise(group_offsets.tolist()) if pair[1] - pair[0] > 1
    ):
        period = counts[first]
        run_bytes = counts[first] + window_size - 1
        span = block[starts[first] : starts[end - 1] + run_bytes]
        mismatches = np.flatnonzero(span[period:] != span[:-period])
        prev_starts = starts[first : end - 1] - starts[first]
        keep_mask[first + 1 : end] = mismatches.searchsorted(
            prev_starts
        ) != mismatches.searchsorted(prev_starts + run_bytes)
    return np.flatnonzero(keep_mask)

"""k-NN estimation of mutual information between a numeric feature and a class (Ross, 2014).

Each row needs the distance to its k-th nearest neighbour of the same class, and the number of rows
of either class within that distance. In one dimension both follow from the sort order, so values
are range-partitioned into blocks that are processed independently. Only the first and last k rows
of a class in a block can have k-NN intervals that cross its boundary. These intervals are computed
from the blocks' boundary points, and each bound is routed to the one block that can rank it.

Ties are broken by deterministic, infinitesimal noise: each point is encoded as the complex number
``value + noise * 1j``, which NumPy sorts by value and then by noise. The noise is also part of the
partition key, so a heavily skewed value is still spread across many blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from shelfscore.functions.numbers import deterministic_uniform
from shelfscore.operators.columns import stack
from shelfscore.session import checkpointed, register_module_by_value

register_module_by_value(__name__)

MOST_POINTS_PER_BLOCK = 1_000_000

_POINTS_WORTH_A_TASK = 50_000
_DECIMALS = 12
_BLOCKS = (
    "position bigint, first binary, n bigint, crowding double, ends array<binary>, "
    "is_open array<binary>, points binary"
)
_BOUNDS = "position bigint, first binary, reach bigint, sign bigint, before bigint, bound binary"


class MutualInfoEstimate(NamedTuple):
    """The non-null row count and mutual information in nats (None if a class has too few rows)."""

    n: int
    information: float | None


def estimate_mutual_information(
    frame: DataFrame,
    features: Sequence[Column],
    is_positive: Column,
    key: str,
    n_neighbours: int = 3,
    seed: int = 7,
) -> list[MutualInfoEstimate]:
    """Estimate the mutual information between each feature and the class, ignoring null values.

    The tie-breaking noise is derived from the seed, the feature position and the row key, so the
    result does not depend on the number of partitions or their boundaries.
    """
    noise = deterministic_uniform(seed, col("position"), col(key))
    points = (
        stack(frame, features, key, is_positive.alias("positive"))
        .filter(col("value").isNotNull())
        .select("position", "value", noise.alias("noise"), "positive")
    )
    class_counts = [[0, 0] for _ in features]
    for position, positive, n in (
        points.groupBy("position", "positive").count().collect()
    ):
        class_counts[position][positive] = n
    usable = [
        position
        for position, pair in enumerate(class_counts)
        if min(pair) > n_neighbours
    ]
    n_points = sum(sum(class_counts[position]) for position in usable)
    digamma_sums = _sum_neighbour_digammas(
        points.filter(col("position").isin(usable)), n_points, n_neighbours
    )

    estimates = [MutualInfoEstimate(sum(pair), None) for pair in class_counts]
    for position in usable:
        n = estimates[position].n
        class_term = sum(size * _digamma(size) for size in class_counts[position])
        nats = (
            _digamma(n)
            + _digamma(n_neighbours)
            - (class_term + digamma_sums[position]) / n
        )
        estimates[position] = MutualInfoEstimate(
            n, round(max(0.0, float(nats)), _DECIMALS)
        )
    return estimates


def _sum_neighbour_digammas(
    points: DataFrame, n_points: int, k: int
) -> dict[int, float]:
    """Sum, per feature, the digamma of the number of points in each row's k-NN interval."""
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        2, min(cores, n_points / _POINTS_WORTH_A_TASK), n_points / MOST_POINTS_PER_BLOCK
    )
    partitioned = points.repartitionByRange(
        math.ceil(n_blocks), "position", "value", "noise"
    )
    blocks = checkpointed(
        partitioned.mapInArrow(lambda batches: _process_block(batches, k), _BLOCKS)
    )

    by_feature = blocks.drop("points").groupBy("position")
    bounds = by_feature.applyInArrow(
        lambda summaries: _unresolved_bounds(summaries, k), _BOUNDS
    )
    points_by_block = blocks.select("position", "first", "points").groupBy(
        "position", "first"
    )
    cogrouped = bounds.groupBy("position", "first").cogroup(points_by_block)
    neighbour_count = greatest(F.sum("rank"), lit(1))
    boundary_digammas = (
        cogrouped.applyInArrow(
            _signed_ranks, "position bigint, reach bigint, rank bigint"
        )
        .groupBy("position", "reach")
        .agg(_digamma(neighbour_count, F.log).alias("crowding"))
    )
    partial_sums = boundary_digammas.drop("reach").union(
        blocks.select("position", "crowding")
    )
    return dict(partial_sums.groupBy("position").sum("crowding").collect())


def _process_block(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Sum digammas for each class's interior points; emit boundary points with their neighbours."""
    for position, unsorted, is_positive in _group_by_feature(list(batches)):
        points_by_class = [
            np.sort(unsorted[~is_positive]),
            np.sort(unsorted[is_positive]),
        ]
        points = np.sort(np.concatenate(points_by_class), kind="stable")
        digamma_sum = 0.0
        boundary_points = []
        unresolved_masks = []
        for class_points in points_by_class:
            indices = np.arange(len(class_points))
            edge_offset = np.minimum(indices, indices[::-1])
            low, high = _knn_intervals(class_points, k)[:, edge_offset >= k]
            counts = np.searchsorted(points, high, "left") - np.searchsorted(
                points, low, "right"
            )
            digamma_sum += float(_digamma(np.maximum(counts, 1)).sum())
            boundary_points.append(class_points[edge_offset < 2 * k].tobytes())
            unresolved_masks.append((edge_offset[edge_offset < 2 * k] < k).tobytes())
        block = {
            "position": position,
            "first": points[0].tobytes(),
            "n": len(points),
            "crowding": digamma_sum,
            "ends": boundary_points,
            "is_open": unresolved_masks,
            "points": points.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([block])


def _unresolved_bounds(blocks: pa.Table, k: int) -> pa.Table:
    """Return each unresolved interval's bounds, with their block and its offset (``before``)."""
    blocks = blocks.take(np.argsort(_unpack_points(blocks["first"].to_pylist())))
    intervals = []
    for packed, masks in zip(
        zip(*blocks["ends"].to_pylist()), zip(*blocks["is_open"].to_pylist())
    ):
        class_points = _unpack_points(packed)
        is_unresolved = np.frombuffer(b"".join(masks), bool)
        order = np.argsort(class_points)
        intervals.append(
            _knn_intervals(class_points[order], k)[:, is_unresolved[order]]
        )
    bounds = np.hstack(intervals).ravel()
    block_sizes = blocks["n"].to_numpy()
    block_index = np.searchsorted(
        _unpack_points(blocks["first"].to_pylist())[1:], bounds, "right"
    )
    return pa.table(
        {
            "position": blocks["position"].take(block_index),
            "first": blocks["first"].take(block_index),
            "reach": np.tile(np.arange(len(bounds) // 2), 2),
            "sign": np.repeat([-1, 1], len(bounds) // 2),
            "before": (block_sizes.cumsum() - block_sizes)[block_index],
            "bound": [bound.tobytes() for bound in bounds],
        }
    )


def _signed_ranks(bounds: pa.Table, block: pa.Table) -> pa.Table:
    """Count the points below each upper bound and, negated, those at or below each lower bound."""
    points = _unpack_points(block["points"].to_pylist())
    values = _unpack_points(bounds["bound"].to_pylist())
    sign = bounds["sign"].to_numpy()
    local_ranks = np.where(
        sign > 0,
        points.searchsorted(values, "left"),
        points.searchsorted(values, "right"),
    )
    ranks = pa.array(sign * (bounds["before"].to_numpy() + local_ranks))
    return bounds.select(["position", "reach"]).append_column("rank", ranks)


def _unpack_points(packed: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), complex)


def _group_by_feature(
    batches: list[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the position, points and class labels of each feature in the batches."""
    if batches:
        position, value, noise, is_positive = (
            c.to_numpy() for c in pa.Table.from_batches(batches)
        )
        for feature in np.unique(position):
            mask = position == feature
            yield int(feature), value[mask] + 1j * noise[mask], is_positive[mask]


def _knn_intervals(sorted_points: np.ndarray, k: int) -> np.ndarray:
    """For points in ascending order, return the interval out to each k-th nearest neighbour."""
    padded = np.concatenate([np.full(k, -np.inf), sorted_points, np.full(k, np.inf)])
    shifted = [padded[shift : shift + len(sorted_points)] for shift in range(2 * k + 1)]
    low, high = shifted[0], shifted[-1]
    # A point and its k nearest neighbours are consecutive. Use the window with the smallest radius.
    for first, last in zip(shifted, shifted[k:]):
        left = sorted_points - first
        right = last - sorted_points
        low = np.maximum(low, np.where(left >= right, first, sorted_points - right))
        high = np.minimum(high, np.where(right >= left, last, sorted_points + left))
    return np.stack([low, high])


def _digamma(x, log: Callable = np.log):
    """Approximate digamma by its asymptotic series, shifting ``x`` up to where that is accurate."""
    z = x + 10.0
    series = log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4)
    return series - 1 / (252 * z**6) - sum(1 / (x + i) for i in range(10))

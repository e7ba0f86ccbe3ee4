"""Exact order statistics without a global sort.

Spark's exact ``percentile`` collects every distinct value in one buffer. This module instead builds
a histogram with a bounded number of buckets. The bucket containing a target rank is subdivided
until the value at that rank is its bucket's minimum or maximum. Each pass shuffles only aggregates,
not rows, and duplicate values add no cost. Two or three passes are typical, and 64-bit values need
at most eight.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, log2, signum

from shelfscore.functions.numbers import to_nullable_double
from shelfscore.operators.columns import stack
from shelfscore.session import create_local_frame

_CELLS_PER_DOUBLING = 32
# Offset that keeps log2 positive even for the smallest double.
_EXPONENT_BIAS = 1_100
# Bucket budget shared by all spans in a refinement pass, subject to a per-span minimum.
_CELLS_PER_PASS = 65_536
_MIN_CELLS_PER_SPAN = 512


@dataclass
class OrderStatistics:
    """A column's non-null count and its values at the requested ranks, in ascending sort order."""

    count: int = 0
    at: dict[int, float] = field(default_factory=dict)


class _Cells(NamedTuple):
    """The count, minimum and maximum of each non-empty bucket in a span, in ascending order."""

    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class _Span(NamedTuple):
    """A value range in one column, with its starting rank and the target ranks it contains."""

    position: int
    low: float
    high: float
    first: int
    places: list[int]


def order_statistics(
    df: DataFrame, columns: Sequence[Column], ranks_fn: Callable[[int], Iterable[int]]
) -> list[OrderStatistics]:
    """Return the values at the given zero-based ranks for columns that share a data type.

    ``ranks_fn`` maps a column's non-null count to the target ranks. Out-of-range ranks are
    omitted from the result.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    values_df = stack(df, columns).where(value.isNotNull())
    results, spans = [OrderStatistics() for _ in columns], []

    biased_log2 = log2(F.abs(value.cast("double"))) + _EXPONENT_BIAS
    log_bucket = signum(value) * floor(biased_log2 * _CELLS_PER_DOUBLING)
    for position, buckets in _count_cells(values_df, "position", log_bucket).items():
        count = results[position].count = int(buckets.sizes.sum())
        ranks = [rank for rank in ranks_fn(count) if 0 <= rank < count]
        spans += _refine_span(
            _Span(position, -math.inf, math.inf, 0, ranks), buckets, results
        )

    value_type = values_df.schema["value"].dataType.simpleString()
    while spans:
        # There is at most one span per target rank.
        bounds_df = create_local_frame(
            df.sparkSession,
            [
                (index, span.position, span.low, span.high)
                for index, span in enumerate(spans)
            ],
            f"span int, position int, low {value_type}, high {value_type}",
        )
        in_range_df = values_df.join(broadcast(bounds_df), "position").where(
            value.between(low, high)
        )
        n_buckets = max(_MIN_CELLS_PER_SPAN, _CELLS_PER_PASS // len(spans))
        histograms = _count_cells(
            in_range_df, "span", floor((value - low) / (high - low) * n_buckets)
        )
        spans = [
            subspan
            for i in histograms
            for subspan in _refine_span(spans[i], histograms[i], results)
        ]
    return results


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return linearly interpolated quantiles for each column, ignoring null and NaN."""

    def get_adjacent_ranks(count: int) -> list[int]:
        return [
            round_fn((count - 1) * q)
            for q in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    column_stats = order_statistics(
        df, [to_nullable_double(name) for name in columns], get_adjacent_ranks
    )
    return {
        name: [_interpolate(stats, q) for q in probabilities]
        for name, stats in zip(columns, column_stats)
    }


def _count_cells(
    values_df: DataFrame, span_col: str, bucket_expr: Column
) -> dict[int, _Cells]:
    histogram_df = values_df.groupBy(span_col, bucket_expr).agg(
        F.count("*").alias("sizes"),
        F.min("value").alias("lows"),
        F.max("value").alias("highs"),
    )
    buckets = (
        histogram_df.select(span_col, *_Cells._fields)
        .toArrow()
        .to_pandas()
        .sort_values("lows")
    )
    return {
        int(key): _Cells(*[group[name].to_numpy() for name in _Cells._fields])
        for key, group in buckets.groupby(span_col)
    }


def _refine_span(
    span: _Span, buckets: _Cells, results: list[OrderStatistics]
) -> Iterator[_Span]:
    """Record ranks resolved by bucket bounds in ``results``; yield narrower spans for the rest."""
    start_ranks = span.first + buckets.sizes.cumsum() - buckets.sizes
    unresolved = defaultdict(list)
    for rank in span.places:
        bucket_index = np.searchsorted(start_ranks, rank, "right") - 1
        start_rank, size, low, high = (
            column[bucket_index].item() for column in (start_ranks, *buckets)
        )
        if low == high or rank == start_rank:
            results[span.position].at[rank] = low
        elif rank == start_rank + size - 1:
            results[span.position].at[rank] = high
        else:
            unresolved[low, high, start_rank].append(rank)
    for bounds, ranks in unresolved.items():
        yield _Span(span.position, *bounds, ranks)


def _interpolate(stats: OrderStatistics, probability: float) -> float | None:
    if stats.count == 0:
        return None
    rank = (stats.count - 1) * probability
    lower = stats.at[math.floor(rank)]
    upper = stats.at[math.ceil(rank)]
    weight = rank - math.floor(rank)
    return lower if lower == upper else lower * (1 - weight) + upper * weight

"""Bounded-memory approximations of aggregates that are expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
    when,
    xxhash64,
)

# Bounds the relative rank error of an approximate quantile at 1/4,000.
_QUANTILE_ACCURACY = 4_000
# With 2**14 HyperLogLog registers, a distinct count has a standard error of 0.8%.
_REGISTER_BITS = 14


def approximate_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate into an array of approximate quantiles, each an actual value of the column."""
    return percentile_approx(value, list(probabilities), _QUANTILE_ACCURACY)


def distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch of non-null values of any type, mergeable with ``F.hll_union_agg``."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _REGISTER_BITS)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in an HLL sketch."""
    # The estimate of an unmerged sketch depends on insertion order. A union with itself discards
    # that state, so the result depends only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))

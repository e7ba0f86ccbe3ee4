"""Reproducible splits for model validation.

Each split is a column expression over the row key. It needs no shuffle and is deterministic
regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shelfscore.functions.numbers import shuffle_sort_key, total, deterministic_uniform
from shelfscore.operators.quantiles import order_statistics


def bernoulli_sample_mask(key: str, fraction: float, seed: int) -> Column:
    """Return a mask selecting about ``fraction`` of the keys, each sampled independently."""
    return deterministic_uniform(seed, col(key)) < fraction


def holdout_mask(df: DataFrame, key: str, fraction: float, seed: int) -> Column:
    """Return a mask selecting exactly ``ceil(fraction * n)`` of the ``n`` rows.

    Requires a unique integer key. Selects the first rows of a seeded random permutation by
    finding the cutoff hash, so the rows never need to be sorted.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {fraction}")
    sort_key = shuffle_sort_key(seed, col(key))
    # In floating point, 0.07 * 100 is slightly above 7 and would be rounded up to 8.
    exact_fraction = Fraction(str(fraction))
    (cutoff,) = order_statistics(
        df, [sort_key], lambda n: [math.ceil(n * exact_fraction) - 1]
    )
    return sort_key <= max(cutoff.at.values()) if cutoff.at else lit(False)


def stratified_folds(
    df: DataFrame, key: str, label: str, classes: Sequence[float], n_folds: int = 3
) -> Column:
    """Split each class, in key order, into ``n_folds`` contiguous folds of nearly equal size.

    In a class of ``m`` rows, the row at zero-based rank ``r`` is in fold ``floor(n_folds * r / m)``.
    """

    def get_start_ranks(m: int) -> list[int]:
        return [math.ceil(Fraction(m * index, n_folds)) for index in range(1, n_folds)]

    class_keys = [when(col(label) == value, col(key)) for value in classes]
    fold = lit(None).cast("int")
    for value, stats in zip(classes, order_statistics(df, class_keys, get_start_ranks)):
        boundaries = [
            stats.at[rank] for rank in get_start_ranks(stats.count) if rank in stats.at
        ]
        boundary_flags = [(col(key) >= boundary).cast("int") for boundary in boundaries]
        fold = when(col(label) == value, total([lit(0), *boundary_flags])).otherwise(
            fold
        )
    return fold

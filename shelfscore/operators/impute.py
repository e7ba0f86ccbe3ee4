"""Compute imputation values for missing data. Apply them with ``functions.numbers.fill_missing``."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, get, greatest, least

from shelfscore.functions.numbers import fill_missing, to_nullable_double
from shelfscore.functions.sketches import approximate_quantiles
from shelfscore.operators.columns import stack
from shelfscore.operators.profile import coalesce_for_sketches
from shelfscore.operators.quantiles import exact_quantiles


class ColumnMean(NamedTuple):
    """A column's mean (None if it has no values) and its count of non-missing values."""

    value: float | None
    n: int


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnMean]:
    """Compute the mean of each column in one pass, ignoring null and NaN."""
    means = dict.fromkeys(columns, ColumnMean(None, 0))
    if not columns:
        return means
    # Clamp to [min, max], as rounding can shift the mean of a constant column. Imputation would
    # then add a tiny variance, which a solver that scales features would treat as signal.
    clamped_mean = least(greatest(avg("value"), F.min("value")), F.max("value"))
    stacked_df = stack(df, [to_nullable_double(name) for name in columns])
    for position, value, n in (
        stacked_df.groupBy("position").agg(clamped_mean, count("value")).collect()
    ):
        means[columns[position]] = ColumnMean(value, n)
    return means


def pooled_mean(group_means: Sequence[ColumnMean]) -> float | None:
    """Combine group means into an overall mean, weighted by count."""
    n = sum(mean.n for mean in group_means)
    return sum(mean.value * mean.n for mean in group_means if mean.n) / n if n else None


def mean_and_median(df: DataFrame, column: str) -> tuple[float | None, float | None]:
    """Compute the mean and approximate median in one pass. The median is an observed value."""
    value = to_nullable_double(column)
    median = get(approximate_quantiles(value, [0.5]), 0)
    return tuple(coalesce_for_sketches(df).agg(avg(value), median).first())


def median_from_counts(counts: Mapping[float, int]) -> float | None:
    """Compute the interpolated median of a low-cardinality column from its value counts."""
    if not counts:
        return None
    values = sorted(counts)
    cum_counts = list(accumulate(counts[value] for value in values))
    median_ranks = ((cum_counts[-1] - 1) // 2, cum_counts[-1] // 2)
    return sum(values[bisect_right(cum_counts, rank)] for rank in median_ranks) / 2


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute each column's missing values with its exact interpolated median."""
    medians = exact_quantiles(df, columns, [0.5])
    return df.withColumns(
        {name: fill_missing(name, medians[name][0]) for name in columns}
    )

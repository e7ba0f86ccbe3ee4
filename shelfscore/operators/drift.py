"""Measure per-column distribution drift between two DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, lit, log

from shelfscore.functions.numbers import literal_array, named, to_nullable_double, total
from shelfscore.operators.columns import column_name_at, stack
from shelfscore.operators.quantiles import order_statistics

# Additive smoothing keeps a bin's contribution finite when it is empty in one dataset.
_SMOOTHING = 0.5


def compute_psi(
    baseline_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    bins: int = 10,
) -> DataFrame:
    """Compute each column's population stability index ``psi`` over ``n_bins`` non-empty bins.

    Numeric columns are binned at the baseline quantiles and categorical columns by level. Missing
    values get their own bin. So does each exact quantile value, because a heavily tied value would
    otherwise mask any shift past it.
    PSI sums ``(c - b) * ln(c / b)`` over the current and baseline proportions of each bin.
    """

    def get_quantile_ranks(count: int) -> list[int]:
        return [(count - 1) * index // bins for index in range(1, bins)]

    quantiles = [
        [stats.at.get(rank, -math.inf) for rank in get_quantile_ranks(stats.count)]
        for stats in order_statistics(
            baseline_df,
            [to_nullable_double(name) for name in numeric_cols],
            get_quantile_ranks,
        )
    ]
    column_quantiles = get(literal_array(quantiles, "array<array<double>>"), "position")
    value = col("value")
    edges = [get(column_quantiles, index) for index in range(bins - 1)]
    bin_index = total(
        [(value >= edge).cast("int") + (value > edge).cast("int") for edge in edges]
    )

    def assign_bins(df: DataFrame, current_flag: bool) -> DataFrame:
        numeric_df = stack(df, [to_nullable_double(name) for name in numeric_cols])
        categorical_df = stack(df, [named(name) for name in categorical_cols])
        return (
            numeric_df.select("position", bin_index.cast("string").alias("bin"))
            .union(categorical_df.select(col("position") + len(numeric_cols), "value"))
            .withColumn("is_current", lit(current_flag))
        )

    is_current = col("is_current")
    current_count = col("now")
    baseline_count = col("before")
    # Both sets of proportions sum to 1, so the totals cancel and the log ratio can use counts.
    log_ratio = log(current_count / baseline_count)
    return (
        assign_bins(baseline_df, False)
        .union(assign_bins(current_df, True))
        .groupBy("position", "bin")
        .agg(
            (count_if(is_current) + _SMOOTHING).alias("now"),
            (count_if(~is_current) + _SMOOTHING).alias("before"),
        )
        .groupBy(
            column_name_at([*numeric_cols, *categorical_cols]).alias("column_name")
        )
        .agg(
            F.count("*").alias("n_bins"),
            (
                F.sum(current_count * log_ratio) / F.sum(current_count)
                - F.sum(baseline_count * log_ratio) / F.sum(baseline_count)
            ).alias("psi"),
        )
    )

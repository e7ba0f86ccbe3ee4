"""Column profiling: moments, quartiles, histograms and missing value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnan,
    lit,
    posexplode,
    stddev_samp,
    var_samp,
    when,
    zeroifnull,
)

from shelfscore.functions.numbers import (
    bin_edges,
    literal_array,
    digitize,
    named,
    to_nullable_double,
    normalize_negative_zero,
)
from shelfscore.functions.sketches import (
    approximate_quantiles,
    estimate_distinct_count,
    distinct_sketch,
)
from shelfscore.operators.columns import (
    floating_columns,
    column_name_at,
    stack,
    unpivot_mixed_types,
)
from shelfscore.operators.quantiles import exact_quantiles

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SKETCHES_PER_CORE = 4
# An autoscaling cluster may have only a few cores at planning time.
_MIN_SKETCH_BUDGET = 4_000


def null_count(column: str) -> Column:
    """Aggregate the null count as ``numNulls_<column>``."""
    return count_if(col(column).isNull()).alias(f"numNulls_{column}")


def distinct_count(column: str) -> Column:
    """Aggregate the number of distinct non-null values as ``countDistinct_<column>``."""
    return count_distinct(column).alias(f"countDistinct_{column}")


def moments(column: str) -> list[Column]:
    """Aggregate the mean and sample variance as ``mean_<column>`` and ``variance_<column>``."""
    return [
        avg(column).alias(f"mean_{column}"),
        var_samp(column).alias(f"variance_{column}"),
    ]


def summarize(
    frame: DataFrame, measures: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate the row count, each measure's moments and null count, and any ``extra_aggs``."""
    measure_aggs = [
        agg for name in measures for agg in (*moments(name), null_count(name))
    ]
    return frame.agg(count("*").alias("count_total"), *measure_aggs, *extra_aggs)


def coalesce_for_sketches(frame: DataFrame) -> DataFrame:
    """Cap the partition count so the number of sketches to merge does not grow with the data."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.coalesce(max(_MIN_SKETCH_BUDGET, _SKETCHES_PER_CORE * cores))


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its counts, moments, min, max and exact quartiles."""
    quartiles = exact_quantiles(frame, columns, list(QUARTILES.values()))
    lookup = literal_array(
        [quartiles[name] for name in columns], "array<array<double>>"
    )
    stats = _aggregate_statistics(frame, columns).withColumn(
        "quartiles", get(lookup, "position")
    )
    return stats.select(*_describe_columns(columns))


def describe_approximately(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``describe`` in a single pass, with approximate quartiles and distinct counts."""
    value = col("value")
    stats = _aggregate_statistics(
        coalesce_for_sketches(frame),
        columns,
        approximate_quantiles(value, list(QUARTILES.values())).alias("quartiles"),
        distinct_sketch(normalize_negative_zero(value)).alias("sketch"),
    )
    n_distinct = estimate_distinct_count(col("sketch")).alias("n_distinct")
    return stats.select(*_describe_columns(columns), n_distinct)


def profile_columns(frame: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``n_null`` and the exact ``n_distinct`` for each column, of any type."""
    stacked, value_column_by_position = unpivot_mixed_types(frame, frame.columns)
    value_columns = list(dict.fromkeys(value_column_by_position))
    counts = stacked.groupBy("position", *value_columns).agg(count("*").alias("n"))
    is_not_null = array_contains(
        array(*[col(c).isNotNull() for c in value_columns]), True
    )
    return (
        counts.unionByName(
            _placeholder_rows(frame, frame.columns), allowMissingColumns=True
        )
        .groupBy("position")
        .agg(
            zeroifnull(F.sum("n")).alias("n_rows"),
            zeroifnull(F.sum(when(~is_not_null, col("n")))).alias("n_null"),
            count_if(is_not_null).alias("n_distinct"),
        )
        .select(
            column_name_at(frame.columns).alias("column_name"),
            "n_rows",
            "n_null",
            "n_distinct",
        )
    )


def nan_counts(frame: DataFrame) -> dict[str, int]:
    """Count the NaN values in each floating-point column."""
    names = floating_columns(frame)
    counts = frame.agg(
        array(*[count_if(isnan(named(name))) for name in names])
    ).first()[0]
    return dict(zip(names, counts))


def vector_moments(frame: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``variance`` for each ``position`` of an array column."""
    return (
        stack(frame, col(column), *by)
        .groupBy(*by, "position")
        .agg(
            count("value").alias("n"),
            avg("value").alias("mean"),
            var_samp("value").alias("variance"),
        )
    )


def value_ranges(values: DataFrame) -> DataFrame:
    """Return each stacked column's ``low`` and ``high`` bin limits, padded by 0.5 if constant."""
    low, high = F.min("value"), F.max("value")
    padding = when(low == high, 0.5).otherwise(0.0)
    return values.groupBy("position").agg(
        (low - padding).alias("low"), (high + padding).alias("high")
    )


def with_bins(values: DataFrame, bins: int) -> DataFrame:
    """Add ``low``, ``high`` and a one-based equal-width ``bin`` to stacked values.

    Each bin includes its lower edge, and the last bin also includes the maximum.
    """
    lower_edges = bin_edges(col("low"), col("high"), bins)[:-1]
    # Safe to broadcast: the ranges have one row per stacked column, regardless of table size.
    with_ranges = values.join(broadcast(value_ranges(values)), "position")
    return with_ranges.withColumn("bin", digitize(col("value"), lower_edges))


def histograms(frame: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, for each column that has values."""
    values = stack(frame, [to_nullable_double(name) for name in columns]).filter(
        col("value").isNotNull()
    )
    counts = [count_if(col("bin") == index + 1) for index in range(bins)]
    edges = array(*bin_edges(col("low"), col("high"), bins))
    index = col("index")
    return (
        with_bins(values, bins)
        .groupBy("position", "low", "high")
        .agg(array(*counts).alias("counts"))
        .select(
            "position", edges.alias("edges"), posexplode("counts").alias("index", "n")
        )
        .select(
            column_name_at(columns).alias("column_name"),
            (index + 1).alias("bin"),
            get("edges", index).alias("lower_edge"),
            get("edges", index + 1).alias("upper_edge"),
            "n",
        )
    )


def fit_histogram_bucket(frame: DataFrame, column: str, bins: int = 10) -> Column:
    """Fit a column's histogram edges and bucket each value by the number of edges at or below it.

    The minimum is in bucket 1. The maximum lies on the last edge, so it is in bucket ``bins + 1``.
    """
    bounds = value_ranges(stack(frame, [to_nullable_double(column)])).first()
    if bounds is None or bounds.low is None:
        return lit(None).cast("int")
    return digitize(
        to_nullable_double(column), bin_edges(lit(bounds.low), lit(bounds.high), bins)
    )


def _placeholder_rows(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one placeholder row per column, so every column is reported even for empty input."""
    placeholders = frame.sparkSession.range(len(columns), numPartitions=1)
    return placeholders.select(col("id").cast("int").alias("position"))


def _aggregate_statistics(
    frame: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    values = stack(
        frame, [to_nullable_double(name) for name in columns], lit(True).alias("is_row")
    )
    return (
        values.unionByName(_placeholder_rows(frame, columns), allowMissingColumns=True)
        .groupBy("position")
        .agg(
            count("value").alias("count"),
            (count("is_row") - count("value")).alias("n_missing"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            *extra_aggs,
        )
    )


def _describe_columns(columns: Sequence[str]) -> list[Column | str]:
    quartiles = [get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES)]
    name = column_name_at(columns).alias("column_name")
    return [name, "count", "n_missing", "mean", "std", "min", *quartiles, "max"]

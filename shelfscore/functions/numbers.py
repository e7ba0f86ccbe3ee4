"""Numeric helpers for missing values, rounding, binning and hash-based pseudo-random numbers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    from_json,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def literal_array(values: Sequence, sql_type: str) -> Column:
    """Build an array literal of type ``sql_type`` in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), sql_type)


def to_nullable_double(value: Column | str) -> Column:
    """Cast a numeric column to double and convert NaN to null."""
    column = named(value) if isinstance(value, str) else value
    return nanvl(column.cast("double"), lit(None))


def fill_missing(value: Column | str, fill_value: float | None) -> Column:
    """Replace null and NaN with ``fill_value``, or with null if it is ``None``."""
    return (
        to_nullable_double(value)
        if fill_value is None
        else coalesce(to_nullable_double(value), lit(float(fill_value)))
    )


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0 so that both hash and print identically."""
    return value + 0.0


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Scale, round half to even and scale back, all in double precision."""
    scale = 10.0**digits
    return rint(value * scale) / scale


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the squared residual of a prediction."""
    residual = actual - predicted
    return residual * residual


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def total(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow, even with many terms."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return total(terms[:middle]) + total(terms[middle:])


def bin_edges(low: Column, high: Column, n_bins: int) -> list[Column]:
    """Return ``n_bins + 1`` equally spaced bin edges from ``low`` to ``high``."""
    width = (high - low) / n_bins
    return [low + width * index for index in range(n_bins)] + [high]


def digitize(value: Column, edges: Sequence[Column]) -> Column:
    """Return the number of bin edges at or below ``value``, or null for a null value.

    Comparing against each edge, instead of dividing by the bin width, ensures that boundary
    values are binned consistently with the reported edges.
    """
    return total([(value >= edge).cast("int") for edge in edges])


def shuffle_sort_key(seed: int, *key_cols: Column) -> Column:
    """Return a 64-bit hash that sorts keys in a pseudo-random order determined only by the seed.

    For a single integer key the hash is a permutation, so distinct keys never collide.
    """
    return xxhash64(lit(seed), *key_cols)


def deterministic_uniform(seed: int, *key_cols: Column) -> Column:
    """Return a uniform value in [0, 1) per key, reproducible across runs and partitionings."""
    return shiftrightunsigned(shuffle_sort_key(seed, *key_cols), 12) / float(2**52)

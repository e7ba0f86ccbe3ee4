"""Bounded-size sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from shelfscore.functions.numbers import deterministic_uniform


def bounded_sample(
    df: DataFrame, n_rows: int, sample_size: int, *keys: Column | str
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest hash of ``keys``, in hash order.

    ``n_rows`` is the approximate row count of ``df``. A map-side filter drops nearly all other
    rows, so the final task sees about twice the sample size regardless of the partition count.
    """
    uniform_hash = deterministic_uniform(0, *keys)
    return (
        df.filter(uniform_hash * n_rows < 2 * sample_size + 100)
        .orderBy(uniform_hash)
        .limit(sample_size)
    )

"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
)

from shelfscore.session import checkpointed

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SLICE = 100_000
# Maximum estimated size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20

_SAMPLED_ROWS_PER_SLICE = 200
_ROW_OVERHEAD_BYTES = 48
# Number of salt buckets used to join the hot key table itself when it is too large to broadcast.
_FIXED_SLICES = 256


class HotKeys(NamedTuple):
    """Hot keys with their salt bucket counts (``_slices``), and whether they can be broadcast."""

    table: DataFrame
    is_small: bool


def find_hot_keys(frame: DataFrame, key: str) -> HotKeys | None:
    """Detect hot keys by estimating row counts from a sample of the join key.

    The estimate only affects partitioning, never the correctness of a join.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / ROWS_PER_SLICE)
    sample = frame.select(key).filter(col(key).isNotNull()).sample(fraction, seed=1)
    return select_hot_keys(
        sample.groupBy(key).agg((count("*") / fraction).alias("n")), key
    )


def select_hot_keys(counts: DataFrame, key: str) -> HotKeys | None:
    """Select hot keys from a table of per-key row counts ``n``; return None if there are none."""
    salt_count = ceil(col("n") / ROWS_PER_SLICE).cast("int").alias("_slices")
    table = checkpointed(
        counts.filter(col("n") > ROWS_PER_SLICE).select(key, salt_count)
    )
    return (
        None
        if table.isEmpty()
        else HotKeys(table, fits_broadcast(*measure(table, key)))
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    *,
    hot: HotKeys | None,
    spread_by: Column | str,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``key``, as an ``inner`` or a ``left`` join.

    Fact rows with a hot key are salted with a hash of ``spread_by``, and the matching lookup row is
    replicated for each salt value. Rows with a null key, which a left join keeps, are also salted.
    The salt is deterministic, so a retried task sends each row to the same partition.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    if hot is None and how == "inner":
        return facts.join(lookup, key)
    salt_count = col("_slices")
    row_hash = F.hash(spread_by)
    fact_salt = when(col(key).isNull(), row_hash).otherwise(pmod(row_hash, salt_count))
    all_salts = explode(sequence(lit(0), salt_count - 1))
    salted_facts = _with_salt_count(facts, key, hot, row_hash).withColumn(
        "_slice", fact_salt
    )
    salted_lookup = _with_salt_count(lookup, key, hot, lit(0)).withColumn(
        "_slice", all_salts
    )
    return salted_facts.join(salted_lookup, [key, "_slice"], how).drop(
        "_slice", "_slices"
    )


def prefilter_lookup(lookup: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Filter ``lookup`` to the join keys in ``facts``, if those keys can be broadcast.

    The broadcast semi join avoids shuffling a large lookup table for a few fact rows.
    """
    keys = checkpointed(facts.select(key).distinct())
    if fits_broadcast(*measure(keys, key)):
        return lookup.join(broadcast(keys), key, "left_semi")
    return lookup


def measure(table: DataFrame, text: str) -> tuple[int, int]:
    """Return the row count and the total bytes in ``text``, the only variable-length column."""
    total_bytes = coalesce(F.sum(octet_length(col(text).cast("string"))), lit(0))
    return tuple(table.agg(count("*"), total_bytes).first())


def fits_broadcast(n_rows: int, text_bytes: int) -> bool:
    """Return whether a narrow table of the given size is small enough to broadcast."""
    return n_rows * _ROW_OVERHEAD_BYTES + text_bytes <= BROADCAST_BYTES


def _with_salt_count(
    frame: DataFrame, key: str, hot: HotKeys | None, row_hash: Column
) -> DataFrame:
    """Add ``_slices``, the number of salt buckets for each row's key."""
    if hot is None:
        return frame.withColumn("_slices", lit(1))
    if hot.is_small:
        return frame.join(broadcast(hot.table), key, "left").fillna({"_slices": 1})
    all_salts = explode(sequence(lit(0), lit(_FIXED_SLICES - 1)))
    replicated_keys = hot.table.withColumn("_copy", all_salts)
    salted = frame.withColumn("_copy", pmod(row_hash, lit(_FIXED_SLICES)))
    return (
        salted.join(replicated_keys, [key, "_copy"], "left")
        .drop("_copy")
        .fillna({"_slices": 1})
    )

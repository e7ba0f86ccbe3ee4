"""Join helpers for enriching rows with per-key results from lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelfscore.operators import joins
from shelfscore.session import checkpointed

# Maximum size of a broadcast table. Larger tables use a shuffle join.
BROADCAST_BYTES = 8 * 2**20
# Columns that identify a row by its partition and position.
ADDRESS = ("partition", "position")

_ROW_BYTES = 32


def content_hash(content: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, used as a key to avoid shuffling the full text."""
    return unhex(substring(sha2(content, 256), 1, 32))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Estimate the size of a checkpointed table and add a broadcast hint if it is small enough."""
    (is_small,) = table.agg(_is_broadcastable(table)).first()
    return broadcast(table) if is_small else table


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Join ``rows`` to a checkpointed ``table``, which may have multiple rows per key.

    The table's ``n`` column gives each key's row count in ``rows``. A small table is broadcast.
    Otherwise, hot keys are salted with a hash of ``spread_by``.
    """
    is_small, max_key_count = table.agg(
        _is_broadcastable(table), zeroifnull(F.max("n"))
    ).first()
    if is_small:
        return rows.join(broadcast(table), key, how)
    key_counts = table.select(key, "n").distinct()
    hot_keys = (
        joins.select_hot_keys(key_counts, key)
        if max_key_count > joins.ROWS_PER_SLICE
        else None
    )
    return joins.salted_join(rows, table, key, how, hot=hot_keys, spread_by=spread_by)


def unique_column_name(frame: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already in ``frame``, ignoring case."""
    existing_names = {column.lower() for column in frame.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_lookup_columns(
    rows: DataFrame, key: Column, table: DataFrame, *, spread_by: Column | str
) -> DataFrame:
    """Left join the lookup columns of ``table`` onto ``rows``, which may have any schema.

    ``table`` must meet the requirements of `skew_aware_join` and have one row per ``key``. Its
    columns other than ``key`` and ``n`` are added, replacing any with the same names. They are
    null for unmatched rows.
    """
    lookup_cols = [name for name in table.columns if name not in ("key", "n")]
    salt_hash = xxhash64(spread_by).alias("spread")
    wrapped = rows.select(struct("*").alias("row"), key.alias("key"), salt_hash)
    joined = skew_aware_join(wrapped, table, "key", "left", spread_by="spread")
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in lookup_cols
    ]
    return joined.select(*passthrough_cols, *lookup_cols)


def with_row_address(rows: DataFrame) -> DataFrame:
    """Add a ``partition`` id and a ``position`` that increases within it, then checkpoint."""
    address = {
        "partition": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    return checkpointed(rows.withColumns(address))


def join_by_row_address(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of ``table`` to ``rows`` without shuffling or sorting that larger side.

    ``table`` must have exactly one row per address that `with_row_address` assigns to ``rows``.
    ``rows`` must therefore have the same partitioning and order on every read, as it does when
    checkpointed.
    """
    if rows.first() is None:
        return rows.crossJoin(table.drop(*ADDRESS)).limit(0)
    spark, left = rows.sparkSession, rows._jdf.toDF()
    copartitioned = table.repartitionById(left.rdd().getNumPartitions(), "partition")
    right = copartitioned.sortWithinPartitions("position").drop(*ADDRESS)._jdf
    # A join would shuffle both sides, and Python's ``RDD.zip`` would pickle every row.
    pairs = left.javaRDD().zip(right.javaRDD()).rdd()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.tuple(
        left.encoder(), right.encoder()
    )
    zipped = DataFrame(spark._jsparkSession.createDataset(pairs, encoder), spark)
    return zipped.select("_1.*", "_2.*")


def _is_broadcastable(table: DataFrame) -> Column:
    size_bytes = F.sum(_ROW_BYTES + _estimate_bytes(struct("*"), table.schema))
    return zeroifnull(size_bytes) <= BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum((_estimate_bytes(value[f.name], f.dataType) for f in kind), lit(8))
    if isinstance(kind, ArrayType):
        overhead = lit(8).cast("long")
        total = aggregate(
            value, overhead, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
        return coalesce(total, overhead)
    if isinstance(kind, StringType | BinaryType):
        return 8 + coalesce(octet_length(value), lit(0)).cast("long")
    return lit(8)

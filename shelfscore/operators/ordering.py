"""Distributed row numbers, running totals and ranks over a global sort order.

A window over all rows, or over one large group, runs in a single task. This module instead
range-partitions the rows into blocks. Each block is processed independently, and a summary with
one row per block carries the totals across block boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from shelfscore.operators import joins
from shelfscore.operators.columns import (
    normalize_for_comparison,
    unpivot_mixed_types,
    text_columns,
)
from shelfscore.session import checkpointed, create_local_frame

BLOCK = "_block"


def partition_by_range(frame: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into blocks of similar size and add the partition ID as ``BLOCK``.

    Partition boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    return frame.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())


def add_row_numbers(
    frame: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    per_position: bool = False,
) -> DataFrame:
    """Add zero-based row numbers ordered by ``order_by``, which must have no ties.

    The result is sorted by row number, within and across partitions. With ``per_position``, the
    input holds stacked columns and the numbering restarts for each ``position``.
    """
    group_columns = ["position"] if per_position else []
    with_ids = checkpointed(
        partition_by_range(frame, *group_columns, *order_by)
        .sortWithinPartitions(*group_columns, *order_by)
        .withColumn("_id", monotonically_increasing_id())
    )
    keys = [BLOCK, *group_columns]
    # Collects one row per partition, plus one wherever a new stacked column starts mid-partition.
    block_stats = with_ids.groupBy(*keys).agg(F.min("_id"), count("*")).collect()
    rows_before, offsets = Counter(), []
    for block, *position, first_id, n_rows in sorted(block_stats):
        offsets.append((block, *position, rows_before[tuple(position)] - first_id))
        rows_before[tuple(position)] += n_rows
    schema = ", ".join([*[f"{key} int" for key in keys], "_shift bigint"])
    return (
        with_ids.join(
            broadcast(create_local_frame(frame.sparkSession, offsets, schema)), keys
        )
        .withColumn(name, col("_id") + col("_shift"))
        .drop(BLOCK, "_id", "_shift")
    )


def add_running_totals(
    frame: DataFrame, by: Sequence[str], order_by: Column, columns: Sequence[str]
) -> DataFrame:
    """Add per-group running totals, sorted ascending by ``order_by``, which must have no ties.

    Each column ``c`` in ``columns`` produces ``running_c`` (including the current row), ``total_c``
    (the group total) and ``next_c`` (the next row's value, or null for the last row).
    """
    # A struct group key is never null, so the join and the window below share one shuffle.
    keyed = frame.withColumns(
        {"_group": struct(*by) if by else lit(0), "_order": order_by}
    )
    partitioned = checkpointed(partition_by_range(keyed, "_group", "_order"))

    group_window = Window.partitionBy("_group")
    across_blocks = group_window.orderBy(BLOCK)
    within_block = Window.partitionBy(BLOCK, "_group").orderBy("_order")
    running_window = within_block.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_aggs, block_exprs, row_exprs = [], {}, {}
    for column in columns:
        block_sum = col(f"_sum_{column}")
        first_value = col(f"_first_{column}")
        running_name = f"running_{column}"
        next_name = f"next_{column}"
        block_aggs.append(F.sum(column).alias(f"_sum_{column}"))
        block_aggs.append(min_by(column, "_order").alias(f"_first_{column}"))
        block_exprs[running_name] = F.sum(block_sum).over(across_blocks) - block_sum
        block_exprs[f"total_{column}"] = F.sum(block_sum).over(group_window)
        block_exprs[next_name] = lead(first_value).over(across_blocks)
        row_exprs[running_name] = col(running_name) + F.sum(column).over(running_window)
        row_exprs[next_name] = coalesce(lead(column).over(within_block), next_name)

    block_stats = (
        partitioned.groupBy(BLOCK, "_group")
        .agg(*block_aggs)
        .select(
            BLOCK, "_group", *[expr.alias(name) for name, expr in block_exprs.items()]
        )
    )
    joined = partitioned.join(block_stats, [BLOCK, "_group"])
    return joined.withColumns(row_exprs).drop(BLOCK, "_group", "_order")


def add_dense_ranks(frame: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each row's ``key`` and its dense rank in each column, as ``<column>_rank``.

    Ranks start at 0, and null and NaN share the last rank. The distinct values of all columns are
    ranked together. Each column's ranks are then joined back with a broadcast join if their
    measured size allows it, or with a salted join otherwise.
    """
    stacked, value_column_by_position = unpivot_mixed_types(frame, columns)
    value_columns = list(dict.fromkeys(value_column_by_position))
    counts = (
        stacked.dropna(how="all", subset=value_columns)
        .groupBy("position", *value_columns)
        .agg(count("*").alias("n"))
    )
    ranked = add_row_numbers(counts, value_columns, "rank", per_position=True)
    text_bytes = octet_length(concat_ws("", *text_columns(counts)))
    size_rows = ranked.groupBy("position").agg(count("*"), F.sum(text_bytes)).collect()
    sizes = {position: size for position, *size in size_rows}

    encoded = frame.select(
        key,
        *[
            normalize_for_comparison(frame, name).alias(f"_value_{i}")
            for i, name in enumerate(columns)
        ],
    )
    for i, name in enumerate(columns):
        join_key = f"_value_{i}"
        ranks = ranked.filter(col("position") == i).withColumnRenamed(
            value_column_by_position[i], join_key
        )
        lookup = ranks.select(join_key, col("rank").alias("_rank"))
        n_distinct, n_bytes = sizes.get(i, (0, 0))
        if joins.fits_broadcast(n_distinct, n_bytes):
            encoded = encoded.join(broadcast(lookup), join_key, "left")
        else:
            hot_keys = joins.select_hot_keys(ranks, join_key)
            encoded = joins.salted_join(
                encoded, lookup, join_key, "left", hot=hot_keys, spread_by=key
            )
        rank = coalesce("_rank", lit(n_distinct))
        encoded = encoded.withColumn(f"{name}_rank", rank).drop(join_key, "_rank")
    return encoded

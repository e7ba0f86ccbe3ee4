"""Tests for joins on skewed keys, using the large-table code paths."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shelfscore.llm.components import merge_components
from shelfscore.llm.lookups import (
    ADDRESS,
    join_by_row_address,
    skew_aware_join,
    with_row_address,
)
from shelfscore.session import create_local_frame


def largest_partition_fraction(df):
    sizes = Counter(row[0] for row in df.select(spark_partition_id()).collect())
    return max(sizes.values()) / sizes.total()


def test_skew_aware_join_returns_each_hot_key_match_once(spark, as_for_large_data):
    df = spark.range(300).withColumn("key", lit(1))
    lookup_df = create_local_frame(
        spark, [(1, 300, "a"), (1, 300, "b")], "key int, n long, entry string"
    )
    joined_df = skew_aware_join(df, lookup_df, "key", spread_by="id").select(
        "id", "entry"
    )
    assert sorted(joined_df.collect()) == [
        (i, entry) for i in range(300) for entry in "ab"
    ]
    assert largest_partition_fraction(joined_df) < 1 / 3


@pytest.mark.parametrize("kept", [range(0), range(1), range(40, 70), range(100)])
def test_join_by_row_address_matches_rows_and_preserves_their_positions(spark, kept):
    df = spark.range(100, numPartitions=7).filter(col("id").isin(*kept)).checkpoint()
    lookup_df = (
        with_row_address(df)
        .select(*ADDRESS, (-col("id")).alias("negated"))
        .orderBy("negated")
    )
    joined_df = join_by_row_address(df, lookup_df)
    assert joined_df.dtypes == [("id", "bigint"), ("negated", "bigint")]
    assert joined_df.collect() == [(i, -i) for i in kept]
    assert (
        with_row_address(joined_df).drop("negated").collect()
        == with_row_address(df).collect()
    )


def test_merging_a_large_component_updates_its_root_without_skew(
    spark, as_for_large_data
):
    schema = "node long, root long"
    nodes = range(10, 400)
    components_df = create_local_frame(
        spark, [(4, 3), *((node, 5) for node in nodes)], schema
    )
    merged_df = merge_components(
        components_df, create_local_frame(spark, [(5, 1), (6, 1)], schema)
    )
    assert sorted(merged_df.collect()) == [
        (4, 3),
        *((node, 1) for node in (5, 6, *nodes)),
    ]
    assert largest_partition_fraction(merged_df) < 1 / 3

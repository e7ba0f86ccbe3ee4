"""Tests for operators that use a global ordering. Results must not depend on partition boundaries."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, least, lit, spark_partition_id

from shelfscore.operators import metrics, splits
from shelfscore.operators.impute import median_from_counts
from shelfscore.operators.ordering import (
    add_row_numbers,
    add_dense_ranks,
    add_running_totals,
)
from shelfscore.operators.quantiles import exact_quantiles, order_statistics
from shelfscore.session import create_local_frame
from tests import brute_force
from tests.support import NAN, to_sorted_pandas

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng, n = np.random.default_rng(2), 3_001
    columns = {
        "normal": rng.normal(size=n),
        "one_third_ties": np.where(rng.random(n) < 1 / 3, 5.0, rng.normal(5, size=n)),
        "all_magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "adjacent_doubles": 1e9 + rng.integers(2_000, size=n) * np.spacing(1e9),
        "nested_clusters": 1 + rng.random(n) * 10.0 ** -rng.integers(15, size=n),
        "zeros_and_tiny": rng.choice([0.0, -0.0, 5e-324, -5e-324, 1e-320], n),
        "gaps": np.where(rng.random(n) < 0.5, NAN, rng.integers(9, size=n)),
        "constant": np.full(n, 0.1),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_local_frame(spark, zip(*columns.values()), schema).withColumn(
        "none", lit(NAN)
    )
    probabilities = [0.0, 0.01, 0.25, 0.3333, 0.5, 0.999, 1.0]

    actual = exact_quantiles(df, df.columns, probabilities)
    assert actual.pop("none") == [None] * len(probabilities)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.nanquantile(values, probabilities), rel=1e-12, abs=0
        )


def test_order_statistics_preserve_bigint_precision(spark):
    values = sorted([-(2**63), 2**63 - 1, 0, *[2**62 + offset for offset in range(50)]])
    df = create_local_frame(spark, [[value] for value in values], "x bigint")
    (stats,) = order_statistics(df, [col("x")], lambda n: [0, 20, n - 1, n])
    assert stats.count == 53
    assert stats.at == {rank: values[rank] for rank in (0, 20, 52)}


@pytest.mark.parametrize(
    ("counts", "median"),
    [
        ({}, None),
        ({1: 1, 2: 1, 3: 1, 4: 1}, 2.5),
        ({1: 2, -1: 2}, 0),
        ({-1: 1, 0: 1, 1: 3}, 1),
    ],
)
def test_median_from_counts(counts, median):
    assert median_from_counts(counts) == median


def test_row_numbering_balances_partitions_with_skewed_sort_key(spark):
    df = spark.range(9_000).withColumn("x", least(col("id") * 7 % 90, lit(60)))
    numbered = add_row_numbers(df, [desc("x"), "id"], "place")
    rows = numbered.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert list(rows.place) == list(range(9_000))
    assert list(rows.id) == sorted(
        range(9_000), key=lambda key: (-min(key * 7 % 90, 60), key)
    )
    assert rows.task.value_counts().max() < 9_000 / 5


def test_running_totals_span_partitions_and_reset_per_group(spark):
    groups = ["hot"] * 400 + [None] * 50 + ["lone"] + ["cold"] * 20
    rows = [(group, i * 37 % 471, i % 5) for i, group in enumerate(groups)]
    df = create_local_frame(spark, rows, "g string, at int, n bigint")
    result = to_sorted_pandas(add_running_totals(df, ["g"], col("at"), ["n"]), "at")
    amounts = result.groupby("g", dropna=False).n
    assert len(result) == len(rows)
    assert list(result.running_n) == list(amounts.cumsum())
    assert list(result.total_n) == list(amounts.transform("sum"))
    assert result.next_n.equals(amounts.shift(-1))


def test_dense_ranks_handle_numbers_strings_and_nulls(spark):
    large_int = 2**60
    rows = [
        (1, 10.0, "🎁", large_int),
        (2, 2.0, "ｚ", large_int + 1),
        (3, -0.0, "", None),
        (4, 0.0, "B", large_int),
    ]
    rows += [(5, NAN, "a", 0), (6, None, None, 0)]
    df = create_local_frame(spark, rows, "id int, x double, t string, n bigint")
    df = df.withColumn("empty", lit(None).cast("double"))
    assert sorted(add_dense_ranks(df, "id", ["x", "t", "n", "empty"]).collect()) == [
        (1, 2, 4, 1, 0),
        (2, 1, 3, 2, 0),
        (3, 0, 0, 3, 0),
        (4, 0, 1, 1, 0),
        (5, 3, 2, 0, 0),
        (6, 3, 5, 0, 0),
    ]


def test_classifier_summary_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"g": rng.choice(["a", "a", "a", "b", "c"], 3_000)})
    rows["p"] = np.where(rng.random(3_000) < 1 / 3, 0.5, rng.random(3_000).round(3))
    true_probability = np.select(
        [rows.g == "a", rows.g == "b"], [rows.p, 1 - rows.p], default=0
    )
    rows["y"] = rng.random(3_000) < true_probability
    df = create_local_frame(
        spark, rows.itertuples(index=False), "g string, p double, y boolean"
    )
    counts = metrics.count_by_score(df, col("y"), "p", ["g"])

    for summary in metrics.summarize_classifier(counts, ["g"]).collect():
        group = rows[rows.g == summary.g]
        assert (summary.n_positive, summary.n_negative) == (
            group.y.sum(),
            (~group.y).sum(),
        )
        assert summary.predicted_positives == (group.p > 0.5).sum()
        assert summary.mse == pytest.approx(((group.y - group.p) ** 2).mean())
        if summary.g == "c":
            assert (summary.auc, summary.auc_hard) == (None, None)
        else:
            assert summary.auc == pytest.approx(brute_force.roc_auc(group.y, group.p))
            assert summary.auc_hard == pytest.approx(
                brute_force.roc_auc(group.y, group.p > 0.5)
            )


def test_roc_curve_drops_only_points_between_equal_steps(spark):
    rows = [
        (0.9, True),
        (0.8, True),
        (0.7, True),
        (0.6, False),
        (0.5, False),
        (0.5, False),
    ]
    counts = metrics.count_by_score(
        create_local_frame(spark, rows, "p double, y boolean"), col("y"), "p"
    )
    assert sorted(metrics.roc_curve(counts).collect()) == [
        (0, 0, None, 0.0, 0.0),
        (0, 1, 0.9, 0.0, 1 / 3),
        (0, 3, 0.7, 0.0, 1.0),
        (1, 3, 0.6, 1 / 3, 1.0),
        (3, 3, 0.5, 1.0, 1.0),
    ]
    assert metrics.roc_curve(counts, drop_intermediate=False).count() == 6


def test_calibration_curve_assigns_boundary_values_to_lower_bin(spark):
    rows = [(0.0, False), (1 / 3, True), (math.nextafter(2 / 3, 1), True), (1.0, True)]
    df = create_local_frame(spark, rows, "p double, y boolean")
    curve = metrics.calibration_curve(df, col("y"), "p")
    assert [row[:3] for row in sorted(curve.collect())] == [(0, 2, 0.5), (2, 2, 1.0)]


def matching_ids(df, condition):
    return {row.id for row in df.where(condition).collect()}


@pytest.mark.parametrize(
    ("n", "share", "size"),
    [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3), (100, 0.07, 7), (9, 0, 0)],
)
def test_holdout_has_exact_size(spark, n, share, size):
    df = spark.range(n)
    assert len(matching_ids(df, splits.holdout_mask(df, "id", share, 42))) == size


def test_holdout_depends_only_on_seed_and_keys(spark):
    df = spark.range(0, 60_000, 3)
    shuffled = df.repartition(7).sortWithinPartitions(desc("id"))
    holdout_ids = matching_ids(df, splits.holdout_mask(df, "id", 0.3, 42))
    other_seed_ids = matching_ids(df, splits.holdout_mask(df, "id", 0.3, 0))
    assert len(holdout_ids) == 6_000
    assert holdout_ids == matching_ids(
        shuffled, splits.holdout_mask(shuffled, "id", 0.3, 42)
    )
    for subset in (other_seed_ids, set(range(0, 9_000, 3)), set(range(0, 60_000, 6))):
        assert abs(len(holdout_ids & subset) - 0.3 * len(subset)) < 2 * math.sqrt(
            len(subset)
        )


def test_bernoulli_sample_membership_is_independent_of_other_rows(spark):
    sampled_ids = matching_ids(
        spark.range(8_000), splits.bernoulli_sample_mask("id", 0.25, 24)
    )
    sampled_even_ids = matching_ids(
        spark.range(0, 8_000, 2, 3), splits.bernoulli_sample_mask("id", 0.25, 24)
    )
    assert sampled_even_ids == {key for key in sampled_ids if key % 2 == 0}
    assert abs(len(sampled_even_ids) - 1_000) < 2 * math.sqrt(4_000)
    assert sampled_ids != matching_ids(
        spark.range(8_000), splits.bernoulli_sample_mask("id", 0.25, 25)
    )


@pytest.mark.parametrize("sizes", [(1_000, 101), (2, 1), (4, 0)])
def test_stratified_folds_are_contiguous_in_key_order(spark, sizes):
    rows = [
        (rank**2 * 2 + y, float(y), 3 * rank // class_size)
        for y, class_size in enumerate(sizes)
        for rank in range(class_size)
    ]
    df = create_local_frame(spark, rows[::-1], "id bigint, y double, expected int")
    fold = splits.stratified_folds(df, "id", "y", [0.0, 1.0])
    assert matching_ids(df, fold == col("expected")) == {row[0] for row in rows}

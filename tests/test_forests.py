"""Test split selection and cache usage in histogram-based random forest training."""

from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pyarrow as pa
import pytest

from shelfscore.errors import DataError
from shelfscore.operators import forests, trees
from tests.support import NAN, to_sorted_pandas


def make_examples(spark, rows, labels):
    table = pa.table(
        {"row_id": np.arange(len(rows)), "features": rows.tolist(), "y": labels * 1.0}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3, "row_id")
        .sortWithinPartitions("row_id")
    )


def make_noisy_rows(n_rows, n_numbers, n_flags):
    rng = np.random.default_rng(3)
    flags = rng.random((n_rows, n_flags)) < np.linspace(0, 0.6, n_flags)
    rows = np.hstack([rng.normal(size=(n_rows, n_numbers)), flags])
    return rows, rows[:, 0] + rows[:, -1] + rng.normal(size=n_rows) > 1


def test_fit_does_not_cache_per_row_per_tree_state(spark):
    def get_cached_bytes():
        cached_rdds = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return sum(
            rdd.memSize() + rdd.diskSize()
            for rdd in cached_rdds
            if rdd.id() > start_rdd_id
        )

    start_rdd_id = spark.sparkContext.emptyRDD().id()
    peak_bytes = 0
    train_df = make_examples(spark, *make_noisy_rows(5_000, 3, 3))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(trees.fit_forest, train_df, "y", max_depth=3, n_trees=100)
        while wait([future], timeout=0.01).not_done:
            peak_bytes = max(peak_bytes, get_cached_bytes())
    assert future.result().getNumTrees == 100
    assert peak_bytes < 5_000 * 100


@pytest.mark.parametrize(("n_numbers", "n_flags"), [(5, 0), (0, 20), (12, 90)])
def test_class_histograms_match_row_wise_traversal(n_numbers, n_flags):
    rng = np.random.default_rng(5)
    n_edges = np.array([31] * n_numbers + [1] * n_flags)
    bins = rng.integers(0, n_edges + 1, (6_001, len(n_edges)))
    labels = rng.choice(2, 6_001)
    chunks = np.array_split((2 * bins + labels[:, None]).astype(np.uint8), 3)
    blocks = [
        forests._decode_block(pa.scalar(i), pa.scalar(chunk.tobytes()), n_edges)
        for i, chunk in enumerate(chunks)
    ]
    samples = [(block, forests._bootstrap_weights(block, 0, 0)) for block in blocks]
    weights = np.concatenate([block_weights for _, block_weights in samples])
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.08)

    root = np.zeros(1, int)
    node_ids = np.zeros(len(bins), int)
    tree = forests.Tree(root, root, root, np.zeros(1), np.zeros((1, 2), int), root)
    for _ in range(11):
        features = np.sort(
            rng.random((len(tree.growing), len(n_edges))).argsort()[:, :11]
        )
        expected = np.zeros((*features.shape, 32, 2), int)
        for leaf, node in enumerate(tree.growing):
            row_idx = np.flatnonzero(node_ids == node)
            for j, feature in enumerate(features[leaf]):
                np.add.at(
                    expected[leaf, j],
                    (bins[row_idx, feature], labels[row_idx]),
                    weights[row_idx],
                )
        counts = forests._build_class_histograms(tree, features, samples, n_edges, 32)
        assert np.array_equal(counts.reshape(expected.shape), expected)

        feature, split_bin, gain, child_counts = forests._select_splits_by_gini(
            expected, features
        ).values()
        child_counts = np.reshape(child_counts, (-1, 2, 2))
        tree = forests._split_leaves(
            tree, gain > 0, feature, split_bin, gain, child_counts
        )
        goes_right = (
            bins[np.arange(len(bins)), tree.feature[node_ids]] > tree.bin[node_ids]
        )
        node_ids = np.where(
            tree.left[node_ids] == node_ids, node_ids, tree.left[node_ids] + goes_right
        )


def test_selects_split_with_lowest_gini_impurity():
    def weighted_gini(class_counts):
        return 2 * class_counts[0] * class_counts[1] / class_counts.sum()

    counts = np.random.default_rng(1).integers(1, 50, (1, 3, 8, 2))
    split_impurities = {
        (feature, split_bin): weighted_gini(hist[: split_bin + 1].sum(0))
        + weighted_gini(hist[split_bin + 1 :].sum(0))
        for feature, hist in enumerate(counts[0])
        for split_bin in range(7)
    }
    totals = counts[0].sum(axis=1)
    gains = {
        (f, b): (weighted_gini(totals[f]) - gini) / totals[f].sum()
        for (f, b), gini in split_impurities.items()
    }
    best_split = forests._select_splits_by_gini(counts, np.array([[0, 1, 2]]))
    assert (best_split["feature"][0], best_split["bin"][0]) == max(gains, key=gains.get)
    assert 2 * best_split["gain"][0] == pytest.approx(max(gains.values()))


def test_frequent_value_does_not_exhaust_bins(spark):
    values = np.concatenate([np.zeros(700), np.arange(1.0, 301)])
    (edges,) = forests._compute_bin_edges(
        make_examples(spark, values[:, None], values > 9), 1_000, 32, 0
    )
    assert list(edges[:22]) == [i + 0.5 for i in range(22)]
    assert np.isfinite(edges).sum() == 31 and (np.diff(edges) > 0).all()


def test_forest_is_independent_of_batch_and_task_size(spark, configure, monkeypatch):
    def fit_and_predict():
        forest = trees.fit_forest(train_df, "y", max_depth=3, n_trees=8)
        return list(to_sorted_pandas(trees.predict(forest, train_df, "p"), "row_id").p)

    rows, labels = make_noisy_rows(3_000, 3, 3)
    train_df = make_examples(spark, rows, labels)
    monkeypatch.setattr(forests, "_BLOCK_BYTES", 1_000)
    baseline = fit_and_predict()
    assert np.mean(baseline) == pytest.approx(labels.mean(), abs=0.02)
    assert np.corrcoef(baseline, labels)[0, 1] > 0.5

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    monkeypatch.setattr(forests, "_LEAST_TASK_BYTES", 1)
    monkeypatch.setattr(forests, "_BLOCKS_AT_ONCE", 2)
    assert fit_and_predict() == baseline


def test_fit_rejects_empty_input_and_nan_features(spark):
    train_df = make_examples(spark, np.array([[1.0], [NAN]]), np.array([0, 1]))
    with pytest.raises(DataError, match="no training rows"):
        trees.fit_forest(train_df.limit(0), "y")
    with pytest.raises(Exception, match="finite features"):
        trees.fit_forest(train_df, "y")

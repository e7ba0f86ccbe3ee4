"""Regression trees and random forests as Spark ML models.

A tree is grown level by level, and a level does not depend on those below it. So one deep model
holds every shallower one, and ``predict_at_depths`` compares depth limits with a single fit.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, greatest, lit, pandas_udf, struct

from shelfscore.operators.forests import Tree, fit_random_forest
from shelfscore.session import cached, run_concurrently, create_local_frame
from shelfscore.sources.files import scratch_folder

TreeModel = DecisionTreeRegressionModel | RandomForestRegressionModel

_BINS_PER_FEATURE = 32
# A smaller gain is rounding noise, and splitting on it would add rules that explain nothing.
_MIN_INFO_GAIN = 1e-12
# So many pairs of a row and a tree fit a processor's cache.
_TRAVERSAL_BATCH_SIZE = 12_000


class Node(NamedTuple):
    """A node of a fitted tree. The root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    Rows whose feature is at most the threshold go left; a leaf has neither. ``prediction`` is the
    mean label of the node's training rows and ``impurity`` its variance.
    """

    node_id: int
    depth: int
    feature_index: int | None
    threshold: float | None
    n_rows: int
    prediction: float
    impurity: float


def fit_regression_tree(
    examples: DataFrame,
    label: str,
    max_depth: int = 5,
    weight: str | None = None,
    seed: int = 0,
) -> DecisionTreeRegressionModel:
    """Grow a variance-reducing tree on the array column ``features``."""
    learner = DecisionTreeRegressor(
        labelCol=label,
        maxDepth=max_depth,
        maxBins=_BINS_PER_FEATURE,
        minInfoGain=_MIN_INFO_GAIN,
        seed=seed,
    )
    if weight:
        return _fit(learner.setWeightCol(weight), examples, label, weight)
    return _fit(learner, examples, label)


def fit_forest(
    examples: DataFrame,
    label: str,
    max_depth: int = 8,
    n_trees: int = 100,
    seed: int = 0,
) -> RandomForestRegressionModel:
    """Grow a forest for a label of 0 and 1: bootstrapped Gini trees, sqrt(p) features a split.

    The Gini impurity of such a label is twice its variance, so regression trees choose the same
    splits, and their leaf means are the shares of class 1. Spark's classifier would go on to merge
    leaves that vote for the same class, which blurs the probabilities of a rare class.

    Spark ML's learner caches a weight and a node for every row and tree, which outgrows the memory
    of a cluster long before the rows do. So the trees are grown by `grow_forest`.
    """
    grown = fit_random_forest(
        examples, label, max_depth, n_trees, _BINS_PER_FEATURE, _MIN_INFO_GAIN, seed
    )
    settings = {
        "featuresCol": "_vector",
        "predictionCol": "_prediction",
        "labelCol": label,
        "impurity": "variance",
        "maxDepth": max_depth,
        "maxBins": _BINS_PER_FEATURE,
        "minInfoGain": _MIN_INFO_GAIN,
        "seed": seed,
    }
    return _build_forest_model(examples.sparkSession, *grown, settings)


def predict(model: TreeModel, examples: DataFrame, name: str) -> DataFrame:
    """Add a tree's predicted value, or a forest's probability of class 1, as ``name``."""
    scored = model.transform(_with_vector(examples))
    return scored.withColumnRenamed("_prediction", name).drop("_vector")


def extract_tree_nodes(
    spark: SparkSession, model: DecisionTreeRegressionModel
) -> list[Node]:
    """The nodes of a tree, in the order of their ids."""
    nodes = list(_node_table(spark, model).itertuples())

    def walk(index: int, node_id: int) -> Iterator[Node]:
        node = nodes[index]
        split = (None, None) if node.left == index else (node.feature, node.threshold)
        depth = node_id.bit_length() - 1
        yield Node(
            node_id,
            depth,
            *split,
            node.n_rows,
            node.prediction,
            max(0.0, node.impurity),
        )
        if node.left != index:
            yield from walk(node.left, 2 * node_id)
            yield from walk(node.right, 2 * node_id + 1)

    return sorted(walk(0, 1))


def predict_at_depths(
    model: TreeModel, examples: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add ``prediction_<depth>``: what the model predicts when cut off at that depth.

    Spark ML can only predict from leaves, so a batch of rows walks down all trees here in NumPy.
    """
    nodes = _node_table(examples.sparkSession, model)
    roots = np.flatnonzero(nodes.id == 0)
    feature, threshold, left, right, prediction = (
        nodes[name].to_numpy()
        for name in ("feature", "threshold", "left", "right", "prediction")
    )
    names = {depth: f"prediction_{depth}" for depth in sorted(depths)}
    onward = np.column_stack([right, left]).ravel()
    slice_rows = 1 + _TRAVERSAL_BATCH_SIZE // len(roots)

    def walk(rows: np.ndarray) -> np.ndarray:
        at, means = np.tile(roots, (len(rows), 1)), []
        starts = rows.shape[1] * np.arange(len(rows))[:, None]
        for depth in range(max(names) + 1):
            if depth:
                goes_left = rows.ravel()[starts + feature[at]] <= threshold[at]
                at = onward[2 * at + goes_left]
            if depth in names:
                means.append(prediction[at].mean(axis=1))
        return np.column_stack(means)

    def descend(vectors: pd.Series) -> pd.DataFrame:
        rows = np.stack(vectors.to_numpy())
        means = [
            walk(rows[at : at + slice_rows]) for at in range(0, len(rows), slice_rows)
        ]
        return pd.DataFrame(np.concatenate(means), columns=list(names.values()))

    by_depth = pandas_udf(
        descend, ", ".join(f"{name} double" for name in names.values())
    )
    return examples.withColumn("_cuts", by_depth("features")).select(
        *examples.columns, "_cuts.*"
    )


def _node_table(spark: SparkSession, model: TreeModel) -> pd.DataFrame:
    """All nodes of a model. ``left`` and ``right`` are row numbers, and a leaf has its own.

    Their number is bounded by the depth limit and the number of trees, not by the data. PySpark
    shows the nodes only in a saved model.
    """
    with scratch_folder(spark) as folder:
        model.save(f"{folder}/model")
        saved = spark.read.parquet(f"{folder}/model/data")
        if "nodeData" in saved.columns:
            saved = saved.select("treeID", "nodeData.*")
        else:
            saved = saved.withColumn("treeID", lit(0))
        table = saved.select(
            "treeID",
            "id",
            greatest("leftChild", "id").alias("left"),
            greatest("rightChild", "id").alias("right"),
            col("split.featureIndex").alias("feature"),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            col("rawCount").alias("n_rows"),
            "prediction",
            "impurity",
        ).toArrow()
    nodes = table.to_pandas().sort_values(["treeID", "id"], ignore_index=True)
    root = nodes.index - nodes.id
    return nodes.assign(left=nodes.left + root, right=nodes.right + root)


def _build_forest_model(
    spark: SparkSession, forest: Sequence[Tree], edges: np.ndarray, settings: dict
) -> RandomForestRegressionModel:
    """The trees as a model that Spark ML scores and stores. It takes nodes only in saved form."""

    def described(kind: type, **more: object) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{kind.__name__}",
                "timestamp": round(1000 * time.time()),
                "sparkVersion": spark.version,
                "uid": f"{kind.__name__}_{uuid.uuid4().hex[:12]}",
                "paramMap": {**settings, **more},
                "defaultParamMap": {},
                "numFeatures": len(edges),
                "numTrees": len(forest),
            }
        )

    whole = described(
        RandomForestRegressionModel, numTrees=len(forest), featureSubsetStrategy="sqrt"
    )
    metadata = create_local_frame(spark, [(whole,)], "value string")
    members = create_local_frame(
        spark,
        [
            (number, described(DecisionTreeRegressionModel), 1.0)
            for number in range(len(forest))
        ],
        "treeID int, metadata string, weights double",
    )
    tables = [
        _serialize_nodes(number, tree, edges) for number, tree in enumerate(forest)
    ]
    nodes = spark.createDataFrame(pa.concat_tables(tables).combine_chunks())
    nodes = nodes.select("treeID", struct(*nodes.columns[1:]).alias("nodeData"))
    with scratch_folder(spark) as folder:
        run_concurrently(
            spark,
            lambda: metadata.coalesce(1).write.text(f"{folder}/model/metadata"),
            lambda: members.coalesce(1).write.parquet(f"{folder}/model/treesMetadata"),
            lambda: nodes.coalesce(1).write.parquet(f"{folder}/model/data"),
        )
        return RandomForestRegressionModel.load(f"{folder}/model")


def _serialize_nodes(number: int, tree: Tree, edges: np.ndarray) -> pa.Table:
    """The nodes of a tree with the fields of a saved model, in which a leaf has -1 for a split."""
    ids = np.arange(len(tree.left))
    n_rows = tree.sizes.sum(axis=1)
    n_ones = tree.sizes[:, 1]
    is_split = tree.left != ids
    share = n_ones / np.maximum(n_rows, 1)

    def of_splits(values: np.ndarray) -> np.ndarray:
        return np.where(is_split, values, -1).astype(np.int32)

    thresholds = edges[tree.feature, tree.bin][is_split]
    bounds = np.append(0, is_split.cumsum())
    split = {
        "featureIndex": of_splits(tree.feature),
        "leftCategoriesOrThreshold": pa.ListArray.from_arrays(bounds, thresholds),
        "numCategories": np.full(len(ids), -1, np.int32),
    }
    return pa.table(
        {
            "treeID": np.full(len(ids), number, np.int32),
            "id": ids.astype(np.int32),
            "prediction": share,
            "impurity": share * (1 - share),
            "impurityStats": np.column_stack([n_rows, n_ones, n_ones])
            .astype(float)
            .tolist(),
            "rawCount": n_rows,
            "gain": np.where(is_split, tree.gain, -1.0),
            "leftChild": of_splits(tree.left),
            "rightChild": of_splits(tree.left + 1),
            "split": pa.record_batch(split).to_struct_array(),
        }
    )


def _with_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("_vector", array_to_vector(col("features")))


def _fit(learner, examples: DataFrame, *columns: str) -> TreeModel:
    # Spark ML reads its input several times before it caches the binned rows itself.
    with cached(_with_vector(examples).select("_vector", *columns)) as rows:
        return learner.setParams(
            featuresCol="_vector", predictionCol="_prediction"
        ).fit(rows)

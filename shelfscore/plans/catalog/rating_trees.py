"""Regression trees that predict the star rating of the prepared examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from shelfscore.errors import DataError
from shelfscore.functions.numbers import squared_error
from shelfscore.operators import trees
from shelfscore.operators.metrics import rmse
from shelfscore.plans.catalog.rating_examples import (
    SPLIT_SEED,
    validate_datasets,
    is_validation,
    union_datasets,
    read_datasets,
)
from shelfscore.session import create_local_frame, repartition_deterministically
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

# Default maximum tree depth, and the candidate depths for hyperparameter tuning.
TREE_DEPTH = 5
CANDIDATE_DEPTHS = (5, 7, 9, 12)

FIRST_PARTITION_ROWS = 3_000


def rating_tree_report(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Train the rating tree and save its test RMSE as ``task_7``.

    ``baseline_rmse`` is the error of always predicting the training mean.
    """
    datasets = read_datasets(spark, inputs, "train", "test")
    stats = validate_datasets(datasets)
    model = _fit(datasets["train"], stats.n_rows["train"], depth)
    record = trees.predict(model, datasets["test"], "prediction").agg(
        lit(stats.n_rows["train"]).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        rmse(col("overall"), col("prediction")).alias("test_rmse"),
        rmse(col("overall"), lit(stats.mean_label)).alias("baseline_rmse"),
    )
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_7", record)


def rating_tree_depth_search(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    nested_split: bool = False,
) -> DataFrame:
    """Tune the tree depth on a validation split and save the RMSE values as ``task_8``.

    Selects the depth with the lowest validation RMSE, breaking ties by smaller depth, and
    evaluates it on the test set without refitting. All candidates are truncations of one deep
    tree, so they share the data split and need only one fit. ``nested_split`` discards about 25%
    of the training examples before splitting.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    datasets = read_datasets(spark, inputs, "train", "test")
    n_train = validate_datasets(datasets).n_rows["train"]
    train_df = (
        datasets["train"].filter(~is_validation(SPLIT_SEED + 1))
        if nested_split
        else datasets["train"]
    )
    model = _fit(train_df.filter(~is_validation()), n_train, max(depths))

    eval_df = union_datasets(
        {"validation": train_df.filter(is_validation()), "test": datasets["test"]}
    )
    rmse_aggs = [rmse(col("overall"), col(f"prediction_{depth}")) for depth in depths]
    grouped_predictions = trees.predict_at_depths(model, eval_df, depths).groupBy(
        "data_set"
    )
    row_counts = {"test": 0}
    rmse_by_dataset = {"test": dict.fromkeys(depths)}
    for name, n_rows, *rmse_values in grouped_predictions.agg(
        count("*"), *rmse_aggs
    ).collect():
        row_counts[name], rmse_by_dataset[name] = n_rows, dict(zip(depths, rmse_values))
    if "validation" not in row_counts:
        raise DataError("there are too few examples to set any aside for validation")

    validation_rmse = rmse_by_dataset["validation"]
    best_depth = min(depths, key=lambda depth: (validation_rmse[depth], depth))
    counts = n_train, row_counts["validation"], row_counts["test"]
    record = create_local_frame(
        spark,
        [
            (
                *counts,
                best_depth,
                rmse_by_dataset["test"][best_depth],
                *validation_rmse.values(),
            )
        ],
        "n_train bigint, n_valid bigint, n_test bigint, best_depth int, test_rmse double, "
        + ", ".join(f"valid_rmse_depth_{depth} double" for depth in validation_rmse),
    )
    return results.write_record("task_8", record)


def rating_tree_nodes(
    spark: SparkSession, inputs: Inputs, depth: int = TREE_DEPTH
) -> DataFrame:
    """Export the rating tree as a table of human-readable decision rules for auditing.

    Node ``i`` routes rows whose feature is at most the threshold to node ``2i``, and the others to
    ``2i + 1``. Each node has the count, mean rating and variance of its training rows.
    """
    datasets = read_datasets(spark, inputs, "train")
    model = _fit(datasets["train"], validate_datasets(datasets).n_rows["train"], depth)
    return create_local_frame(
        spark,
        trees.extract_tree_nodes(spark, model),
        "node_id int, depth int, feature_index int, threshold double, n_rows bigint, "
        "prediction double, impurity double",
    )


def rating_tree_predictions(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    depth: int = TREE_DEPTH,
) -> DataFrame:
    """Train, save and reload the ``rating_tree`` model, then write its test set predictions."""
    results = ResultFolder.of(spark, inputs, result_dir)
    datasets = read_datasets(spark, inputs, "train", "test")
    model = _fit(datasets["train"], validate_datasets(datasets).n_rows["train"], depth)
    loaded_model = DecisionTreeRegressionModel.load(
        results.write_model("rating_tree", model)
    )

    error = squared_error(col("overall"), col("prediction")).alias("squared_error")
    predictions = trees.predict(loaded_model, datasets["test"], "prediction")
    return results.write_table(
        "rating_tree_predictions",
        predictions.select("row_id", "overall", "prediction", error),
    )


def _fit(train_df: DataFrame, n_rows: int, depth: int) -> DecisionTreeRegressionModel:
    repartitioned = repartition_deterministically(
        train_df, "row_id", n_rows, FIRST_PARTITION_ROWS
    )
    return trees.fit_regression_tree(repartitioned, "overall", depth)

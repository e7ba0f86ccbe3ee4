"""Rating model datasets: feature statistics, PCA and the train/validation split."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, avg, coalesce, count, lit

from shelfscore.errors import DataError
from shelfscore.operators.components import fit_pca, apply_pca, require_min_dimension
from shelfscore.operators.profile import vector_moments
from shelfscore.operators.splits import bernoulli_sample_mask
from shelfscore.plans.catalog.category_components import N_COMPONENTS
from shelfscore.session import run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

# Fraction of examples held out for validation, and the random seed for the split.
VALIDATION_SHARE = 0.25
SPLIT_SEED = 24


class DatasetStats(NamedTuple):
    """Row count per dataset, shared feature dimension and mean training label."""

    n_rows: dict[str, int]
    width: int
    mean_label: float


def read_datasets(
    spark: SparkSession, inputs: Inputs, *names: str
) -> dict[str, DataFrame]:
    """Read the ``train`` set, the ``test`` set or both."""
    return {name: read_table(spark, inputs, f"rating_{name}") for name in names}


def union_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union the datasets, adding a ``data_set`` column that identifies each row's source."""
    tagged_dfs = [df.withColumn("data_set", lit(name)) for name, df in datasets.items()]
    return reduce(DataFrame.unionByName, tagged_dfs)


def validate_datasets(datasets: dict[str, DataFrame]) -> DatasetStats:
    """Return dataset statistics; raise if ``train`` is empty or feature dimensions differ."""
    dimension = coalesce(array_size("features"), lit(-1))
    stats_rows = (
        union_datasets(datasets)
        .groupBy("data_set")
        .agg(count("*"), avg("overall"), F.min(dimension), F.max(dimension))
        .collect()
    )
    row_counts = dict.fromkeys(datasets, 0)
    mean_labels = {}
    dimensions = set()
    for name, n_rows, mean_label, *dimension_bounds in stats_rows:
        row_counts[name], mean_labels[name] = n_rows, mean_label
        dimensions.update(dimension_bounds)
    if row_counts["train"] == 0:
        raise DataError("there are no training examples")
    if len(dimensions) > 1:
        raise DataError(f"the feature vectors differ in length: {sorted(dimensions)}")
    return DatasetStats(row_counts, dimensions.pop(), mean_labels["train"])


def is_validation(seed: int = SPLIT_SEED) -> Column:
    """Return the validation split predicate; for a given seed it depends only on ``row_id``."""
    return bernoulli_sample_mask("row_id", VALIDATION_SHARE, seed)


def rating_feature_means(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean and variance of each feature in the training and test sets."""
    examples = union_datasets(read_datasets(spark, inputs, "train", "test"))
    return vector_moments(examples, "features", ["data_set"])


def rating_feature_components(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Fit PCA on the training features and project both datasets onto ``k`` components.

    Writes ``rating_train_reduced`` and ``rating_test_reduced``. Returns each component's axis,
    variance and explained variance ratio, and the mean projection of each dataset onto it.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    datasets = read_datasets(spark, inputs, "train", "test")
    stats = validate_datasets(datasets)
    require_min_dimension(stats.width, k, "features")
    if stats.n_rows["train"] < 2:
        raise DataError("a covariance needs at least two training examples")
    model = fit_pca(datasets["train"], "features", k)
    moments, *_ = run_concurrently(
        spark,
        vector_moments(union_datasets(datasets), "features", ["data_set"]).collect,
        *[
            partial(
                results.write_table,
                f"rating_{name}_reduced",
                apply_pca(model, df, "features"),
            )
            for name, df in datasets.items()
        ],
    )
    means = {
        name: [row.mean for row in sorted(moments) if row.data_set == name]
        for name in datasets
    }
    total_variance = sum(row.variance for row in moments if row.data_set == "train")

    def build_component_row(
        index: int, axis: np.ndarray, variance_ratio: float
    ) -> tuple:
        projected_means = [
            float(axis @ mean) if mean else None for mean in means.values()
        ]
        return (
            index + 1,
            variance_ratio * total_variance,
            variance_ratio,
            axis.tolist(),
            *projected_means,
        )

    return create_local_frame(
        spark,
        map(
            build_component_row,
            range(k),
            model.pc.toArray().T,
            model.explainedVariance.toArray(),
        ),
        "component int, variance double, explained_share double, axis array<double>, "
        "train_mean double, test_mean double",
    )


def rating_random_split(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split the training examples into about 75% for fitting and 25% for validation.

    Writes ``rating_fit`` and ``rating_validation``, and returns the ``subset`` of every example.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    examples = read_table(spark, inputs, "rating_train")

    def write_subset(subset: str, condition: Column) -> DataFrame:
        subset_df = results.write_table(f"rating_{subset}", examples.filter(condition))
        return subset_df.select("row_id", lit(subset).alias("subset"))

    fit_df, validation_df = run_concurrently(
        spark,
        partial(write_subset, "fit", ~is_validation(seed)),
        partial(write_subset, "validation", is_validation(seed)),
    )
    return fit_df.unionByName(validation_df)

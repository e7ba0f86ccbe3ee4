"""One-hot encoding and PCA of the product category.

Both depend only on the product count per category, so fitting takes a single aggregation over
one column.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from shelfscore.errors import DataError
from shelfscore.operators.components import compute_one_hot_axes
from shelfscore.operators.encoding import (
    sort_levels_by_frequency,
    count_levels,
    one_hot,
)
from shelfscore.operators.joins import find_hot_keys, fits_broadcast, salted_join
from shelfscore.session import create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

N_COMPONENTS = 15


def category_vectors(
    spark: SparkSession, inputs: Inputs, k: int = N_COMPONENTS
) -> DataFrame:
    """Encode each product's category as a frequency index, one-hot vector and ``k`` PCA scores."""
    products_df = read_table(spark, inputs, "prepared_products")
    counts = _category_counts(products_df)
    projections = compute_one_hot_axes(_proportions(counts), k).tolist()
    lookup_df = create_local_frame(
        spark,
        zip(counts, range(len(counts)), projections),
        "category string, categoryIndex int, categoryPCA array<double>",
    )
    if fits_broadcast(
        len(counts), sum(len(category.encode()) + 8 * k for category in counts)
    ):
        encoded_df = products_df.join(broadcast(lookup_df), "category")
    else:
        hot_keys = find_hot_keys(products_df, "category")
        encoded_df = salted_join(
            products_df, lookup_df, "category", "inner", hot=hot_keys, spread_by="asin"
        )
    return encoded_df.select(
        "asin",
        "categoryIndex",
        one_hot(col("categoryIndex"), len(counts)).alias("categoryOneHot"),
        "categoryPCA",
    )


def category_pca_report(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    k: int = N_COMPONENTS,
) -> DataFrame:
    """Average the one-hot and PCA category vectors, and save the record as ``task_6``."""
    counts = _category_counts(read_table(spark, inputs, "prepared_products"))
    proportions = _proportions(counts)
    summary_df = create_local_frame(
        spark,
        [
            (
                sum(counts.values()),
                proportions.tolist(),
                (proportions @ compute_one_hot_axes(proportions, k)).tolist(),
            )
        ],
        "count_total bigint, meanVector_categoryOneHot array<double>, "
        "meanVector_categoryPCA array<double>",
    )
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_6", summary_df)


def _proportions(counts: dict[str, int]) -> np.ndarray:
    return np.array(list(counts.values())) / sum(counts.values())


def _category_counts(products_df: DataFrame) -> dict[str, int]:
    """Return the product count per category, most frequent first."""
    counts = count_levels(products_df, ["category"])["category"]
    if None in counts:
        raise DataError(f"the category is null in {counts[None]} products")
    return {category: counts[category] for category in sort_levels_by_frequency(counts)}

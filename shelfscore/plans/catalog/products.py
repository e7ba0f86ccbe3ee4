"""Validate the product catalogue's key and flatten its nested columns for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscore.functions.nested import first_category, first_map_key, first_map_value
from shelfscore.operators.checks import require_unique_key
from shelfscore.operators.profile import distinct_count, moments, null_count, summarize
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

FLAT_COLUMNS = ("category", "bestSalesCategory", "bestSalesRank")


def read_validated_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the products, failing on null or duplicate keys. Duplicates would cause join fan-out."""
    return require_unique_key(read_table(spark, inputs, "products"), "asin")


def flatten_products(products_df: DataFrame) -> DataFrame:
    """Add the top-level ``category`` and the first stored sales rank with its category."""
    return products_df.withColumns(
        {
            "category": first_category(col("categories")),
            "bestSalesCategory": first_map_key(col("sales_rank")),
            "bestSalesRank": first_map_value(col("sales_rank")),
        }
    )


def product_category_and_rank(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flatten each product's category paths and sales ranks into scalar columns."""
    return flatten_products(read_table(spark, inputs, "products")).select(
        "asin", *FLAT_COLUMNS
    )


def category_rank_report(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Summarise the flattened categories and sales ranks, and save the record as ``task_2``."""
    category_cols = ("category", "bestSalesCategory")
    summary_df = summarize(
        product_category_and_rank(spark, inputs),
        [],
        *moments("bestSalesRank"),
        *[
            count_fn(name)
            for name in category_cols
            for count_fn in (null_count, distinct_count)
        ],
    )
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_2", summary_df)

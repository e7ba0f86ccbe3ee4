"""Impute missing prices and titles in the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from shelfscore.functions.numbers import fill_missing
from shelfscore.operators.impute import mean_and_median
from shelfscore.operators.profile import summarize
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

UNKNOWN_TITLE = "unknown"


def title_or_unknown() -> Column:
    """Return the ``unknownImputedTitle`` column. Only nulls are filled; empty titles stay empty."""
    return coalesce("title", lit(UNKNOWN_TITLE)).alias("unknownImputedTitle")


def impute_products(products_df: DataFrame) -> DataFrame:
    """Impute prices separately with the mean and the approximate median, and fill null titles."""
    mean, median = mean_and_median(products_df, "price")
    return products_df.select(
        "asin",
        fill_missing("price", mean).alias("meanImputedPrice"),
        fill_missing("price", median).alias("medianImputedPrice"),
        title_or_unknown(),
    )


def products_imputed(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write every product with its mean- and median-imputed prices and its imputed title."""
    imputed_df = impute_products(read_table(spark, inputs, "products"))
    return ResultFolder.of(spark, inputs, result_dir).write_table(
        "products_imputed", imputed_df
    )


def product_imputation_report(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Summarise the imputed prices and titles, and save the record as ``task_4``.

    The count of unknown titles includes those that were already ``unknown`` in the source data.
    """
    is_unknown = col("unknownImputedTitle") == UNKNOWN_TITLE
    summary_df = summarize(
        impute_products(read_table(spark, inputs, "products")),
        ["meanImputedPrice", "medianImputedPrice"],
        count_if(is_unknown).alias("numUnknowns_unknownImputedTitle"),
    )
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_4", summary_df)

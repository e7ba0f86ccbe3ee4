"""Price features and price imputation based on also-viewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, explode_outer, lit

from shelfscore.functions.nested import related_count, get_related_items
from shelfscore.functions.numbers import fill_missing, to_nullable_double
from shelfscore.operators.impute import column_means
from shelfscore.operators.joins import find_hot_keys, salted_join
from shelfscore.operators.profile import summarize
from shelfscore.operators.propagation import propagate_means
from shelfscore.plans.catalog.products import read_validated_products
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

LINK_COLUMNS = ("meanPriceAlsoViewed", "countAlsoViewed")


def join_link_prices(products_df: DataFrame) -> DataFrame:
    """Return one row per link, with the target's price and a flag for whether the target exists.

    A product without links keeps one row with a null target. Heavily linked products are hot
    keys, so they are salted to avoid join skew.
    """
    related = col("related")
    links_df = products_df.select(
        "asin",
        related_count(related).alias("n_links"),
        get_related_items(related).alias("targets"),
    ).select("asin", "n_links", explode_outer("targets").alias("viewed_asin"))
    targets_df = products_df.select(
        col("asin").alias("viewed_asin"),
        lit(True).alias("is_known"),
        to_nullable_double("price").alias("viewed_price"),
    )
    hot_keys = find_hot_keys(links_df, "viewed_asin")
    joined_df = salted_join(
        links_df, targets_df, "viewed_asin", "left", hot=hot_keys, spread_by="asin"
    )
    return joined_df.withColumn("is_known", col("is_known").isNotNull())


def aggregate_link_prices(products_df: DataFrame) -> DataFrame:
    """Compute the mean linked price and the link count for each product.

    Links are not deduplicated. Links without a known price are counted but excluded from the mean.
    """
    return (
        join_link_prices(products_df)
        .groupBy("asin")
        .agg(
            avg("viewed_price").alias("meanPriceAlsoViewed"),
            F.max("n_links").alias("countAlsoViewed"),
        )
    )


def also_viewed_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode the also-viewed lists into an edge table with prices, keeping dangling links."""
    links_df = join_link_prices(read_validated_products(spark, inputs))
    return links_df.select("asin", "viewed_asin", "is_known", "viewed_price")


def also_viewed_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the mean price and count of each product's also-viewed products."""
    return aggregate_link_prices(read_validated_products(spark, inputs))


def also_viewed_price_report(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Summarise the also-viewed prices and counts, and save the record as ``task_3``."""
    summary_df = summarize(also_viewed_prices(spark, inputs), LINK_COLUMNS)
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_3", summary_df)


def also_viewed_price_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute missing prices from the nearest priced products in the also-viewed graph.

    ``fill_round`` is the hop count to the nearest product with an observed price. If none is
    reachable, the price falls back to the catalogue mean and ``fill_round`` is null.
    """
    products_df = read_validated_products(spark, inputs).select(
        col("asin").alias("node"), to_nullable_double("price").alias("value"), "related"
    )
    priced_df = products_df.filter(col("value").isNotNull()).select("node", "value")
    unpriced_df = products_df.filter(col("value").isNull())
    links_df = unpriced_df.select(
        "node", explode(get_related_items(col("related"))).alias("target")
    )
    propagated_df = propagate_means(
        priced_df, links_df.filter(col("target").isNotNull())
    )
    mean_price = column_means(priced_df, ["value"])["value"].value
    return (
        priced_df.withColumn("step", lit(0))
        .unionByName(unpriced_df.select("node").join(propagated_df, "node", "left"))
        .select(
            col("node").alias("asin"),
            fill_missing("value", mean_price).alias("filled_price"),
            col("step").alias("fill_round"),
        )
    )

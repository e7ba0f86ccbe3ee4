"""Ratings per product and per category.

Reviews are always aggregated by product before being joined to the catalogue, so heavily
reviewed products do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    hll_union_agg,
    row_number,
    try_divide,
    var_samp,
    zeroifnull,
)

from shelfscore.functions.numbers import to_nullable_double
from shelfscore.functions.sketches import estimate_distinct_count, distinct_sketch
from shelfscore.operators.profile import summarize
from shelfscore.plans.catalog.products import flatten_products, read_validated_products
from shelfscore.plans.catalog.profiles import parse_reviews
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

RATING_COLUMNS = ("meanRating", "countRating")


def ratings_by_product(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``meanRating`` and ``countRating`` per rated ``asin``, for batch or streaming."""
    valid_reviews = reviews.filter(
        col("asin").isNotNull() & to_nullable_double("overall").isNotNull()
    )
    return valid_reviews.groupBy("asin").agg(
        avg("overall").alias("meanRating"), count("*").alias("countRating"), *extra_aggs
    )


def with_ratings(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each product's mean rating and rating count; both are null, not 0, if it is unrated."""
    return products.join(ratings_by_product(reviews), "asin", "left")


def product_ratings(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write the mean rating and rating count of every product in the catalogue."""
    results = ResultFolder.of(spark, inputs, result_dir)
    return results.write_table(
        "product_ratings", _read_keys_with_ratings(spark, inputs)
    )


def product_rating_report(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Summarise the ratings per product, and save the record as ``task_1``."""
    record = summarize(_read_keys_with_ratings(spark, inputs), RATING_COLUMNS)
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_1", record)


def category_overview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise products, prices, sales ranks and ratings per category.

    Includes a row for the null category. ``mean_rating`` weights every review equally.
    """
    price = to_nullable_double("price")
    n_ratings = F.sum("countRating")
    rating_sum = F.sum(col("meanRating") * col("countRating"))
    return (
        _read_products_with_ratings(spark, inputs)
        .groupBy("category")
        .agg(
            count("*").alias("n_products"),
            count_if(price.isNull()).alias("n_unpriced"),
            avg(price).alias("mean_price"),
            var_samp(price).alias("variance_price"),
            avg("bestSalesRank").alias("mean_sales_rank"),
            zeroifnull(n_ratings).alias("n_ratings"),
            try_divide(rating_sum, n_ratings).alias("mean_rating"),
        )
    )


def category_top_products(
    spark: SparkSession, inputs: Inputs, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products per category by rating count, breaking ties by mean rating."""
    rank_window = Window.partitionBy("category").orderBy(
        desc("countRating"), desc("meanRating"), "asin"
    )
    # Spark also applies the row number limit before the shuffle, so each task shuffles at most
    # k rows per category, even for large categories.
    return (
        _read_products_with_ratings(spark, inputs)
        .filter(col("category").isNotNull() & col("countRating").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= k)
        .select("category", "place", "asin", "countRating", "meanRating")
    )


def category_review_trends(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the review count, mean rating and helpful vote ratio per category and year.

    Excludes reviews without a parseable year and products without a category.
    """
    rating = to_nullable_double("overall")
    product_year_totals = (
        parse_reviews(read_table(spark, inputs, "reviews"))
        .groupBy("asin", "review_year")
        .agg(
            count("*").alias("n"),
            F.sum(rating).alias("rating_sum"),
            count(rating).alias("rating_count"),
            F.sum(to_nullable_double("helpful_votes")).alias("helpful_votes"),
            F.sum(to_nullable_double("total_votes")).alias("total_votes"),
        )
    )
    return (
        product_year_totals.join(
            flatten_products(read_table(spark, inputs, "products")), "asin"
        )
        .dropna(subset=["category", "review_year"])
        .groupBy("category", "review_year")
        .agg(
            F.sum("n").alias("n_reviews"),
            try_divide(F.sum("rating_sum"), F.sum("rating_count")).alias("mean_rating"),
            try_divide(F.sum("helpful_votes"), F.sum("total_votes")).alias(
                "helpful_share"
            ),
        )
    )


def reviewer_reach_approx(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count each category's reviews and reviewed products, and estimate its distinct reviewers.

    HyperLogLog sketches of reviewer IDs are built per product and merged per category, which
    avoids shuffling or joining individual reviews.
    """
    product_sketches = (
        read_table(spark, inputs, "reviews")
        .groupBy("asin")
        .agg(
            count("*").alias("n"), distinct_sketch(col("reviewer_id")).alias("authors")
        )
    )
    return (
        flatten_products(read_table(spark, inputs, "products"))
        .filter(col("category").isNotNull())
        .join(product_sketches, "asin")
        .groupBy("category")
        .agg(
            F.sum("n").alias("n_reviews"),
            estimate_distinct_count(hll_union_agg("authors")).alias("n_reviewers"),
            count("*").alias("n_products"),
        )
    )


def _read_keys_with_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    reviews = read_table(spark, inputs, "reviews")
    return with_ratings(read_validated_products(spark, inputs).select("asin"), reviews)


def _read_products_with_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    reviews = read_table(spark, inputs, "reviews")
    return with_ratings(
        flatten_products(read_table(spark, inputs, "products")), reviews
    )

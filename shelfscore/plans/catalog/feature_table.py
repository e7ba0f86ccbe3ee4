"""Build the product feature table and train a rating model from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, var_pop

from shelfscore.errors import DataError
from shelfscore.functions.nested import related_count
from shelfscore.functions.numbers import fill_missing, squared_error
from shelfscore.operators import trees
from shelfscore.operators.encoding import (
    FeatureLayout,
    count_levels,
    build_indicator_features,
    numeric_feature,
)
from shelfscore.operators.impute import column_means
from shelfscore.operators.splits import bernoulli_sample_mask
from shelfscore.plans.catalog.also_viewed import LINK_COLUMNS, aggregate_link_prices
from shelfscore.plans.catalog.imputation import title_or_unknown
from shelfscore.plans.catalog.products import (
    FLAT_COLUMNS,
    flatten_products,
    read_validated_products,
)
from shelfscore.plans.catalog.rating_examples import SPLIT_SEED, VALIDATION_SHARE
from shelfscore.plans.catalog.rating_trees import FIRST_PARTITION_ROWS, TREE_DEPTH
from shelfscore.plans.catalog.ratings import (
    RATING_COLUMNS,
    ratings_by_product,
    with_ratings,
)
from shelfscore.session import (
    checkpointed,
    run_concurrently,
    repartition_deterministically,
)
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

_NUMERIC_FEATURES = ("price", "bestSalesRank", "countAlsoViewed")


def product_feature_table(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write one feature row per product: category, rank, ratings, linked prices, imputed values."""
    products_df = read_validated_products(spark, inputs)
    mean_price = column_means(products_df, ["price"])["price"].value
    attributes_df = flatten_products(products_df).select(
        "asin",
        *FLAT_COLUMNS,
        fill_missing("price", mean_price).alias("meanImputedPrice"),
        title_or_unknown(),
    )
    features_df = (
        with_ratings(attributes_df, read_table(spark, inputs, "reviews"))
        .join(aggregate_link_prices(products_df), "asin")
        .select(
            "asin",
            *FLAT_COLUMNS,
            *RATING_COLUMNS,
            *LINK_COLUMNS,
            *attributes_df.columns[-2:],
        )
    )
    return ResultFolder.of(spark, inputs, result_dir).write_table(
        "product_feature_table", features_df
    )


def review_rating_model(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Train a review rating model on product attributes and evaluate it on held-out products.

    All reviews of a product have the same features, so the tree is fitted on one row per product:
    its mean rating, weighted by its rating count. This ranks splits exactly as training on
    individual reviews would. Saves ``review_rating_tree`` and its ``review_rating_layout``.
    """
    result_folder = ResultFolder.of(spark, inputs, result_dir)
    attributes_df = (
        flatten_products(read_validated_products(spark, inputs))
        .withColumn("countAlsoViewed", related_count(col("related")))
        .select("asin", "category", *_NUMERIC_FEATURES)
    )
    ratings_df = ratings_by_product(
        read_table(spark, inputs, "reviews"), var_pop("overall").alias("variance")
    )
    is_test = bernoulli_sample_mask("asin", VALIDATION_SHARE, SPLIT_SEED)
    n_ratings = col("countRating")
    layout, rated_df = run_concurrently(
        spark,
        lambda: _fit_layout(attributes_df),
        lambda: checkpointed(attributes_df.join(ratings_df, "asin")),
    )
    n_train = rated_df.filter(~is_test).count()
    if n_train == 0 or not layout.features:
        raise DataError("there is no rated product with attributes to learn from")

    train_df = repartition_deterministically(
        rated_df.filter(~is_test), "asin", n_train, FIRST_PARTITION_ROWS
    )
    model = trees.fit_regression_tree(
        train_df.withColumn("features", layout.vector()),
        "meanRating",
        TREE_DEPTH,
        "countRating",
    )
    scored_df = trees.predict(
        model, rated_df.withColumn("features", layout.vector()), "prediction"
    )
    product_mse = col("variance") + squared_error(col("meanRating"), col("prediction"))
    rmse_df = scored_df.filter(is_test).agg(
        sqrt(F.sum(n_ratings * product_mse) / F.sum(n_ratings))
    )
    (test_rmse,), *_ = run_concurrently(
        spark,
        rmse_df.first,
        lambda: result_folder.write_model("review_rating_tree", model),
        lambda: result_folder.write_document(
            "review_rating_layout", layout.to_document()
        ),
    )
    return scored_df.select(
        "asin",
        "countRating",
        "meanRating",
        is_test.alias("is_test"),
        "prediction",
        lit(test_rmse).cast("double").alias("test_rmse"),
    )


def _fit_layout(attributes_df: DataFrame) -> FeatureLayout:
    means = column_means(attributes_df, _NUMERIC_FEATURES)
    numeric_features = [
        numeric_feature(name, *mean) for name, mean in means.items() if mean.n
    ]
    category_counts = count_levels(attributes_df, ["category"])["category"]
    return FeatureLayout(
        (*numeric_features, *build_indicator_features("category", category_counts))
    )

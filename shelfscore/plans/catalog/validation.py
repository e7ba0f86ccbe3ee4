"""Data quality checks that count the rows violating the catalogue jobs' assumptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfscore.functions.nested import first_category, get_related_items
from shelfscore.functions.numbers import to_nullable_double
from shelfscore.functions.text import review_year, vote_pair
from shelfscore.operators.joins import find_hot_keys, salted_join
from shelfscore.session import run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

RuleCounts = list[tuple[str, int, int]]


def catalog_validation(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Validate reviews and products against eleven rules and save the failure count per rule.

    A row may fail several rules. A missing column or an incorrect column type fails the job.
    """
    reviews = read_table(spark, inputs, "reviews")
    products = read_table(spark, inputs, "products")
    review_counts, product_counts = run_concurrently(
        spark,
        lambda: check_reviews(reviews, products),
        lambda: check_products(products),
    )
    counts = review_counts + product_counts
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "catalog_validation",
        {
            rule: {"n_checked": checked, "n_failed": failed}
            for rule, checked, failed in counts
        },
    )
    return create_local_frame(
        spark, counts, "rule string, n_checked bigint, n_failed bigint"
    )


def check_reviews(reviews: DataFrame, products: DataFrame) -> RuleCounts:
    """Count missing reviewers and ratings, malformed fields, duplicates and unknown products."""
    violations = {
        "no_reviewer": col("reviewer_id").isNull(),
        "no_rating": to_nullable_double("overall").isNull(),
        "bad_votes": vote_pair(col("helpful")).isNull(),
        "bad_year": review_year(col("review_time")).isNull(),
    }
    # Detect duplicates with a 128-bit hash of the whole row to avoid shuffling review text.
    # The probability of any collision among a trillion reviews is below 1e-14.
    hash_inputs = [*reviews.columns, *[isnull(name) for name in reviews.columns]]
    row_hashes = {
        f"digest_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (0, 1)
    }
    n_copies = col("copies")
    per_product = (
        reviews.withColumns(row_hashes | violations)
        .groupBy("asin", *row_hashes, *violations)
        .agg(F.count("*").alias("copies"))
        .groupBy("asin")
        .agg(
            F.sum(n_copies).alias("rows"),
            F.sum(n_copies - 1).alias("repeated_review"),
            *[F.sum(when(col(rule), n_copies)).alias(rule) for rule in violations],
        )
    )
    product_keys = products.select("asin", lit(True).alias("is_known")).distinct()
    failure_counts = {
        **{rule: col(rule) for rule in (*violations, "repeated_review")},
        "unknown_product": when(col("is_known").isNull(), col("rows")),
    }
    return _collect_rule_counts(
        per_product.join(product_keys, "asin", "left"), failure_counts
    )


def check_products(products: DataFrame) -> RuleCounts:
    """Count rows with invalid keys, missing categories, prices or titles, and dangling links."""
    violations = {
        "no_category": first_category(col("categories")).isNull(),
        "no_price": to_nullable_double("price").isNull(),
        "no_title": col("title").isNull(),
    }
    per_key = products.groupBy("asin").agg(
        F.count("*").alias("rows"),
        *[count_if(cond).alias(rule) for rule, cond in violations.items()],
    )
    failure_counts = {
        "bad_key": when(col("asin").isNull() | (col("rows") > 1), col("rows")),
        **{rule: col(rule) for rule in (*violations, "dangling_link")},
    }
    return _collect_rule_counts(
        per_key.unionByName(_find_dangling_links(products), allowMissingColumns=True),
        failure_counts,
    )


def _find_dangling_links(products: DataFrame) -> DataFrame:
    """Count rows with a null or unknown link, distinguishing duplicate keys by their link lists."""
    targets = get_related_items(col("related"))
    links = products.select(
        struct("asin", xxhash64(targets, size(targets))).alias("owner"),
        targets.alias("targets"),
    ).select("owner", posexplode("targets").alias("place", "target"))
    product_keys = products.select(
        col("asin").alias("target"), lit(True).alias("is_known")
    ).distinct()
    hot_keys = find_hot_keys(links, "target")
    n_rows = count_if(col("place") == 0)
    has_dangling_link = bool_or(col("is_known").isNull())
    return (
        salted_join(
            links, product_keys, "target", "left", hot=hot_keys, spread_by="owner"
        )
        .groupBy("owner")
        .agg(when(has_dangling_link, n_rows).alias("dangling_link"))
        .drop("owner")
    )


def _collect_rule_counts(
    partial_counts: DataFrame, failure_counts: Mapping[str, Column]
) -> RuleCounts:
    sums = [
        zeroifnull(F.sum(count)) for count in (col("rows"), *failure_counts.values())
    ]
    n_checked, *n_failed = partial_counts.agg(*sums).first()
    return [(rule, n_checked, n) for rule, n in zip(failure_counts, n_failed)]

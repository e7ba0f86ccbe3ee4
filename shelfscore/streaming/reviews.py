"""Streaming jobs for product reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from shelfscore.plans.catalog.profiles import (
    build_profiles,
    aggregate_by_reviewer,
    reviewer_totals_table,
)
from shelfscore.plans.catalog.ratings import ratings_by_product
from shelfscore.session import run_concurrently
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.review_export import (
    parse_valid_reviews,
    select_rejected_lines,
    stream_export,
)
from shelfscore.sources.tables import Inputs, read_table, stream_table
from shelfscore.streaming.sinks import (
    FILES_PER_BATCH,
    append_available,
    upsert_available,
)


def review_csv_ingest_stream(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest export lines into a typed table, quarantine malformed ones and return per-file totals.

    Appends to ``ingested_reviews`` and ``ingested_reviews_quarantine``. Counts and rating sums are
    computed from these tables, so they can be reconciled with the source system's totals.
    """
    results = ResultFolder.for_run(spark, result_dir)
    df = stream_export(spark, inputs, files_per_batch)
    valid_df, quarantine_df = run_concurrently(
        spark,
        lambda: append_available(parse_valid_reviews(df), results, "ingested_reviews"),
        lambda: append_available(
            select_rejected_lines(df), results, "ingested_reviews_quarantine"
        ),
    )
    return (
        valid_df.unionByName(quarantine_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(col("rejected_line").isNull()).alias("n_accepted"),
            count("rejected_line").alias("n_rejected"),
            count("overall").alias("n_rated"),
            zeroifnull(F.sum("overall")).alias("sum_overall"),
        )
    )


def reviewer_profiles_stream(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each reviewer's profile in ``live_reviewer_profiles``."""
    results = ResultFolder.for_run(spark, result_dir)
    name = "live_reviewer_profiles"
    totals_df = aggregate_by_reviewer(
        stream_table(spark, inputs, "reviews", files_per_batch)
    )
    table = reviewer_totals_table(spark, results.path(name))
    return build_profiles(upsert_available(totals_df, results, name, table))


def product_ratings_stream(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each product's mean rating and rating count in ``live_product_ratings``.

    The table also aggregates keys missing from the catalog, which is joined only at read time.
    A product added to the catalog later therefore still includes all of its earlier reviews.
    """
    results = ResultFolder.for_run(spark, result_dir)
    name = "live_product_ratings"
    catalog_df = read_table(spark, inputs, "products").select("asin")
    ratings_df = ratings_by_product(
        stream_table(spark, inputs, "reviews", files_per_batch)
    )
    schema = "asin string, meanRating double, countRating bigint"
    table = KeyedTable(spark, results.path(name), schema, ("asin",))
    return catalog_df.join(
        upsert_available(ratings_df, results, name, table), "asin", "left"
    )

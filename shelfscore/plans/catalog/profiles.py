"""Reviewer profiles aggregated from product reviews.

Profiles are derived from mergeable aggregates. The batch job, the incremental merge and the
streaming job therefore share one definition, and reviewers with very many reviews are partially
aggregated before the shuffle, which limits skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide, try_sum, when

from shelfscore.functions.numbers import to_nullable_double, round_half_even
from shelfscore.functions.text import review_year, vote_pair
from shelfscore.operators.profile import describe_approximately
from shelfscore.session import create_local_frame
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.review_export import parse_valid_reviews, read_export
from shelfscore.sources.tables import Inputs, read_table

MEASURES = (
    "number_products_rated",
    "avg_ratings",
    "reviewing_since",
    "helpful_votes",
    "total_votes",
)
START_OF_2024 = 1_704_067_200

# Maps each summary statistic to its label in the saved report.
_STATISTIC_LABELS = {
    "count": "count",
    "mean": "mean",
    "std": "std",
    "min": "min",
    "p25": "25%",
    "p50": "50%",
    "p75": "75%",
    "max": "max",
}
_VOTE_COLUMNS = ("helpful_votes", "total_votes")
_TOTALS_SCHEMA = (
    "reviewer_id string, number_products_rated bigint, rating_sum double, rating_count bigint, "
    "reviewing_since bigint, helpful_votes bigint, total_votes bigint, vote_pairs bigint"
)


def parse_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``helpful_votes``, ``total_votes`` and ``review_year``; malformed text yields null."""
    return reviews.withColumn("_votes", vote_pair(col("helpful"))).select(
        *reviews.columns,
        "_votes.*",
        review_year(col("review_time")).alias("review_year"),
    )


def aggregate_by_reviewer(reviews: DataFrame) -> DataFrame:
    """Aggregate batch or streaming reviews into totals for each non-null ``reviewer_id``.

    A vote total that overflows 64 bits becomes null, so one bad record cannot fail every retry.
    """
    rating = to_nullable_double("overall")
    return (
        parse_reviews(reviews.filter(col("reviewer_id").isNotNull()))
        .groupBy("reviewer_id")
        .agg(
            count("*").alias("number_products_rated"),
            F.sum(rating).alias("rating_sum"),
            count(rating).alias("rating_count"),
            F.min("review_year").alias("reviewing_since"),
            *[try_sum(name).alias(name) for name in _VOTE_COLUMNS],
            count("total_votes").alias("vote_pairs"),
        )
    )


def build_profiles(totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the five measures from reviewer totals. A measure with no values is null, not 0."""
    with_average = totals.withColumn(
        "avg_ratings", try_divide("rating_sum", "rating_count")
    )
    return with_average.select("reviewer_id", *MEASURES, *extra_columns)


def reviewer_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the reviewer totals table maintained by the streaming job."""
    return KeyedTable(spark, path, _TOTALS_SCHEMA, ("reviewer_id",))


def merged_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a reviewer totals table that also tracks each row's last merge action and batch."""
    schema = f"{_TOTALS_SCHEMA}, merge_action string, merged_batch string"
    return KeyedTable(spark, path, schema, ("reviewer_id",))


def merge_reviews(table: KeyedTable, reviews: DataFrame, batch_id: str) -> DataFrame:
    """Merge a batch of reviews into a ``merged_totals_table`` and return all its profiles.

    Reads only the table and the batch, and upserts only changed rows. The merge is idempotent
    for a given ``batch_id``. ``merge_action`` is ``inserted``, ``updated`` or ``kept``.
    """
    batch_totals = aggregate_by_reviewer(reviews)
    existing_totals = table.rows_for(batch_totals).select(*batch_totals.columns)
    sum_columns = ("number_products_rated", "rating_sum", "rating_count", "vote_pairs")

    def sum_votes(name: str) -> Column:
        has_overflowed = col(name).isNull() & (col("vote_pairs") > 0)
        return when(~bool_or(has_overflowed), try_sum(name)).alias(name)

    updates = (
        existing_totals.unionByName(batch_totals)
        .groupBy("reviewer_id")
        .agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            *map(sum_votes, _VOTE_COLUMNS),
            F.min("reviewing_since").alias("reviewing_since"),
            when(count("*") == 1, "inserted")
            .otherwise("updated")
            .alias("merge_action"),
            lit(batch_id).alias("merged_batch"),
        )
    )
    table.upsert(updates, batch_id)
    action = when(col("merged_batch") == batch_id, col("merge_action")).otherwise(
        "kept"
    )
    return build_profiles(
        table.read().withColumn("merge_action", action), "merge_action"
    )


def review_votes_and_years(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse the vote counts and year from each review's text fields."""
    parsed = parse_reviews(read_table(spark, inputs, "reviews"))
    return parsed.select(
        "reviewer_id", "asin", "helpful_votes", "total_votes", "review_year"
    )


def reviewer_profiles(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write each reviewer's review count, mean rating, first review year and vote totals.

    ``number_products_rated`` counts reviews, so a product that is reviewed twice counts twice.
    """
    profiles = build_profiles(
        aggregate_by_reviewer(read_table(spark, inputs, "reviews"))
    )
    return ResultFolder.of(spark, inputs, result_dir).write_table(
        "reviewer_profiles", profiles
    )


def reviewer_profile_report(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Build reviewer profiles from the export and compute summary statistics for each measure.

    Statistics are rounded to two decimals and quartiles are approximate. They are saved as
    ``task_0``, one JSON object of the form ``{measure: {statistic: value}}``.
    """
    profiles = build_profiles(
        aggregate_by_reviewer(parse_valid_reviews(read_export(spark, inputs)))
    )
    stats = describe_approximately(profiles, MEASURES).select(
        col("column_name").alias("measure"),
        "count",
        *[
            round_half_even(col(name)).alias(name)
            for name in _STATISTIC_LABELS
            if name != "count"
        ],
    )
    rows = sorted(stats.collect(), key=lambda row: MEASURES.index(row.measure))
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "task_0",
        {
            row.measure: {label: row[name] for name, label in _STATISTIC_LABELS.items()}
            for row in rows
        },
    )
    return create_local_frame(spark, rows, stats.schema.toDDL())


def reviewer_profiles_merge(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    cutoff: int = START_OF_2024,
) -> DataFrame:
    """Write profiles for the reviews before ``cutoff``, then merge the rest as a second batch.

    Reviews with a null timestamp go in the second batch. Each batch commits atomically, and an
    interrupted run can be resumed by passing the same ``result_dir``.
    """
    results = ResultFolder.for_run(spark, result_dir)
    table = merged_totals_table(spark, results.path("merged_reviewer_profiles"))
    reviews = read_table(spark, inputs, "reviews")
    timestamp = col("unix_review_time")
    merge_reviews(table, reviews.filter(timestamp < cutoff), f"before-{cutoff}")
    return merge_reviews(
        table,
        reviews.filter(timestamp.isNull() | (timestamp >= cutoff)),
        f"from-{cutoff}",
    )

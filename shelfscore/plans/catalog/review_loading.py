"""Load the review CSV export into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from shelfscore.functions.csv_text import unquote, value_class
from shelfscore.operators.columns import column_name_at, stack
from shelfscore.session import run_concurrently
from shelfscore.sources import review_export
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

_VALUE_CLASSES = ("empty", "integer", "decimal", "other")


def review_csv_load(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Load the review export into a typed table and quarantine malformed lines.

    Writes ``exported_reviews`` and ``exported_reviews_quarantine``. Returns their union so that
    every line is accounted for: each row has either its review columns or ``rejected_line`` set.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    lines = review_export.read_export(spark, inputs)
    valid_df = review_export.parse_valid_reviews(lines)
    rejected_df = review_export.select_rejected_lines(lines)
    reviews_df, quarantine_df = run_concurrently(
        spark,
        lambda: results.write_table("exported_reviews", valid_df),
        lambda: results.write_table("exported_reviews_quarantine", rejected_df),
    )
    return reviews_df.unionByName(quarantine_df, allowMissingColumns=True)


def review_csv_load_by_header(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Load review CSV files with differing schemas into the typed table ``reviews_by_header``.

    Columns are resolved by name from each file's header, extra columns are ignored, and
    quoted fields may span lines. Every row keeps the ``header`` of its source file.
    """
    reviews = review_export.read_export_by_header(spark, inputs)
    return ResultFolder.of(spark, inputs, result_dir).write_table(
        "reviews_by_header", reviews
    )


def review_csv_column_types(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer the type of each export column from all well-formed lines.

    The counts of empty, integer, decimal and other values show why a column is not numeric:
    a single rating spelled ``five`` makes it a string column.
    """
    records = review_export.split_records(review_export.read_export(spark, inputs))
    value_classes = stack(records, col("fields")).select(
        "position", value_class(unquote(col("value"))).alias("class")
    )
    header_indices = spark.range(len(review_export.HEADER_FIELDS), numPartitions=1)
    all_positions = header_indices.select(col("id").cast("int").alias("position"))
    is_string = (col("n_other") > 0) | (col("n_integer") + col("n_decimal") == 0)
    inferred_type = (
        when(is_string, "string")
        .when(col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return (
        value_classes.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            *[
                count_if(col("class") == name).alias(f"n_{name}")
                for name in _VALUE_CLASSES
            ]
        )
        .select(
            "position",
            column_name_at(review_export.HEADER_FIELDS).alias("column_name"),
            *[f"n_{name}" for name in _VALUE_CLASSES],
            inferred_type.alias("inferred_type"),
        )
    )

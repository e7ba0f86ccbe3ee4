"""Read the review export from CSV files or a Parquet table of raw CSV lines.

An input directory supplies ``review_csv.parquet`` or, failing that, files under ``review_csv/``.
An explicit table location is read as CSV unless it ends in ``.parquet``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, get

from shelfscore.errors import DataError
from shelfscore.functions import csv_text
from shelfscore.sources import files, headed_csv, tables
from shelfscore.sources.schemas import DECLARED_COLUMNS
from shelfscore.sources.tables import Inputs

EXPORT_TABLE = "review_csv"

# The header row of an export file. Its fields map to the review table's columns by position.
HEADER = "reviewerID,asin,reviewerName,helpful,reviewText,overall,summary,unixReviewTime,reviewTime"
HEADER_FIELDS = tuple(HEADER.split(","))

_PARSERS = {
    "string": lambda text: text,
    "double": csv_text.parse_double,
    "bigint": csv_text.parse_bigint,
}


def export_location(spark: SparkSession, inputs: Inputs) -> str:
    """Resolve the path of the review export."""
    location = tables.get_table_location(inputs, EXPORT_TABLE)
    if isinstance(inputs, Mapping) or files.exists(spark, location):
        return location.rstrip("/")
    return files.child_path(str(inputs), EXPORT_TABLE)


def read_export(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the export as ``file_name`` and ``line_text``, skipping headers and empty lines."""
    csv_location = _validated_csv_location(spark, inputs)
    if csv_location:
        lines_df = tables.read_lines(spark, csv_location)
        if lines_df.isEmpty():
            raise DataError(f"{EXPORT_TABLE}: there is no data file in {csv_location}")
        return _filter_data_lines(lines_df)
    return _filter_data_lines(tables.read_table(spark, inputs, EXPORT_TABLE))


def stream_export(
    spark: SparkSession, inputs: Inputs, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the export as ``file_name`` and ``line_text``, skipping headers and empty lines."""
    csv_location = _validated_csv_location(spark, inputs)
    if csv_location:
        return _filter_data_lines(
            tables.stream_lines(spark, csv_location, files_per_batch)
        )
    return _filter_data_lines(
        tables.stream_table(spark, inputs, EXPORT_TABLE, files_per_batch)
    )


def read_export_by_header(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read CSV files with any column order, returning ``header`` and typed review columns."""
    records_df = headed_csv.read_by_header(
        spark, export_location(spark, inputs), HEADER_FIELDS
    )
    columns = zip(HEADER_FIELDS, DECLARED_COLUMNS["reviews"].items())
    typed_cols = [
        _PARSERS[dtype](col(field)).alias(name) for field, (name, dtype) in columns
    ]
    return records_df.select("header", *typed_cols)


def split_records(df: DataFrame) -> DataFrame:
    """Split well-formed lines, returning ``file_name`` and the raw ``fields``."""
    # Spark would inline a plain projection into downstream filters and split each line repeatedly.
    # Wrapping it in a generator acts as an optimizer barrier.
    fields = explode(array(csv_text.split_raw_fields(col("line_text"))))
    return df.filter(_is_valid_record()).select("file_name", fields.alias("fields"))


def parse_valid_reviews(df: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed reviews. Empty fields and invalid numbers become null."""
    columns = DECLARED_COLUMNS["reviews"]
    text_cols = [
        csv_text.unquote(get("fields", i)).alias(name) for i, name in enumerate(columns)
    ]
    typed_cols = [
        _PARSERS[dtype](col(name)).alias(name) for name, dtype in columns.items()
    ]
    return (
        split_records(df)
        .select("file_name", *text_cols)
        .select("file_name", *typed_cols)
    )


def select_rejected_lines(df: DataFrame) -> DataFrame:
    """Return malformed lines, unchanged, as ``file_name`` and ``rejected_line``."""
    return df.filter(~_is_valid_record()).select(
        "file_name", col("line_text").alias("rejected_line")
    )


def _is_valid_record() -> Column:
    return csv_text.is_valid_record(col("line_text"), len(HEADER_FIELDS))


def _filter_data_lines(df: DataFrame) -> DataFrame:
    return df.filter(~col("line_text").isin("", HEADER))


def _validated_csv_location(spark: SparkSession, inputs: Inputs) -> str | None:
    """Validate all headers and return the CSV location, or None for DataFrame or Parquet input."""
    if tables.get_input_frame(inputs, EXPORT_TABLE) is not None:
        return None
    location = export_location(spark, inputs)
    if location.endswith(".parquet"):
        return None
    mismatch = (
        headed_csv.read_first_lines(spark, location)
        .filter(col("line") != HEADER)
        .first()
    )
    if mismatch is not None:
        raise DataError(f"{mismatch.path} must start with the header {HEADER}")
    return location

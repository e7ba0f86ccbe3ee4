"""Batch and streaming readers for the input tables, with schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfscore.errors import DataError
from shelfscore.functions.numbers import named
from shelfscore.sources import files
from shelfscore.sources.schemas import (
    DECLARED_COLUMNS,
    OPEN_SCHEMA_TABLES,
    declared_schema,
)

# A directory containing ``<table>.parquet`` for each table, or a mapping from table name to path
# or DataFrame. DataFrames may come from any source, but streaming jobs need streaming DataFrames.
Inputs = str | Mapping[str, str | DataFrame]


def get_input_frame(inputs: Inputs, table: str) -> DataFrame | None:
    """Return the DataFrame supplied for ``table``, or None if there is none."""
    source = inputs.get(table) if isinstance(inputs, Mapping) else None
    return source if isinstance(source, DataFrame) else None


def get_table_location(inputs: Inputs, table: str) -> str:
    """Resolve the path of ``table``."""
    if not isinstance(inputs, Mapping):
        return files.child_path(str(inputs), f"{table}.parquet")
    if table not in inputs:
        raise DataError(f"no location is given for the table {table}")
    return str(inputs[table])


def validate_schema(
    spark: SparkSession, inputs: Inputs, table: str, may_be_empty: bool = False
) -> StructType:
    """Validate ``table`` against its declared schema and return the schema to read it with.

    Without this check, Spark would read missing columns as nulls and jobs would silently produce
    wrong results. Open-schema tables also keep their extra columns, in source order. A directory
    with no data files is an error unless ``may_be_empty`` is set, as for a stream awaiting input.
    """
    expected = declared_schema(table)
    actual = _stored_schema(spark, inputs, table)
    if actual is None:
        if may_be_empty:
            return expected
        raise DataError(
            f"{table}: there is no data file in {get_table_location(inputs, table)}"
        )
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in DECLARED_COLUMNS[table].items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise DataError(f"{table}: {'; '.join(mismatches)}")
    if table not in OPEN_SCHEMA_TABLES:
        return expected
    return StructType(
        [expected[f.name] if f.name in expected.names else f for f in actual]
    )


def read_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    schema = validate_schema(spark, inputs, table)
    df = get_input_frame(inputs, table)
    if df is not None:
        return df.select(*map(named, schema.names))
    return spark.read.schema(schema).parquet(get_table_location(inputs, table))


def stream_table(
    spark: SparkSession, inputs: Inputs, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, with its declared schema."""
    if get_input_frame(inputs, table) is not None:
        return read_table(spark, inputs, table)
    schema = validate_schema(spark, inputs, table, may_be_empty=True)
    reader = _stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(_to_stream_path(spark, get_table_location(inputs, table)))


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files as ``file_name`` and ``line_text``. Large files are split between tasks."""
    return _with_file_names(spark.read.text(location))


def stream_lines(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read text files as a stream of ``file_name`` and ``line_text``."""
    reader = _stream_reader(spark, files_per_batch)
    return _with_file_names(reader.text(_to_stream_path(spark, location)))


def _stored_schema(
    spark: SparkSession, inputs: Inputs, table: str
) -> StructType | None:
    """Return the schema of the input DataFrame or of one data file, or None if no files exist."""
    df = get_input_frame(inputs, table)
    if df is not None:
        return df.schema
    try:
        return spark.read.parquet(get_table_location(inputs, table)).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _with_file_names(df: DataFrame) -> DataFrame:
    # Spark URI-encodes the name but leaves "+" literal. Escape it so it isn't decoded as a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return df.select(file_name.alias("file_name"), col("value").alias("line_text"))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or glob."""
    if not files.is_file(spark, location):
        return location
    parent, sep, file_name = location.rpartition("/")
    return f"{parent}{sep}{{{file_name}}}"

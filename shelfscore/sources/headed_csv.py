"""Read CSV files, resolving columns by name from each file's header.

Quoted fields may span lines. Multiline CSV is not splittable, so each file is read by one task.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, monotonically_increasing_id

from shelfscore.errors import DataError
from shelfscore.session import create_local_frame
from shelfscore.sources import files

# Opening files in remote storage is I/O-bound, so they are opened concurrently.
_MAX_CONCURRENT_READS = 32
# Spark's own estimate of how many bytes can be scanned for the cost of opening one file.
_OPEN_COST_BYTES = 4 * 2**20


def read_first_lines(
    spark: SparkSession, location: str, line_sep: str | None = None
) -> DataFrame:
    """Return the ``path`` and first ``line`` of every non-empty file.

    A Spark scan cannot stop after one line, so the driver reads each first line directly. With many
    small files, it falls back to a scan to distribute the cost of opening them across tasks.
    """
    lines_df = spark.read.text(location, lineSep=line_sep)
    n_files, n_bytes = files.file_count_and_size(lines_df)
    if n_files <= max(_MAX_CONCURRENT_READS, n_bytes / _OPEN_COST_BYTES):
        # On a corrupt file, fall back to the scan, which fails or skips it per the session config.
        with suppress(Py4JJavaError, PySparkException):
            return _open_for_first_lines(spark, location, line_sep)
    numbered_df = lines_df.filter(col("_metadata.file_block_start") == 0).select(
        col("_metadata.file_path").alias("path"),
        "value",
        monotonically_increasing_id().alias("number"),
    )
    return numbered_df.groupBy("path").agg(min_by("value", "number").alias("line"))


def read_by_header(
    spark: SparkSession, location: str, column_names: Sequence[str]
) -> DataFrame:
    """Read the requested columns as strings, along with each record's file ``header`` line.

    Empty fields become null and extra columns are ignored. The job fails if a requested column is
    missing or duplicated in a header, or if a record's field count differs from its header's.
    """
    # Group the paths from Spark's file listing by header line.
    groups = defaultdict(list)
    for path, line in read_first_lines(spark, location, "\n").collect():
        groups[line].append(path)
    dfs = [
        _read_header_group(spark, line, paths, column_names)
        for line, paths in groups.items()
    ]
    if not dfs:
        raise DataError(f"there is no CSV file in {location}")
    return reduce(DataFrame.unionByName, dfs)


def _open_for_first_lines(
    spark: SparkSession, location: str, line_sep: str | None
) -> DataFrame:
    # binaryFile lists the same files as a scan, and opens none unless content is selected.
    listing_df = spark.read.format("binaryFile").load(location)
    sizes = dict(
        listing_df.select("_metadata.file_path", "_metadata.file_size").collect()
    )
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_READS) as pool:
        lines = pool.map(
            files.first_line_reader(spark, line_sep), sizes, sizes.values()
        )
    return create_local_frame(
        spark, zip(sizes, lines), "path string, line string"
    ).dropna()


def _read_header_group(
    spark: SparkSession,
    raw_header: str,
    paths: Sequence[str],
    column_names: Sequence[str],
) -> DataFrame:
    header = raw_header.removesuffix("\r")
    fields = next(csv.reader([header]))
    for name in column_names:
        if fields.count(name) != 1:
            raise DataError(
                f"the header of {paths[0]} has {name} {fields.count(name)} times"
            )
    records_df = spark.read.csv(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths],
        ", ".join(f"field_{i} string" for i in range(len(fields))),
        header=True,
        escape='"',
        multiLine=True,
        # An explicit separator stops the parser from normalizing line breaks inside quotes.
        lineSep=raw_header[len(header) :] + "\n",
        mode="FAILFAST",
    )
    columns = [col(f"field_{fields.index(name)}").alias(name) for name in column_names]
    return records_df.select(lit(header).alias("header"), *columns)

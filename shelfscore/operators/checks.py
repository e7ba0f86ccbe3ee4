"""Data validation checks that fail a job before it produces incorrect results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, desc

from shelfscore.errors import DataError


def require_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``df`` if ``key`` is unique and non-null; otherwise raise ``DataError``."""
    counts = df.groupBy(key).agg(count("*").alias("_copies"))
    violations = counts.filter(col(key).isNull() | (col("_copies") > 1))
    violation = violations.orderBy(desc("_copies")).first()
    if violation is None:
        return df
    if violation[key] is None:
        raise DataError(f"the key {key} is null in {violation['_copies']} rows")
    raise DataError(
        f"the key {key} is repeated: {violation[key]!r} has {violation['_copies']} rows"
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect fitted state whose size depends on the data, failing if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise DataError(f"there are more than {max_rows} {description}")
    return rows

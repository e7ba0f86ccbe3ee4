"""Limit the memory that Python workers use outside the executor's JVM heap."""

from __future__ import annotations

import ctypes
import platform

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Spark's defaults suit short rows. With documents, a batch can reach tens of megabytes, and
    every task holds several copies of it off-heap.
    """
    spark.conf.set(
        BATCH_BYTES_SETTING, spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    )


def release_unused_memory() -> None:
    """Return freed memory to the OS, because Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)

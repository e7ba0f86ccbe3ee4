"""SparkSession setup and shared execution helpers."""

from __future__ import annotations

import math
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Default limit on the number of independent steps that run concurrently.
MAX_CONCURRENT_STEPS = 4

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every expression slows down building wide feature vectors.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# The streaming queries never evict keys, so their state must be stored on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# At this many rows per core, a scan alone produces enough tasks to saturate the cluster.
_SATURATION_ROWS_PER_CORE = 2_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with project defaults. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("shelfscore")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in _STATE_STORE_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    Set ``spark.checkpoint.dir`` on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscore-"))
    return sc.getCheckpointDir()


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so its rows and partitioning stay stable."""
    spark = frame.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    # toDF assigns new expression IDs, avoiding ambiguous columns when joining back to the source.
    return frame.toDF(*frame.columns).checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted parameters, without launching tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def saturates_cluster(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a table with ``n_rows`` rows is large enough to use every core."""
    return n_rows >= spark.sparkContext.defaultParallelism * _SATURATION_ROWS_PER_CORE


def repartition_deterministically(
    frame: DataFrame, key: str, n_rows: int, base_partition_rows: int
) -> DataFrame:
    """Hash-partition and sort by ``key``, deriving the partition count from the row count.

    This makes seeded fits reproducible across clusters and file layouts. ``base_partition_rows`` is
    the baseline size of one partition; beyond it, partition count and size both grow with the
    square root of ``n_rows``. At least two partitions are used.
    """
    n_partitions = max(2, math.ceil(math.sqrt(n_rows / base_partition_rows)))
    return frame.repartition(n_partitions, key).sortWithinPartitions(key)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int = MAX_CONCURRENT_STEPS
) -> list:
    """Run independent steps in a thread pool so their Spark tasks can overlap.

    Returns results in submission order. If a step fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])

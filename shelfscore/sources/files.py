"""Path and directory utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfscore.session import shared_folder

_SUCCESS_MARKER = "_SUCCESS"
# Data files and commit metadata, each with an optional checksum file.
_SPARK_FILE = r"part-\d{5,}.*|_SUCCESS|_temporary|\.spark-staging-.*"
_WRITTEN_BY_SPARK = re.compile(rf"{_SPARK_FILE}|\.(?:{_SPARK_FILE})\.crc")

# Writer options that force the _SUCCESS marker even if the cluster disables it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory or glob pattern."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def committed_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories that contain a ``_SUCCESS`` marker."""
    fs, pattern = _resolve(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    markers = fs.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def find_non_spark_entry(
    spark: SparkSession, folder: str, parts: Collection[str] = ()
) -> str | None:
    """Return the relative path of the first entry in ``folder`` that is not Spark output, or None.

    Subdirectories listed in ``parts`` are allowed if they contain only Spark output.
    """
    fs, hadoop_path = _resolve(spark, folder)
    for entry in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = entry.getPath().getName()
        if name in parts and entry.isDirectory():
            if nested_entry := find_non_spark_entry(spark, child_path(folder, name)):
                return f"{name}/{nested_entry}"
        elif not _WRITTEN_BY_SPARK.fullmatch(name):
            return name
    return None


def file_count_and_size(scan_df: DataFrame) -> tuple[int, int]:
    """Return the file count and total bytes of a plain file scan, using its cached file listing."""
    return (
        len(scan_df._jdf.inputFiles()),
        scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes(),
    )


def first_line_reader(
    spark: SparkSession, line_end: str | None = None
) -> Callable[[str, int], str | None]:
    """Return a function that takes a file's URI and size and reads only its first line, if any.

    Uses Spark's text source reader, which decompresses the file and strips any byte order mark.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    context = hadoop.mapreduce.task.TaskAttemptContextImpl(
        conf, hadoop.mapreduce.TaskAttemptID()
    )
    new_reader = (
        spark._jvm.org.apache.spark.sql.execution.datasources.HadoopLineRecordReader
    )
    new_split = hadoop.mapreduce.lib.input.FileSplit
    new_path = hadoop.fs.Path
    new_uri = spark._jvm.java.net.URI

    def read_first_line(uri: str, size: int) -> str | None:
        with closing(
            new_reader(line_end.encode()) if line_end else new_reader()
        ) as reader:
            reader.initialize(new_split(new_path(new_uri(uri)), 0, size, None), context)
            return (
                reader.getCurrentValue().toString() if reader.nextKeyValue() else None
            )

    return read_first_line


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory shared by all executors and delete it on context exit."""
    folder = child_path(shared_folder(spark), f"shelfscore-scratch-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def child_path(folder: str, name: str) -> str:
    """Return the path of a direct child of ``folder``, validating ``name`` to prevent path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(f"{name!r} is not a plain folder name")
    return f"{folder.rstrip('/')}/{name}"

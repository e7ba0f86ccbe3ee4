"""Storage for job outputs: tables, summary records and fitted state."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from shelfscore.errors import DataError
from shelfscore.session import shared_folder, create_local_frame
from shelfscore.sources import files
from shelfscore.sources.tables import Inputs

# The subdirectories of a saved Spark ML model.
_MODEL_PARTS = ("data", "metadata", "treesMetadata")


@dataclass(frozen=True)
class ResultFolder:
    """Named job results, each stored in a subdirectory of ``root``.

    Rewriting a result overwrites only its subdirectory, and fails if that contains anything other
    than a previous result. A result is finished only once Spark has committed it, so an interrupted
    write is simply rerun.
    """

    spark: SparkSession
    root: str

    @classmethod
    def of(
        cls, spark: SparkSession, inputs: Inputs, root: str | None = None
    ) -> ResultFolder:
        """Open ``root``, defaulting to a shared directory keyed by a hash of ``inputs``."""
        source = dict(inputs) if isinstance(inputs, Mapping) else inputs
        digest = hashlib.sha256(
            json.dumps(source, sort_keys=True, default=_fingerprint_source).encode()
        )
        return cls._open(spark, root, f"results-{digest.hexdigest()[:16]}")

    @classmethod
    def for_run(cls, spark: SparkSession, root: str | None = None) -> ResultFolder:
        """Resume the run in ``root`` if given, otherwise start one in a new shared directory."""
        return cls._open(spark, root, f"run-{uuid.uuid4().hex}")

    @classmethod
    def _open(cls, spark: SparkSession, root: str | None, default: str) -> ResultFolder:
        return cls(
            spark, str(root) if root else f"{shared_folder(spark)}/shelfscore/{default}"
        )

    def path(self, name: str) -> str:
        """Return the path of the result ``name``."""
        return files.child_path(self.root, name)

    def is_finished(self, name: str) -> bool:
        """Return whether the result has been committed."""
        return files.is_committed(self.spark, self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back to avoid recomputation."""
        self._writer(df).parquet(self._target(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a result table, raising ``DataError`` if it has not been committed."""
        if not self.is_finished(name):
            raise DataError(f"there is no finished {name} in {self.root}")
        return self.spark.read.parquet(self.path(name))

    def write_record(self, name: str, record_df: DataFrame) -> DataFrame:
        """Write a one-row summary as a JSON object, including null fields, and read it back."""
        self._writer(record_df).json(self._target(name), ignoreNullFields=False)
        return self.spark.read.json(self.path(name), record_df.schema, mode="FAILFAST")

    def write_document(self, name: str, document: Mapping) -> None:
        """Write metrics or fitted state as a JSON object."""
        df = create_local_frame(
            self.spark, [[json.dumps(document, allow_nan=False)]], "value string"
        )
        self._writer(df).text(self._target(name))

    def read_document(self, name: str) -> dict:
        """Read a JSON record or document as a dict."""
        return json.loads(self.spark.read.text(self.path(name)).first().value)

    def write_model(self, name: str, model: MLWritable) -> str:
        """Save a model in Spark ML format and return its path."""
        model.write().overwrite().save(self._target(name, _MODEL_PARTS))
        return self.path(name)

    def records(self, names: Iterable[str]) -> DataFrame:
        """Return one row per named result, with its ``name`` and its JSON text as ``record``."""
        record_dfs = [
            self.spark.read.text(self.path(name)).select(
                lit(name).alias("name"), col("value").alias("record")
            )
            for name in names
        ]
        return reduce(DataFrame.unionByName, record_dfs)

    def _target(self, name: str, allowed_subdirs: tuple[str, ...] = ()) -> str:
        path = self.path(name)
        entry = files.find_non_spark_entry(self.spark, path, allowed_subdirs)
        if entry:
            raise FileExistsError(
                f"{path} is not replaced, because {entry} is not a result file"
            )
        return path

    @staticmethod
    def _writer(df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite").options(**files.MARK_SUCCESS)


def _fingerprint_source(source: object) -> str:
    return str(source.semanticHash() if isinstance(source, DataFrame) else source)

"""Upserts by key on plain Parquet directories."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from shelfscore.session import create_local_frame
from shelfscore.sources import files


class _Commit(NamedTuple):
    path: str
    batch: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each batch writes its changed rows to a new directory, so write cost scales with the batch
    rather than the table. Upserts are atomic and idempotent: a batch becomes visible only when
    Spark commits it, and a committed batch ID is never reapplied. Every ``snapshot_every`` batches,
    a full snapshot is written instead, starting a new generation. Only the latest generation is
    listed; batches from earlier generations are tracked with marker files.
    Files are never modified in place or deleted. Keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    snapshot_every: int = 16

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._rows(self._live()[1])

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``keys_df``."""
        return self.read().join(keys_df, list(self.keys), "left_semi")

    def upsert(self, df: DataFrame, batch_id: str | int) -> bool:
        """Upsert ``df`` (one row per key). Return False if the batch was already applied."""
        generation, commits = self._live()
        in_current_generation = any(commit.batch == str(batch_id) for commit in commits)
        if in_current_generation or files.exists(self.spark, self._marker(batch_id)):
            return False
        if len(commits) >= self.snapshot_every:
            for commit in commits:
                files.touch(self.spark, self._marker(commit.batch))
            df, generation, commits = (
                self._overlay(self._rows(commits), df),
                generation + 1,
                [],
            )
        # The UUID prevents a retry from colliding with partial output from a failed attempt.
        commit_name = f"{len(commits):06d}_{uuid.uuid4().hex[:12]}_{batch_id}"
        commit_path = files.child_path(self._folder(generation), commit_name)
        df.write.options(**files.MARK_SUCCESS).parquet(commit_path)
        return True

    def _folder(self, generation: int) -> str:
        return files.child_path(self.path, f"generation_{generation:08d}")

    def _marker(self, batch_id: str | int) -> str:
        return files.child_path(
            files.child_path(self.path, "applied"), f"batch_{batch_id}"
        )

    def _live(self) -> tuple[int, list[_Commit]]:
        """Return the latest committed generation, found by exponential search, and its commits."""

        def is_absent(generation: int) -> bool:
            return not files.exists(self.spark, self._folder(generation))

        upper_bound = 1
        while not is_absent(upper_bound):
            upper_bound *= 2
        last = max(0, bisect_left(range(upper_bound), True, key=is_absent) - 1)
        commits = self._commits(last)
        return (
            (last, commits)
            if commits or not last
            else (last - 1, self._commits(last - 1))
        )

    def _commits(self, generation: int) -> list[_Commit]:
        folder = self._folder(generation)
        names = files.committed_children(self.spark, folder)
        return [
            _Commit(files.child_path(folder, name), name.split("_", 2)[2])
            for name in names
        ]

    def _rows(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            return create_local_frame(self.spark, [], self.schema)
        snapshot, *deltas = [
            self.spark.read.schema(self.schema).parquet(c.path) for c in commits
        ]
        return self._overlay(snapshot, self._latest(deltas)) if deltas else snapshot

    def _latest(self, deltas: list[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        versioned_dfs = [
            df.withColumn("_version", lit(i)) for i, df in enumerate(deltas)
        ]
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .withColumn("_age", row_number().over(newest_first))
            .filter(col("_age") == 1)
            .drop("_version", "_age")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(updates_df, list(self.keys), "left_anti")
        return unchanged_df.unionByName(updates_df).select(*base_df.columns)

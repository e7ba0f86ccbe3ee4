"""Exactly-once sinks that write all available streaming data to a result directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfscore.session import cached
from shelfscore.sources.keyed_table import KeyedTable
from shelfscore.sources.results import ResultFolder

FILES_PER_BATCH = 1_000


def append_available(df: DataFrame, results: ResultFolder, name: str) -> DataFrame:
    """Append all available rows to the table ``name`` and return the full table.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """
    _run_available_now(
        df.writeStream.format("parquet").option("path", results.path(name)),
        results,
        name,
    )
    return results.spark.read.schema(df.schema).parquet(results.path(name))


def upsert_available(
    agg_df: DataFrame,
    results: ResultFolder,
    name: str,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert each micro-batch's updates from a streaming aggregation and return the full table.

    ``transform`` maps the updated groups to table rows. A batch replayed after a crash keeps its
    batch ID, which the table uses to skip batches it has already applied.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Aggregation state is committed only once the output is fully consumed, so materialize the
        # batch even if it was already applied or a join would skip reading it.
        with cached(batch_df):
            if batch_df.count():
                table.upsert(transform(batch_df), batch_id)

    _run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        results,
        name,
    )
    return table.read()


def _run_available_now(
    writer: DataStreamWriter, results: ResultFolder, name: str
) -> None:
    checkpoint_path = results.path(f"{name}_progress")
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

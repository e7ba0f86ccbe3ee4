"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input
tables. Every stage except the last preserves its input columns, whatever the schema. No stage
relies on ids being present or unique, so null ids and duplicate rows get no special treatment.
Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from shelfscore.llm.decontamination import drop_contaminated
from shelfscore.llm.memory import configure_arrow_batch_size
from shelfscore.llm.near_duplicates import drop_near_duplicates
from shelfscore.llm.packing import pack_documents
from shelfscore.llm.pii import fit_span_model
from shelfscore.llm.pii_examples import generate_synthetic_examples
from shelfscore.llm.queries import read_corpus_table, train_toxicity_model
from shelfscore.sources.results import ResultFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data and drop the documents it flags."""
    configure_arrow_batch_size(spark)
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each PII span with its entity type and recompute ``n_chars`` if present."""
    configure_arrow_batch_size(spark)
    redacted_df = fit_span_model(generate_synthetic_examples(docs)).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    configure_arrow_batch_size(spark)
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing the output of each to Parquet.

    Checkpoints are written to ``folder``, or to a new shared directory by default. Rerunning with
    the same ``folder`` resumes after the last completed stage.
    """
    results = ResultFolder.for_run(spark, folder)
    docs = read_corpus_table(spark, sf_dir, "documents")
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and results.is_finished(name)
        if resuming:
            docs = spark.read.parquet(results.path(name))
        else:
            docs = results.write_table(name, stage(spark, docs, sf_dir))
    return docs

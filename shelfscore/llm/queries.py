"""Queries that apply the corpus operators to stored tables, given a Spark session and inputs.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``benchmark`` (``item_id``, ``text``), ``embeddings`` (``vec_id``, ``embedding``) and
``pages`` (``page_id``, ``url``, ``html``). Large output values are replaced with their digests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    transform,
)

from shelfscore.llm import warc
from shelfscore.llm.decontamination import flag_contaminated
from shelfscore.llm.near_duplicates import cluster_near_duplicates
from shelfscore.llm.neighbours import build_index
from shelfscore.llm.packing import pack_documents
from shelfscore.llm.pii import fit_span_model
from shelfscore.llm.pii_candidates import RULE_BASED_KINDS
from shelfscore.llm.pii_examples import generate_synthetic_examples
from shelfscore.llm.quality import score_quality
from shelfscore.llm.repeats import remove_repeated_substrings
from shelfscore.llm.toxicity import ToxicityModel, fit_toxicity_model
from shelfscore.session import shared_folder
from shelfscore.sources import files
from shelfscore.sources.tables import Inputs, get_input_frame, get_table_location

# Maps each label to (number of hash folds, fold held out from training).
HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}


def read_corpus_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    df = get_input_frame(inputs, table)
    return spark.read.parquet(get_table_location(inputs, table)) if df is None else df


def packed_pieces(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_corpus_table(spark, inputs, "documents"))
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def train_toxicity_model(spark: SparkSession, inputs: Inputs) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the held-out fold."""
    documents = read_corpus_table(spark, inputs, "documents")
    return fit_toxicity_model(documents, _read_training_labels(spark, inputs, "toxic"))


def toxicity_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's toxicity probability and its significant toxic passages."""
    scored = train_toxicity_model(spark, inputs).score(
        read_corpus_table(spark, inputs, "documents")
    )
    return scored.select(
        "doc_id", _is_held_out("toxic"), "score", "predicted", "passages"
    )


def nearest_neighbours(
    spark: SparkSession, inputs: Inputs, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_every``."""
    index = build_index(read_corpus_table(spark, inputs, "embeddings"))
    queries = index.rows.filter(col("vec_id") % query_every == 0)
    n_visits, recall = index.calibrate(queries, k)
    neighbours = index.search(queries, k, n_visits)
    return neighbours.withColumns(
        {"leaf_visits": lit(n_visits), "calibrated_recall": lit(recall)}
    )


def quality_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's probability of being high quality."""
    documents = read_corpus_table(spark, inputs, "documents")
    scored = score_quality(documents, _read_training_labels(spark, inputs, "quality"))
    return scored.select("doc_id", _is_held_out("quality"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's benchmark contamination flag, top similarity and match locations."""
    tables = (
        read_corpus_table(spark, inputs, name) for name in ("documents", "benchmark")
    )
    similarity = coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity")
    return flag_contaminated(*tables).select(
        "doc_id", "contaminated", similarity, "leaks"
    )


def duplicate_classes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster near-duplicate documents and flag all but each cluster's representative."""
    clustered = cluster_near_duplicates(read_corpus_table(spark, inputs, "documents"))
    is_duplicate = ~col("doc_id").eqNullSafe(col("class_id"))
    return clustered.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def personal_data(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each document's rule-based PII span counts and digest, plus all spans as a string."""
    documents = read_corpus_table(spark, inputs, "documents")
    detections = fit_span_model(generate_synthetic_examples(documents)).find(documents)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        sha2(format_spans(filter_spans(*RULE_BASED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Archive pages to ``folder`` or a new shared folder, then read back and summarise them."""
    folder = folder or files.child_path(
        shared_folder(spark), f"archive-{uuid.uuid4().hex}"
    )
    index = warc.write_archive(read_corpus_table(spark, inputs, "pages"), folder)
    payload_size = length("payload").cast("long")
    summary_cols = {"payload_bytes": payload_size, "payload_digest": sha1("payload")}
    records = (
        warc.read_records(index, folder)
        .withColumns(summary_cols)
        .drop("payload", "url")
    )
    resolved = warc.resolve_revisits(records, *summary_cols)
    return resolved.select("page_id", *summary_cols, "record_type", "refers_to")


def repeat_removal(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Remove repeats of 400+ bytes and return per-document counts and a digest of the remainder."""
    cleaned = remove_repeated_substrings(read_corpus_table(spark, inputs, "documents"))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out(label: str) -> Column:
    n_folds, held_out_fold = HELD_OUT_FOLDS[label]
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(held_out_fold).alias("held_out")


def _read_training_labels(spark: SparkSession, inputs: Inputs, label: str) -> DataFrame:
    labels = read_corpus_table(spark, inputs, "labels")
    return labels.filter(~_is_held_out(label)).select(
        "doc_id", col(label).alias("label")
    )

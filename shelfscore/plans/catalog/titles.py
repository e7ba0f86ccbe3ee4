"""Word embeddings trained on product titles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, posexplode, when

from shelfscore.functions.text import tokenize
from shelfscore.operators import embeddings
from shelfscore.operators.skip_gram import SkipGram, build_vocabulary
from shelfscore.session import run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

QUERY_WORDS = ("kettle", "guitar", "tent")
LOOKUP_WORDS = (*QUERY_WORDS, "novel", "charger", "Kettle", "tent")

# Minimum token frequency for the vocabulary, and the skip-gram hyperparameters.
MIN_COUNT = 100
TITLE_MODEL = SkipGram(width=16, min_count=MIN_COUNT, window=5, step=0.025, seed=102)


def title_tokens(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Lowercase and tokenize each title for training the embedding model."""
    products = read_table(spark, inputs, "prepared_products")
    return products.select("asin", tokenize(col("title")).alias("titleArray"))


def title_vocabulary(
    spark: SparkSession, inputs: Inputs, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the vocabulary of title tokens that occur at least ``min_count`` times."""
    return build_vocabulary(title_tokens(spark, inputs), "titleArray", min_count)


def title_word_vectors(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    min_count: int = MIN_COUNT,
    partitions: int = TITLE_MODEL.partitions,
) -> DataFrame:
    """Train and write a vector for each vocabulary word, along with its ten nearest neighbours.

    Use ``operators.embeddings.WordVectors.of`` to load the saved table without retraining.
    """
    vectors = _learn(title_tokens(spark, inputs), min_count, partitions)
    output_df = vectors.table.join(embeddings.find_nearest_words(vectors), "word")
    return ResultFolder.of(spark, inputs, result_dir).write_table(
        "title_word_vectors", output_df
    )


def title_vectors(
    spark: SparkSession,
    inputs: Inputs,
    min_count: int = MIN_COUNT,
    partitions: int = TITLE_MODEL.partitions,
) -> DataFrame:
    """Average the word vectors of each product title; out-of-vocabulary words count as zeros."""
    titles = title_tokens(spark, inputs)
    vectors = _learn(titles, min_count, partitions)
    mean_vectors = embeddings.average_vectors(titles, "asin", "titleArray", vectors)
    return mean_vectors.withColumnRenamed("vector", "titleVector")


def title_synonym_report(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    words: Sequence[str] = QUERY_WORDS,
    min_count: int = MIN_COUNT,
    partitions: int = TITLE_MODEL.partitions,
) -> DataFrame:
    """Find the ten nearest neighbours of each query word, and save the record as ``task_5``.

    The synonym list is null for an out-of-vocabulary word.
    """
    titles = title_tokens(spark, inputs)
    vectors, n_titles = run_concurrently(
        spark, lambda: _learn(titles, min_count, partitions), titles.count
    )
    synonym_aggs = [
        first(when(col("word") == word, col("synonyms")), ignorenulls=True).alias(
            f"word_{index}_synonyms"
        )
        for index, word in enumerate(words)
    ]
    record = embeddings.find_nearest_words(vectors, list(words)).agg(
        lit(n_titles).cast("bigint").alias("count_total"),
        lit(vectors.n_words).cast("bigint").alias("size_vocabulary"),
        *synonym_aggs,
    )
    return ResultFolder.of(spark, inputs, result_dir).write_record("task_5", record)


def title_synonym_lookup(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    words: Sequence[str] = LOOKUP_WORDS,
    model_dir: str | None = None,
    min_count: int = MIN_COUNT,
    partitions: int = TITLE_MODEL.partitions,
) -> DataFrame:
    """Look up the nearest neighbours of ``words`` in the saved ``title_word_model``.

    Set ``model_dir`` to an earlier run's result folder to reuse its model without reading any
    titles. Otherwise the model is trained and saved first.
    """
    model_folder = ResultFolder.of(spark, inputs, model_dir or result_dir)
    if not model_dir:
        vectors = _learn(title_tokens(spark, inputs), min_count, partitions)
        model_folder.write_table("title_word_model", vectors.table)
    return look_up_synonyms(model_folder, words)


def look_up_synonyms(model_folder: ResultFolder, words: Sequence[str]) -> DataFrame:
    """Return the ten nearest neighbours of each distinct ``query``, one per row with both vectors.

    Words are matched exactly. A query that is out of vocabulary or has no neighbours yields a
    single row with ``place`` 0.
    """
    model_df = model_folder.read_table("title_word_model")
    neighbours = embeddings.find_nearest_words(
        embeddings.WordVectors.of(model_df), list(words)
    )
    vectors = model_df.select("word", "vector")
    matches = (
        neighbours.select(col("word").alias("query"), posexplode("synonyms"))
        .select("query", (col("pos") + 1).alias("place"), "col.*")
        .join(
            vectors.toDF("query", "query_vector").filter(col("query").isin(*words)),
            "query",
        )
        .join(vectors.toDF("word", "word_vector"), "word")
    )
    queries = create_local_frame(
        model_folder.spark, [[word] for word in dict.fromkeys(words)], "query string"
    )
    columns = "query", "place", "word", "similarity", "query_vector", "word_vector"
    return queries.join(matches, "query", "left").fillna({"place": 0}).select(*columns)


def _learn(
    titles: DataFrame, min_count: int, partitions: int
) -> embeddings.WordVectors:
    estimator = replace(TITLE_MODEL, min_count=min_count, partitions=partitions)
    return estimator.fit(titles, "titleArray")

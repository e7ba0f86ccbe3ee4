"""Train word embeddings from token arrays with a single Spark ML fit over the full corpus.

Spark ML sends the full model to every task, at about ``8 * width + 400`` bytes per vocabulary
word. ``min_count`` controls the vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, explode

from shelfscore.operators.embeddings import WordVectors
from shelfscore.operators.joins import measure
from shelfscore.session import checkpointed


def build_vocabulary(
    corpus_df: DataFrame, tokens_col: str, min_count: int
) -> DataFrame:
    """Return each ``word`` with at least ``min_count`` ``occurrences`` in an array column."""
    return (
        corpus_df.select(explode(tokens_col).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") >= min_count)
    )


@dataclass(frozen=True)
class SkipGram:
    """Hyperparameters for a skip-gram model trained for one epoch.

    The corpus is split across ``partitions`` tasks, whose vectors are averaged. More partitions
    train faster but change the model, so the count is configured independently of cluster size.
    """

    width: int
    min_count: int
    window: int
    step: float
    seed: int
    partitions: int = 4

    def fit(self, corpus_df: DataFrame, tokens_col: str) -> WordVectors:
        """Train a vector for each vocabulary word, ignoring null token arrays."""
        vocab_df = checkpointed(build_vocabulary(corpus_df, tokens_col, self.min_count))
        n_words, word_bytes = measure(vocab_df, "word")
        if n_words == 0:
            empty_df = vocab_df.withColumn("vector", array().cast("array<double>"))
            return WordVectors(empty_df, 0, 0, self.width)

        model = Word2Vec(
            inputCol="tokens",
            vectorSize=self.width,
            minCount=self.min_count,
            windowSize=self.window,
            stepSize=self.step,
            maxIter=1,
            numPartitions=self.partitions,
            seed=self.seed,
        ).fit(corpus_df.select(coalesce(tokens_col, array()).alias("tokens")))
        vectors_df = model.getVectors().withColumn(
            "vector", vector_to_array(col("vector"))
        )
        return WordVectors(
            vocab_df.join(vectors_df, "word"), n_words, word_bytes, self.width
        )

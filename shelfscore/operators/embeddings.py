"""Nearest-neighbour search and mean pooling for word embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    get,
    lit,
    octet_length,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from shelfscore.operators import joins
from shelfscore.operators.directions import tile_by_direction, normalize_rows
from shelfscore.session import register_module_by_value

register_module_by_value(__name__)

# Approximate maximum tile size. A task keeps one tile in memory while streaming its queries.
WORDS_PER_TILE = 20_000

_MOST_TASKS = 100_000
_QUERIES_PER_STEP = 512


@dataclass(frozen=True)
class WordVectors:
    """An embedding ``table`` of ``word``, ``occurrences`` and ``vector``, with size statistics."""

    table: DataFrame
    n_words: int
    word_bytes: int
    width: int

    @classmethod
    def of(cls, table: DataFrame) -> WordVectors:
        """Wrap a stored table of word vectors and compute its size statistics."""
        n_words, word_bytes, width = table.agg(
            count("*"), F.sum(octet_length("word")), F.max(size("vector"))
        ).first()
        return cls(table, n_words, word_bytes or 0, width or 0)


def find_nearest_words(
    vectors: WordVectors, words: list[str] | None = None, k: int = 10
) -> DataFrame:
    """Find the top ``k`` other words by cosine similarity for each of ``words`` (default: all).

    Returns ``word`` and ``synonyms``, sorted by descending similarity with ties broken by word.
    Out-of-vocabulary words produce no row. The search is exact: words are tiled by direction, a
    first pass over the query's own tile gives a lower bound on its top-k similarities, and a second
    pass searches only the tiles that can meet that bound.
    """
    candidates_df = vectors.table.select("word", "vector")
    is_query = lit(True) if words is None else col("word").isin(words)
    # A word is its own nearest neighbour, so keep k + 1 matches until the self-match is removed.
    if vectors.n_words <= WORDS_PER_TILE:
        tiled_df = candidates_df.withColumn("tile", lit(0))
        n_tiles = 1
        probes_df = tiled_df.where(is_query)
    else:
        tiled_df, cells = tile_by_direction(
            candidates_df, vectors.n_words, WORDS_PER_TILE
        )
        queries_df = tiled_df.where(is_query)
        n_tiles = int(cells.tile_bounds[-1])
        min_similarity = when(count("*") > k, F.min("similarity")).otherwise(-1.0)
        lower_bounds_df = (
            _search_tiles(tiled_df, queries_df, n_tiles, k + 1)
            .groupBy("query")
            .agg(min_similarity)
        )
        candidate_tile = explode(cells.tiles_in_reach("vector", "floor")).alias("tile")
        probes_df = queries_df.join(
            lower_bounds_df.toDF("word", "floor"), "word"
        ).select("word", "vector", candidate_tile)

    matches_df = _search_tiles(tiled_df, probes_df, n_tiles, k + 1)
    rank_window = Window.partitionBy("query").orderBy(desc("similarity"), "word")
    neighbour = when(col("word") != col("query"), struct("place", "word", "similarity"))
    top_k = F.slice(array_sort(collect_list(neighbour)), 1, k)
    return (
        matches_df.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k + 1)
        .groupBy("query")
        .agg(
            transform(top_k, lambda match: match.dropFields("place")).alias("synonyms")
        )
        .withColumnRenamed("query", "word")
    )


def average_vectors(
    texts_df: DataFrame, key: str, tokens: str, vectors: WordVectors
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` and the mean token ``vector`` for each text.

    Out-of-vocabulary tokens count as zero vectors. All three columns are null for a null text.
    """
    tokens_df = texts_df.select(key, explode_outer(tokens).alias("word"))
    embeddings_df = vectors.table.select("word", "vector")
    vector_bytes = 8 * vectors.width * vectors.n_words
    if joins.fits_broadcast(vectors.n_words, vectors.word_bytes + vector_bytes):
        joined_df = tokens_df.join(broadcast(embeddings_df), "word", "left")
    else:
        hot_keys = joins.select_hot_keys(
            vectors.table.withColumnRenamed("occurrences", "n"), "word"
        )
        joined_df = joins.salted_join(
            tokens_df, embeddings_df, "word", "left", hot=hot_keys, spread_by=key
        )

    n_tokens = count("word")
    sums = [zeroifnull(F.sum(get("vector", dim))) for dim in range(vectors.width)]
    aggregations = {
        "n_tokens": n_tokens.cast("int"),
        "n_known": count("vector").cast("int"),
        "vector": array(*[try_divide(dim_sum, n_tokens) for dim_sum in sums]).cast(
            "array<double>"
        ),
    }
    return joined_df.groupBy(key).agg(
        *[when(n_tokens > 0, value).alias(name) for name, value in aggregations.items()]
    )


def _search_tiles(
    tiled_df: DataFrame, probes_df: DataFrame, n_tiles: int, k: int
) -> DataFrame:
    """Return the top ``k`` words for each (query, ``tile``) pair in ``probes_df``."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_tile, candidate_batches = None, []
        for batch in batches:
            for (tile, is_probe), rows in batch.groupby(["tile", "is_visit"]):
                if tile != current_tile:
                    current_tile, candidate_batches = tile, []
                if is_probe:
                    yield _top_k_in_tile(rows, pd.concat(candidate_batches), k)
                else:
                    candidate_batches.append(rows)

    combined_df = tiled_df.withColumn("is_visit", lit(False)).union(
        probes_df.select("*", lit(True))
    )
    # Tiles are small but compute-heavy, so set the partition count to stop Spark coalescing them.
    partitioned_df = combined_df.repartition(min(n_tiles, _MOST_TASKS), "tile")
    output_schema = "query string, word string, similarity double"
    return partitioned_df.sortWithinPartitions("tile", "is_visit").mapInPandas(
        search_partition, output_schema
    )


def _top_k_in_tile(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return the ``k`` most similar candidates for each query, breaking ties by word."""
    candidates = candidates.sort_values("word")
    words = candidates["word"].to_numpy()
    unit_vectors = normalize_rows(candidates["vector"])
    k = min(k, len(words))
    results = []
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        batch = queries[start : start + _QUERIES_PER_STEP]
        similarity = np.clip(
            normalize_rows(batch["vector"]) @ unit_vectors.T, -1.0, 1.0
        )
        row, column = np.nonzero(similarity >= np.partition(similarity, -k)[:, [-k]])
        matches = pd.DataFrame(
            {
                "query": batch["word"].to_numpy()[row],
                "word": words[column],
                "similarity": similarity[row, column],
            }
        )
        ranked = matches.sort_values("similarity", ascending=False, kind="stable")
        results.append(ranked.groupby(row[ranked.index]).head(k))
    return pd.concat(results)

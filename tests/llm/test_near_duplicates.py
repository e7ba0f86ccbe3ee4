"""Tests for BagMinHash signatures, and for near-duplicate clusters against an all-pairs baseline."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfscore.llm.bag_minhash import ShingleBags
from shelfscore.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.made_up import make_documents, replace_words, random_prose


def bag(text, size=5):
    words = re.findall(r"\w+", text.lower())
    return Counter(
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    )


def similarity(first, second):
    return (first & second).total() / (first | second).total()


@pytest.mark.parametrize(
    "counts",
    [
        ([1, 1, 0], [0, 1, 1]),
        ([3, 0, 0], [4, 0, 0]),
        ([100, 5, 1], [37, 6, 0]),
        ([1, 9, 2], [700, 9, 3]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(counts):
    texts = ["a " * a + "b " * b + "c " * c for a, b, c in counts]
    first, second = ShingleBags.of(pa.array(texts), 1).signatures(16_384)
    expected = similarity(*(bag(text, 1) for text in texts))
    assert np.mean(first == second) == pytest.approx(expected, abs=0.015)


def test_signatures_are_independent_of_batching():
    texts = ["one", "", random_prose(1, 5_000), "la " * 999, random_prose(2, 40)]
    batched = ShingleBags.of(pa.array(texts), 5).signatures(128)
    unbatched = [
        ShingleBags.of(pa.array([text]), 5).signatures(128)[0] for text in texts
    ]
    assert (batched == unbatched).all()


@pytest.fixture(scope="module")
def corpus():
    """Return test texts and their expected clusters, computed by comparing all pairs.

    Covers a large group near the similarity threshold, a transitive chain, texts with a shared
    passage, and unequal shingle weights.
    """
    rng = random.Random(2)
    base_text = random_prose(1, 150)
    shared_passage = random_prose(2, 80)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 4)), f"e{i}x")
        for i in range(90)
    ]
    texts += [
        replace_words(random_prose(3, 300), range(0, 10 * step, 10))
        for step in range(0, 30, 4)
    ]
    texts += [f"{shared_passage} {random_prose(100 + i, 2 + 2 * i)}" for i in range(40)]
    texts += [f"{random_prose(4, 20)} {'echo ' * n}" for n in (10, 100, 110)] + [
        random_prose(5, 60)
    ] * 3
    rng.shuffle(texts)

    bags, labels = list(map(bag, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return texts, [
        (doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)
    ]


def test_clusters_match_all_pairs_baseline(spark, corpus):
    texts, expected = corpus
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert sorted(clusters_df.drop("text").collect()) == expected


def test_splitting_large_groups_into_blocks_preserves_clusters(
    spark, corpus, as_for_large_data
):
    texts, expected = corpus
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_weight=2_000)
    )
    assert sorted(clusters_df.drop("text").collect()) == expected


def test_keeps_one_row_per_cluster_regardless_of_ids_and_extra_columns(spark):
    long_text = random_prose(6, 100_000)
    unique_rows = [
        (1, None),
        (3, "?!"),
        (4, "twin"),
        (None, "no id"),
        (5, "Short, text"),
        (7, long_text),
    ]
    unique_rows += [(4, "the same id for another text"), (9, "a b c d e f g h")]
    duplicates = [
        (2, ""),
        (4, "twin"),
        (None, "no id"),
        (None, "short text!"),
        (6, "SHORT TEXT"),
    ]
    duplicates += [(8, replace_words(long_text, {5})), (10, "a b c d e f g h i")]
    df = make_documents(spark, unique_rows + duplicates)
    df = df.withColumns({name: lit(0) for name in ("key", "class_id", "n", "document")})
    result_df = drop_near_duplicates(df)
    assert result_df.columns == df.columns
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, 0, 0, 0, 0) for row in unique_rows
    )

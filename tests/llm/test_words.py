"""Tests for tokenization, shingles, the Bloom filter, calibration and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from shelfscore.llm import bloom
from shelfscore.llm.calibration import fit_isotonic, fit_sigmoid, sigmoid, clean_labels
from shelfscore.llm.components import connected_components
from shelfscore.llm.words import split_words
from shelfscore.session import create_local_frame


@settings(deadline=None)
@given(st.lists(st.text("aB9 _.\néÉẞ —😀漢", max_size=40), max_size=5))
def test_split_words_returns_alphanumeric_tokens_with_source_offsets(texts):
    words = split_words(pa.array(texts, pa.string()))
    starts, ends = words.code_points(words.owners, np.array([words.starts, words.ends]))
    actual = [
        (i, texts[i][start:end].lower())
        for i, start, end in zip(words.owners, starts, ends)
    ]
    pattern = r"漢|(?:(?!漢)[\p{L}\p{N}])+"
    assert actual == [
        (i, word)
        for i, text in enumerate(texts)
        for word in regex.findall(pattern, text.lower())
    ]
    tokens = [word for _, word in actual]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_ngrams_do_not_cross_document_boundaries():
    hashes, start_indices = split_words(
        pa.array(["a b c d", "", "B, c", "b c D", "b c"])
    ).ngrams(3)
    assert list(start_indices) == [0, 1, 4, 6, 9]
    assert hashes[1] == hashes[3] != hashes[2] == hashes[4]


@pytest.mark.parametrize(
    ("max_bytes", "most_strays"), [(bloom.MAX_BYTES, 50), (512, 20_000)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_bytes, most_strays
):
    monkeypatch.setattr(bloom, "MAX_BYTES", max_bytes)
    keys_df = spark.range(21_000).select("id", xxhash64("id").alias("key"))
    bloom_filter = bloom.BloomFilter.of(keys_df.filter("id < 1000"), "key")
    matches = bloom_filter.find(keys_df.toArrow().sort_by("id")["key"].to_numpy())
    assert (
        list(matches[:1000]) == list(range(1000)) and len(matches) - 1000 < most_strays
    )
    assert bloom_filter.cells.nbytes <= max_bytes


def test_isotonic_calibration_pools_violators():
    curve = fit_isotonic(np.arange(4.0), np.array([0, 3, 1, 4]), np.full(4, 4))
    assert list(curve(np.array([-1, 0, 1.5, 3, 9]))) == [0, 0, 0.5, 1, 1]


def test_sigmoid_fit_recovers_parameters_and_stays_finite():
    scores = np.linspace(-3, 3, 13)
    totals = np.full(13, 1e6)
    params = fit_sigmoid(scores, totals * sigmoid(0.5 + 2 * scores), totals)
    assert params == pytest.approx((0.5, 2), abs=1e-3)
    assert np.isfinite(fit_sigmoid(scores, totals * (scores > 0), totals)).all()


def test_clean_labels_drops_null_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels_df = clean_labels(create_local_frame(spark, rows, "doc_id long, label int"))
    assert sorted(labels_df.collect()) == [(1, 1.0), (5, 0.0)]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(100, 140)],
        (900, 900),
    ]
    roots = dict(
        connected_components(
            create_local_frame(spark, edges * 2, "node long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 140), 500], 100
    )

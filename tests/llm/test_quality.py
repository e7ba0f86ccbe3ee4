"""Tests for the quality classifier. The low-quality texts are deliberately corrupted."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shelfscore.llm import quality
from shelfscore.llm.text_statistics import STATISTICS, with_statistics
from shelfscore.session import create_local_frame
from tests.llm.made_up import make_documents, random_prose, random_words

LABEL_SCHEMA = "doc_id long, label int"


def text_of(at):
    words = random_words(at, 30 + at % 200)
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 40),
    ]
    return random_prose(at, len(words)) if at % 4 else corrupted_texts[at % 3]


def test_text_statistics_match_known_values(spark):
    rows = with_statistics(
        make_documents(spark, ["Go go go!\nstop\nstop", None, ""], 1)
    ).collect()
    text_stats, null_stats, empty_stats = (row.statistics for row in sorted(rows))
    ratios = dict(zip(STATISTICS, np.square(text_stats)))
    expected = {
        "short_words": 0.6,
        "echoed_words": 0.6,
        "repeated_words": 0.6,
        "commonest_word": 0.6,
    }
    expected |= {
        "repeated_lines": 1 / 3,
        "upper_case": 1 / 19,
        "line_breaks": 2 / 19,
        "digits": 0,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert null_stats == empty_stats == [0.0] * len(STATISTICS)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = quality.FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, 0)(
        points
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_fit_matches_closed_form_ridge_solution(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(quality, "_ROWS_PER_SUM", 20)
    stats_df = with_statistics(make_documents(spark, map(text_of, range(200))))
    targets = np.arange(200) % 4 > 0
    labels_df = create_local_frame(
        spark, enumerate(targets.astype(int).tolist()), LABEL_SCHEMA
    )
    model = quality.fit_quality_model(stats_df, labels_df, n_features=32, penalty=0.5)
    features = model.features(
        np.array([row.statistics for row in sorted(stats_df.collect())])
    )
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(32), features.T @ (targets - 0.75)
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)


def test_classifies_held_out_documents_and_scores_edge_cases(spark):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, text_of(1)),
        (1, text_of(1)),
        (902, random_prose(3, 150_000)),
    ]
    df = make_documents(spark, [*map(text_of, range(600)), *edge_cases]).withColumn(
        "score", lit("own")
    )
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [(None, 0), (900, None)]
    scored = quality.score_quality(
        df, create_local_frame(spark, labels, LABEL_SCHEMA)
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 605 and all(0 <= row.score <= 1 for row in scored)
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    assert np.mean([(scores[i] >= 0.3) == (i % 4 > 0) for i in range(400, 600)]) >= 0.98
    assert (scores[900], scores[None]) == (scores[901], scores[1])


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels_df = create_local_frame(spark, [], LABEL_SCHEMA)
    assert quality.score_quality(
        make_documents(spark, ["a"]), empty_labels_df
    ).collect() == [(0, 0.5, 1)]
    assert quality.score_quality(make_documents(spark, []), empty_labels_df).isEmpty()

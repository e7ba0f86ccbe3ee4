"""Tests for maximal-scoring segments and the toxicity model. The "insults" are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfscore.llm.segments import find_maximal_segments
from shelfscore.llm.toxicity import fit_toxicity_model
from shelfscore.session import create_local_frame
from tests.llm.made_up import make_documents, replace_words, random_prose, random_words

INSULTS = ["grobnak", "snarfle", "zzyrkox", "zzyrkum", "zzyrkel"]


def brute_force_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    score, _, start, end = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *brute_force_segments(scores, low, start),
        (start, end, score),
        *brute_force_segments(scores, end, high),
    ]


@given(st.lists(st.sampled_from([0, 0, 0, 0, 2, 3, 5]), max_size=40))
def test_linear_scan_finds_all_maximal_segments(gains):
    hits = [(position, gain) for position, gain in enumerate(gains) if gain]
    assert find_maximal_segments(hits, 1) == brute_force_segments(
        [gain - 1 for gain in gains], 0, len(gains)
    )


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = random_words(seed, 120)
    for position in rng.sample(range(120), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(i) if i % 6 == 0 else random_prose(i, 120) for i in range(600)
    ]
    texts += [
        replace_words(f"{make_toxic_text(-1)} harmlessrarity", {i}) for i in range(80)
    ]
    labels = [(i, int(i % 6 == 0 or i >= 600)) for i in range(680)] + [
        (None, 1),
        (1, None),
    ]
    edge_case_rows = [(1, None), *[(600, texts[600])] * 50]
    labels_df = create_local_frame(spark, labels, "doc_id long, label int")
    return fit_toxicity_model(
        make_documents(spark, [*texts, *edge_case_rows]).withColumn("label", lit(1)),
        labels_df,
    )


def test_classifies_unseen_documents(spark, model):
    texts = [
        make_toxic_text(i) if i % 2 else random_prose(i, 300)
        for i in range(1_000, 1_100)
    ]
    scored_rows = model.score(make_documents(spark, texts)).collect()
    assert all(
        row.predicted == row.doc_id % 2 and 0 <= row.score <= 1 for row in scored_rows
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnak dé SNARFLE zzyrkox", "zzyrkish snarfle, grobnak"]
    text = f"{random_prose(1, 60_000)} {passages[0]} {random_prose(2, 60_000)} {passages[1]}"
    (row,) = model.score(make_documents(spark, [text])).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.predicted == 1


def test_rare_words_in_duplicated_text_are_not_learned_as_toxic(spark, model):
    (row,) = model.score(
        make_documents(spark, [random_prose(5, 50) + " harmlessrarity" * 5])
    ).collect()
    assert (row.predicted, row.passages) == (0, [])


def test_handles_edge_case_rows_and_preserves_input_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "?!"),
        (3, "fine"),
        (3, "fine"),
        (3, make_toxic_text(7)),
    ]
    df = make_documents(spark, rows).withColumns(
        {name: lit("own") for name in ("score", "Scan", "row")}
    )
    assert (
        len({row.score for row in model.score(df).filter("predicted = 0").collect()})
        == 1
    )
    filtered_df = model.drop_toxic(df)
    assert filtered_df.columns == df.columns
    assert sorted(filtered_df.collect(), key=str) == sorted(
        df.filter(~col("text").eqNullSafe(rows[-1][1])).collect(), key=str
    )
    assert model.score(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_without_positive_labels_drops_no_rows(spark, labels):
    df = make_documents(spark, [make_toxic_text(1), None])
    model = fit_toxicity_model(
        df, create_local_frame(spark, labels, "doc_id long, label int")
    )
    assert model.drop_toxic(df).count() == 2

"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit

from shelfscore.errors import DataError
from shelfscore.llm.boosting import fit_boosted_trees
from shelfscore.llm.pii import fit_span_model
from shelfscore.llm.pii_candidates import find_spans
from shelfscore.llm.pii_examples import generate_synthetic_examples
from tests.llm.made_up import make_documents, random_prose

TEXT_FRAGMENTS = [
    *"a_@.-+( \né09",
    "255",
    "256",
    "1.2.",
    "x@y.z",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "0000",
]


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_based_spans_match_reference_patterns(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert sorted(find_spans(text)[0]) == sorted(expected)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "+1", "a@", "f:", "a-"])
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_spans(f"@ {unit * 200_000}")
    assert time.process_time() - start_time < 10


def test_boosted_trees_learn_a_feature_interaction():
    features = np.random.default_rng(0).integers(0, 20, (3_000, 4))
    labels = (features[:, 0] > 6) != (features[:, 2] > 13)
    trees = fit_boosted_trees(features[:2_000], labels[:2_000], n_trees=20)
    assert np.mean((trees.margins(features[2_000:]) > 0) == labels[2_000:]) > 0.99


@pytest.fixture(scope="module")
def corpus(spark):
    return make_documents(spark, [None, *(random_prose(i, 60) for i in range(200))])


@pytest.fixture(scope="module")
def model(corpus):
    return fit_span_model(generate_synthetic_examples(corpus))


def test_precision_and_recall_on_held_out_examples(model, corpus):
    test_df = generate_synthetic_examples(corpus, 2_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    outcomes = np.array(
        [(bool(row.truth), bool(row.spans)) for row in model.find(test_df).collect()]
    )
    true_positives = outcomes.all(axis=1).sum()
    assert (
        true_positives / outcomes[:, 0].sum() > 0.97
        and true_positives / outcomes[:, 1].sum() > 0.97
    )


def test_redaction_depends_on_context_and_format(spark, model):
    expected_redactions = {
        "😀 write jo.doe@example.org from 10.0.0.1": "😀 write [EMAIL] from [IP]",
        "pay 4111 1111 1111 1111 or ring +1 (555) 010-9999": "pay [CARD] or ring [PHONE]",
        "10.0.0.1@example.org": "[EMAIL]",
        "+1 (555) 010-9999 192.168.100.100": "[PHONE_NUMBER] [IP]",
        "4111111111111111 5500005555555559": "[CARD_NUMBER] [CARD_NUMBER]",
        "try janedoe [at] example [dot] org": "try [MASKED_EMAIL]",
        "my phone: 5550109999 today": "my phone: [NUMBER] today",
        "she is 219-09-9999 there": "she is [NUMBER] there",
        "to DE89370400440532013000 please": "to [ACCOUNT] please",
        f'token = "{"3fa9c07b" * 5}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        "my order 5550109999 today",
        f"commit {'3fa9c07b' * 5}",
        "on 2021-03-14 at 10:15:00",
        None,
        "",
    ]
    texts = [*expected_redactions, *non_pii_texts]
    redacted = model.redact(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in redacted] == [
        expected_redactions.get(text, text) for text in texts
    ]


def test_handles_edge_case_documents(spark, model):
    long_text = f"{random_prose(1, 200_000)} a@b.cc"
    rows = [(None, long_text), (1, None), (1, None)]
    df = make_documents(spark, rows).withColumn("spans", lit(3))
    spans = sorted(row.spans for row in model.find(df).collect())
    assert spans == [[], [], [("email", len(long_text) - 6, len(long_text), 1.0)]]
    assert {row.spans for row in model.redact(df).collect()} == {3}
    assert model.find(make_documents(spark, [])).isEmpty()


def test_rejects_single_class_training_data(spark):
    non_pii_df = make_documents(spark, [f"order 5550100{i}" for i in range(20)])
    empty_spans = array().cast("array<struct<start:int,end:int>>")
    with pytest.raises(DataError, match="both"):
        fit_span_model(non_pii_df.withColumn("spans", empty_spans))

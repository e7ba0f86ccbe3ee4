"""Tests for jobs that reuse models and tables saved by an earlier step."""

import re

import numpy as np
import pandas as pd
import pytest

from shelfscore import jobs
from shelfscore.errors import DataError
from tests import brute_force
from tests.support import to_sorted_pandas, read_pandas


def test_synonym_lookup_needs_only_saved_vectors(spark, medium, out, tmp_path):
    query_words = ["kettle", "Kettle", "tent", "kettle"]
    first_run = to_sorted_pandas(
        jobs.title_synonym_lookup(spark, medium, out, query_words, min_count=20),
        "query",
        "place",
    )
    second_run = jobs.title_synonym_lookup(spark, {}, words=query_words, model_dir=out)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(second_run, "query", "place"), first_run
    )
    assert second_run.where("query = 'Kettle'").collect() == [
        ("Kettle", 0, None, None, None, None)
    ]

    saved_vectors = dict(
        spark.read.parquet(f"{out}/title_word_model").select("word", "vector").collect()
    )
    unit_vectors = {
        word: np.array(vector) / np.linalg.norm(vector)
        for word, vector in saved_vectors.items()
    }
    for query in ("kettle", "tent"):
        nearest = sorted(
            (-unit_vectors[query] @ unit_vectors[word], word)
            for word in unit_vectors
            if word != query
        )[:10]
        rows = first_run[first_run["query"] == query]
        assert list(zip(rows.place, rows.word)) == [
            (i + 1, w) for i, (_, w) in enumerate(nearest)
        ]
        assert list(rows.similarity) == pytest.approx(
            [-neg_cosine for neg_cosine, _ in nearest]
        )
        assert list(map(list, rows.word_vector)) == [
            saved_vectors[word] for word in rows.word
        ]
        assert list(map(list, rows.query_vector)) == [saved_vectors[query]] * 10
    with pytest.raises(DataError, match="no finished title_word_model"):
        jobs.title_synonym_lookup(spark, {}, model_dir=str(tmp_path))


def test_scores_applications_with_saved_random_forest(spark, medium, out):
    scores = to_sorted_pandas(
        jobs.application_forest_scores(spark, medium, out), "application_id"
    )
    scoring_inputs = {"credit_applications": f"{medium}/credit_applications.parquet"}
    rescored_df = jobs.application_forest_scores(spark, scoring_inputs, model_dir=out)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(rescored_df, "application_id"), scores
    )

    accounts = brute_force.filter_complete_accounts(
        read_pandas(medium, "credit_accounts")
    )
    accounts = accounts.drop(columns="bad_balance")
    applications = read_pandas(medium, "credit_applications").sort_values(
        "application_id"
    )
    scoring_features = brute_force.all_features(
        applications.reindex(columns=accounts.columns), accounts
    )
    train_features = brute_force.all_features(accounts).to_numpy()
    expected = brute_force.forest_probabilities(
        train_features, accounts.bad.to_numpy(), scoring_features.to_numpy(), 8
    )
    assert np.abs(scores.probability - expected).mean() < 0.03
    assert (scores.prediction == (scores.probability > 0.5)).all()


def test_named_feature_tables_have_one_column_per_feature(spark, tables, out):
    manifest = to_sorted_pandas(
        jobs.credit_named_feature_tables(spark, tables, out), "table_name", "position"
    )
    accounts = read_pandas(tables, "credit_accounts")
    complete = brute_force.filter_complete_accounts(accounts)
    imputed = brute_force.impute_accounts(accounts)
    bracketed = brute_force.bracket_features(imputed)
    scores = [
        brute_force.binned_mutual_information(bracketed[name], imputed.bad)
        for name in bracketed
    ]
    for table, rows, features in [
        ("all", complete, brute_force.all_features(complete)),
        (
            "selected",
            imputed,
            bracketed[brute_force.top_k_feature_names(bracketed, scores)],
        ),
    ]:
        entries, saved_df = manifest[manifest.table_name == table], spark.read.parquet(
            f"{out}/credit_named_{table}"
        )
        assert (
            list(entries.feature)
            == list(features)
            == [f.metadata["feature"] for f in saved_df.schema[2:]]
        )
        assert all(
            re.fullmatch(r"(?a)[A-Za-z]\w*", name) for name in entries.column_name
        )
        values = to_sorted_pandas(
            saved_df.select("row_id", *entries.column_name), "row_id"
        ).drop(columns="row_id")
        assert np.allclose(values, features)
        assert set(entries.n_rows) == {len(rows)} and list(entries.n_nonzero) == list(
            (features != 0).sum()
        )
        assert np.allclose(
            [entries.total, entries.total_bad],
            [features.sum(), features[rows.bad == 1].sum()],
        )

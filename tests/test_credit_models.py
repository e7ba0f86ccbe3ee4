"""Test the model-fitting, sampling and approximate credit jobs against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from shelfscore import jobs
from shelfscore.errors import DataError
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    read_pandas,
    read_rows,
    read_saved_record,
    write_table,
)

DEFAULT_NUMERIC_FEATURES = ["vantage3_score", "annual_income"]


@pytest.fixture(scope="module")
def accounts(tables):
    return read_pandas(tables, "credit_accounts")


@pytest.fixture(scope="module")
def filled(accounts):
    return brute_force.impute_accounts(accounts)


@pytest.fixture(scope="module")
def complete(accounts):
    return brute_force.filter_complete_accounts(accounts)


@pytest.fixture(scope="module")
def applications(tables, accounts):
    rows = read_pandas(tables, "credit_applications").sort_values("application_id")
    return rows.fillna({"vantage3_score": accounts.vantage3_score.mean()}).reset_index(
        drop=True
    )


def check_holdout_model(result, rows, features, test_fraction, weight_fn):
    assert list(result.row_id) == list(rows.row_id)
    assert list(result.bad) == list(rows.bad)
    assert result.is_test.sum() == math.ceil(round(test_fraction * len(rows), 6))
    is_train = ~result.is_test
    test = result[result.is_test]
    coefs = brute_force.fit_logistic_regression(
        features[is_train], rows.bad[is_train], weight_fn(rows.bad[is_train])
    )
    assert (
        np.abs(result.probability - brute_force.probabilities(coefs, features)).max()
        < 1e-3
    )
    assert result.auc.unique() == pytest.approx(
        [brute_force.roc_auc(test.bad, test.probability)]
    )
    if "prediction" in result:
        assert (result.prediction == (result.probability > 0.5)).all()
        expected_auc_hard = brute_force.roc_auc(test.bad, test.prediction)
        assert result.auc_hard.unique() == pytest.approx([expected_auc_hard])


def test_approximate_profile(spark, tables, accounts):
    numeric_pdf = accounts.select_dtypes("number").drop(columns="row_id")
    result = jobs.credit_numeric_profile_approx(spark, tables).collect()
    assert sorted(row.column_name for row in result) == sorted(numeric_pdf)
    for (
        name,
        n,
        n_missing,
        mean,
        std,
        minimum,
        *quartiles,
        maximum,
        n_distinct,
    ) in result:
        values = np.sort(numeric_pdf[name].dropna())
        assert (n, n_missing) == (len(values), len(numeric_pdf) - len(values))
        assert n_distinct == pytest.approx(len(set(values)), rel=0.03)
        if n == 0:
            assert {mean, std, minimum, *quartiles, maximum} == {None}
            continue
        assert (mean, std) == pytest.approx((values.mean(), values.std(ddof=1)))
        assert (minimum, maximum) == (values[0], values[-1])
        for quartile, actual in enumerate(quartiles, start=1):
            rank = math.ceil(n * quartile / 4) - 1
            tolerance = math.ceil(n / 1_000)
            assert actual in values[rank - tolerance : rank + tolerance + 1]


def test_train_test_splits(spark, tables, accounts):
    labelled = accounts[accounts.bad.isin([0, 1])].sort_values("row_id")
    result = to_sorted_pandas(jobs.credit_train_test_split(spark, tables), "row_id")
    assert list(result.row_id) == list(labelled.row_id)
    independent_masks = [
        labelled.bad.to_numpy() == 1,
        result.row_id % 2 == 0,
        result.index < 500,
    ]
    for name, test_tenths, other_seed_mask in [
        ("test_20_seed_42", 2, result.test_20_seed_0),
        ("test_30_seed_42", 3, result.test_20_seed_0),
        ("test_20_seed_0", 2, result.test_30_seed_42),
    ]:
        assert result[name].sum() == math.ceil(len(result) * test_tenths / 10)
        for subset in (
            result[name][mask] for mask in [*independent_masks, other_seed_mask]
        ):
            assert abs(subset.sum() - len(subset) * test_tenths / 10) <= 2 * math.sqrt(
                len(subset)
            )


def test_selected_features_are_saved_in_order(spark, tables, complete, out):
    scores = to_sorted_pandas(
        jobs.credit_mutual_information(spark, tables, out), "position"
    )
    features = brute_force.all_features(complete)
    expected = [
        brute_force.binned_mutual_information(features[name], complete.bad)
        for name in features
    ]
    selected = brute_force.top_k_feature_names(features, expected)
    assert list(scores.information) == pytest.approx(expected, abs=2e-12)
    assert list(scores.feature[scores.is_selected]) == selected
    stored = to_sorted_pandas(
        spark.read.parquet(f"{out}/credit_selected_features"), "row_id"
    )
    assert list(stored.bad) == list(complete.bad)
    assert np.allclose(np.stack(stored.features), features[selected])


def test_default_risk(spark, tables, filled, out):
    result = to_sorted_pandas(jobs.credit_default_risk(spark, tables, out), "row_id")
    features = brute_force.named_features(filled, DEFAULT_NUMERIC_FEATURES)
    check_holdout_model(result, filled, features, 0.2, lambda labels: 1.0)

    test = result[result.is_test]
    record = read_saved_record(out, "credit_default_risk")
    assert result.mse[0] == pytest.approx(((test.bad - test.probability) ** 2).mean())
    assert (record["auc"], record["mse"]) == (result.auc[0], result.mse[0])
    curve = to_sorted_pandas(
        spark.read.parquet(f"{out}/credit_default_roc"), "fpr", "tpr"
    )
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(record["auc"])
    calibration = to_sorted_pandas(
        spark.read.parquet(f"{out}/credit_default_calibration"), "bin"
    )
    assert calibration.n.sum() == len(test)
    assert calibration.positive_rate[0] == pytest.approx(
        test.bad[test.probability <= 1 / 3].mean()
    )


def test_default_curves_match_saved_outputs(spark, small, out):
    jobs.credit_default_risk(spark, small, out)
    saved = to_sorted_pandas(
        spark.read.parquet(f"{out}/credit_default_roc"), "fpr", "tpr"
    )
    curve = to_sorted_pandas(jobs.credit_default_roc_curve(spark, small), "fpr", "tpr")
    pd.testing.assert_frame_equal(curve, saved)
    saved = to_sorted_pandas(
        spark.read.parquet(f"{out}/credit_default_calibration"), "bin"
    )
    calibration = to_sorted_pandas(jobs.credit_default_calibration(spark, small), "bin")
    pd.testing.assert_frame_equal(calibration, saved)


def test_indicator_table(spark, tables, filled, out):
    jobs.credit_indicator_table(spark, tables).write.parquet(out)
    table = to_sorted_pandas(spark.read.parquet(out), "row_id")
    table = table.rename(
        columns={"channel_Web_1": "channel_Web", "channel_web_2": "channel_web"}
    )
    expected = filled[["row_id", "bad"]].join(
        brute_force.named_features(filled, DEFAULT_NUMERIC_FEATURES)
    )
    pd.testing.assert_frame_equal(table, expected, check_dtype=False)


def test_income_bracket_risk(spark, tables, filled):
    result = to_sorted_pandas(jobs.credit_income_bracket_risk(spark, tables), "row_id")
    features = brute_force.bracket_features(filled)
    check_holdout_model(
        result, filled, features, 0.3, lambda labels: np.where(labels, 0.08, 0.92)
    )


def test_selected_feature_risk_and_significance(spark, tables, filled, out):
    features = brute_force.bracket_features(filled)
    scores = [
        brute_force.binned_mutual_information(features[name], filled.bad)
        for name in features
    ]
    selected = brute_force.top_k_feature_names(features, scores)

    result = to_sorted_pandas(
        jobs.credit_selected_feature_risk(spark, tables, out), "row_id"
    )
    assert list(result.selected[0]) == selected
    assert (
        read_saved_record(out, "credit_selected_feature_risk")["selected"] == selected
    )
    check_holdout_model(result, filled, features[selected], 0.3, brute_force.balanced)

    ranking = to_sorted_pandas(
        jobs.credit_feature_significance(spark, tables, out), "place"
    )
    ranks = features[selected].rank(method="dense") - 1
    expected = {
        name: brute_force.chi_squared(ranks[name], filled.bad) for name in selected
    }
    assert list(ranking.feature) == sorted(selected, key=expected.get)
    assert list(ranking.place) == list(range(1, 11))
    for row in ranking.itertuples():
        assert (row.chi2, row.p_value) == pytest.approx(
            expected[row.feature], rel=1e-8, abs=1e-300
        )


def test_knn_selected_feature_risk(spark, tables, filled):
    result = to_sorted_pandas(
        jobs.credit_knn_selected_feature_risk(spark, tables), "row_id"
    )
    features = brute_force.bracket_features(filled)
    selected = list(result.selected[0])
    assert (
        selected == [name for name in features if name in selected]
        and len(selected) == 10
    )
    check_holdout_model(result, filled, features[selected], 0.3, brute_force.balanced)

    scores = {
        name: brute_force.knn_mutual_information(
            brute_force.add_jitter(values), filled.bad
        )
        for name, values in features.items()
    }
    max_dropped_score = max(
        score for name, score in scores.items() if name not in selected
    )
    assert max_dropped_score - min(map(scores.get, selected)) < 2 / math.sqrt(
        len(filled)
    )
    assert "bad_balance" in selected


def test_knn_mutual_information_per_column(spark, tables, accounts):
    labelled = accounts[accounts.bad.isin([0, 1])]
    result = jobs.credit_mutual_information_knn(spark, tables).collect()
    assert {row.column_name for row in result} == set(
        labelled.select_dtypes("number").columns[2:]
    )
    for name, n, mutual_info in result:
        rows = labelled[labelled[name].notna()]
        assert n == len(rows)
        if n == 0:
            assert mutual_info is None
        else:
            expected = brute_force.knn_mutual_information(
                brute_force.add_jitter(rows[name]), rows.bad
            )
            assert mutual_info == pytest.approx(expected, abs=2 / math.sqrt(n))


def test_all_feature_risk(spark, tables, complete, out):
    result = to_sorted_pandas(
        jobs.credit_all_feature_risk(spark, tables, out), "row_id"
    )
    features = brute_force.all_features(complete)
    check_holdout_model(result, complete, features, 0.3, brute_force.balanced)
    n_positives = result.prediction[result.is_test].sum()
    assert set(result.predicted_positives) == {n_positives}
    assert (
        read_saved_record(out, "credit_all_feature_risk")["predicted_positives"]
        == n_positives
    )


def test_risk_without_leakage(spark, tables, complete):
    result = to_sorted_pandas(jobs.credit_risk_without_leakage(spark, tables), "row_id")
    rows = complete.drop(columns="bad_balance")
    features = brute_force.all_features(rows, fitted_on=rows[~result.is_test])
    check_holdout_model(result, rows, features, 0.3, brute_force.balanced)


def test_holdout_account_does_not_affect_other_predictions(spark, small, tmp_path):
    before = to_sorted_pandas(jobs.credit_risk_without_leakage(spark, small), "row_id")
    modified_id = before.row_id[before.is_test].iloc[0]
    rows = read_rows(small, "credit_accounts")
    for row in rows:
        if row["row_id"] == modified_id:
            row.update(channel="pigeon", state_code="AA", utilization=3.0)
    data_dir = write_table(tmp_path, "credit_accounts", rows[::-1], small)
    after = to_sorted_pandas(
        jobs.credit_risk_without_leakage(spark, data_dir), "row_id"
    )

    is_unmodified = before.row_id != modified_id
    assert list(after.is_test) == list(before.is_test)
    assert np.abs(after.probability - before.probability)[is_unmodified].max() <= 1e-5
    complete_pdf = brute_force.filter_complete_accounts(
        read_pandas(data_dir, "credit_accounts")
    )
    complete_pdf = complete_pdf.drop(columns="bad_balance")
    features = brute_force.all_features(
        complete_pdf, fitted_on=complete_pdf[~after.is_test]
    )
    check_holdout_model(after, complete_pdf, features, 0.3, brute_force.balanced)


def test_chi2_scores(spark, tables, complete):
    features = brute_force.all_features(complete)
    result = sorted(jobs.credit_chi2_scores(spark, tables).collect())
    assert [row.feature for row in result] == list(features)
    for _, name, chi2, p_value in result:
        if features[name].min() < 0:
            assert (chi2, p_value) == (None, None)
        else:
            expected = brute_force.chi_squared(features[name], complete.bad)
            assert (chi2, p_value) == pytest.approx(expected, rel=1e-8, abs=1e-9)


def check_coefficients(result, features, labels, weights):
    assert sorted(result.term) == sorted(["intercept", *features])
    coefs = result.set_index("term").coefficient[["intercept", *features]].to_numpy()
    optimal_coefs = brute_force.fit_logistic_regression(features, labels, weights)
    actual_objective = brute_force.logistic_objective(coefs, features, labels, weights)
    assert result.objective.unique() == pytest.approx([actual_objective], rel=1e-10)
    min_objective = brute_force.logistic_objective(
        optimal_coefs, features, labels, weights
    )
    assert actual_objective == pytest.approx(min_objective, rel=1e-7)
    assert set(result.n_rows) == {len(labels)}


def test_logistic_coefficients(spark, tables, filled):
    result = to_sorted_pandas(jobs.credit_logistic_coefficients(spark, tables), "term")
    check_coefficients(
        result,
        brute_force.named_features(filled, DEFAULT_NUMERIC_FEATURES),
        filled.bad,
        1.0,
    )


def test_balanced_coefficients(spark, tables, complete):
    result = to_sorted_pandas(
        jobs.credit_balanced_coefficients(spark, tables), "position"
    )
    features = brute_force.all_features(complete)
    assert list(zip(result.position, result.term)) == list(
        enumerate(["intercept", *features], -1)
    )
    check_coefficients(
        result, features, complete.bad, brute_force.balanced(complete.bad)
    )


def test_loss_estimate(spark, tables, filled, out):
    result = to_sorted_pandas(jobs.credit_loss_estimate(spark, tables, out), "row_id")
    features = brute_force.named_features(filled, ["bad", *DEFAULT_NUMERIC_FEATURES])
    is_train = ~result.is_test
    test = result[result.is_test]
    coefs = brute_force.least_squares(features[is_train], filled.bad_balance[is_train])
    expected = brute_force.with_intercept(features) @ coefs

    assert len(test) == math.ceil(len(filled) / 5)
    assert result.bad_balance.to_numpy() == pytest.approx(filled.bad_balance)
    assert np.abs(result.prediction - expected).max() < 1e-5 * filled.bad_balance.std()
    record = read_saved_record(out, "credit_loss_estimate")
    assert record["total_predicted_loss"] == pytest.approx(test.prediction.sum())
    assert record["mse"] == pytest.approx(
        ((test.bad_balance - test.prediction) ** 2).mean()
    )
    assert set(result.mse) == {record["mse"]}
    assert set(result.total_predicted_loss) == {record["total_predicted_loss"]}


@pytest.mark.parametrize("collinear", [False, True])
def test_loss_coefficients(spark, tables, tmp_path, collinear):
    data_dir = tables
    if collinear:
        rows = [r for r in read_rows(tables, "credit_accounts") if r["channel"]]
        rows = [
            {**r, "acquisition_type": r["channel"], "snapshot_type": "booked"}
            for r in rows
        ]
        data_dir = write_table(tmp_path, "credit_accounts", rows, tables)
    imputed_pdf = brute_force.impute_accounts(read_pandas(data_dir, "credit_accounts"))
    features = brute_force.named_features(
        imputed_pdf, ["bad", *DEFAULT_NUMERIC_FEATURES]
    )
    result = to_sorted_pandas(jobs.credit_loss_coefficients(spark, data_dir), "term")

    def compute_mse(coefs):
        return (
            brute_force.rmse(
                imputed_pdf.bad_balance, brute_force.with_intercept(features) @ coefs
            )
            ** 2
        )

    coefs = result.set_index("term").coefficient[["intercept", *features]].to_numpy()
    assert len(result) == len(coefs)
    assert result.mse.unique() == pytest.approx([compute_mse(coefs)], rel=1e-9)
    min_mse = compute_mse(brute_force.least_squares(features, imputed_pdf.bad_balance))
    assert compute_mse(coefs) == pytest.approx(min_mse, rel=1e-8)


def test_application_scores_and_expected_loss(spark, tables, filled, applications, out):
    def build_features(rows, *leading_cols):
        return brute_force.named_features(
            rows, [*leading_cols, *DEFAULT_NUMERIC_FEATURES], fitted_on=filled
        )

    scored = applications[applications.annual_income.notna()]
    default_coefs = brute_force.fit_logistic_regression(
        build_features(filled), filled.bad
    )
    loss_coefs = brute_force.least_squares(
        build_features(filled, "bad"), filled.bad_balance
    )
    default_prob = brute_force.probabilities(default_coefs, build_features(scored))
    loss = (
        brute_force.with_intercept(build_features(scored.assign(bad=1), "bad"))
        @ loss_coefs
    )

    scores = to_sorted_pandas(
        jobs.application_default_scores(spark, tables, out), "application_id"
    )
    assert list(scores.application_id) == list(applications.application_id)
    assert list(scores.prediction.isna()) == list(applications.annual_income.isna())
    assert scores.probability.dropna().to_numpy() == pytest.approx(
        default_prob, rel=1e-3
    )
    assert read_saved_record(out, "default_model")["intercept"] == pytest.approx(
        default_coefs[0], 1e-2
    )

    channels = jobs.application_expected_loss(spark, tables).collect()
    assert {row.channel for row in channels} == set(applications.channel)
    for row in channels:
        in_channel = np.array([channel == row.channel for channel in scored.channel])
        assert row.n_applications == list(applications.channel).count(row.channel)
        assert row.n_scored == in_channel.sum()
        assert row.expected_defaults == pytest.approx(
            default_prob[in_channel].sum(), rel=1e-3
        )
        assert row.expected_loss == pytest.approx(
            (default_prob * loss)[in_channel].sum(), rel=1e-3
        )


def test_forest_risk(spark, tables, complete, out):
    result = to_sorted_pandas(jobs.credit_forest_risk(spark, tables, out), "row_id")
    features = brute_force.all_features(complete).to_numpy()
    labels = complete.bad.to_numpy()
    is_test = result.is_test.to_numpy()
    assert list(result.label) == list(1 + 10 * labels)
    assert list(result.prediction) == list(np.where(result.probability > 0.5, 11, 1))
    assert is_test.sum() == math.ceil(len(complete) / 5)

    record = read_saved_record(out, "credit_forest_risk")
    assert (record["auc"], record["auc_hard"]) == (result.auc[0], result.auc_hard[0])
    for metric, score in {
        "auc": result.probability,
        "auc_hard": result.prediction,
    }.items():
        assert record[metric] == pytest.approx(
            brute_force.roc_auc(labels[is_test], score[is_test])
        )
    reference_probs = brute_force.forest_probabilities(
        features[~is_test], labels[~is_test], features[is_test], 8
    )
    assert record["auc"] == pytest.approx(
        brute_force.roc_auc(labels[is_test], reference_probs), abs=0.02
    )


def test_forest_importance_ranks_perfect_predictor_first(spark, small, tmp_path):
    rows = read_rows(small, "credit_accounts")
    relabelled_rows = [row | {"bad": float(row["channel"] == "app")} for row in rows]
    data_dir = write_table(tmp_path, "credit_accounts", relabelled_rows, small)
    ranking = to_sorted_pandas(jobs.credit_forest_importance(spark, data_dir), "place")
    assert (ranking.feature[0], ranking.source_column[0]) == ("channel_app", "channel")
    assert ranking.importance.is_monotonic_decreasing
    assert ranking.importance.sum() == pytest.approx(1)
    assert "bad_balance" not in set(ranking.feature)


def test_forest_cross_validation(spark, tables, complete, out):
    result = jobs.credit_forest_cross_validation(spark, tables, out).collect()
    features = brute_force.all_features(complete).to_numpy()
    labels = complete.bad.to_numpy()
    classes = complete.groupby("bad")
    folds = (3 * classes.cumcount() // classes.bad.transform("size")).to_numpy()

    saved = read_saved_record(out, "credit_forest_cross_validation")["folds"]
    assert saved == [row.asDict() for row in result]
    assert [row[:2] for row in result] == [
        (depth, fold) for depth in (8, 10) for fold in range(3)
    ]
    for row in result:
        is_test = folds == row.fold
        assert (row.n_train, row.n_test) == ((~is_test).sum(), is_test.sum())
        assert row.majority_share == pytest.approx(1 - labels[is_test].mean())
        reference_probs = brute_force.forest_probabilities(
            features[~is_test], labels[~is_test], features[is_test], row.max_depth
        )
        assert row.accuracy == pytest.approx(
            ((reference_probs > 0.5) == labels[is_test]).mean(), abs=0.02
        )


@pytest.mark.parametrize(
    ("job", "change", "message"),
    [
        (jobs.credit_default_features, lambda i: {"bad": None}, "no value to fill bad"),
        (
            jobs.credit_default_risk,
            lambda i: {"vantage3_score": None},
            "fill vantage3_score",
        ),
        (jobs.credit_loss_estimate, lambda i: {"bad": 0.0}, "fill bad_balance"),
        (
            jobs.credit_bracket_features,
            lambda i: {"bad": i % 2},
            "median of bad is 0.5",
        ),
        (jobs.credit_default_features, lambda i: {"bad": i % 3}, "must be -1, 0, 1"),
        (jobs.credit_default_risk, lambda i: {"bad": 0.0}, "class 1 has 0 rows"),
        (
            jobs.credit_balanced_coefficients,
            lambda i: {"bad": 1.0},
            "class 0 has 0 rows",
        ),
        (
            jobs.credit_all_feature_risk,
            lambda i: {"all0000": None},
            "class 0 has 0 rows",
        ),
        (jobs.credit_forest_risk, lambda i: {"bad": 0.0}, "class 1 has 0 rows"),
        (
            jobs.credit_forest_cross_validation,
            lambda i: {"bad": float(i < 2), "all0000": 1.0},
            "class 1 has 2 rows but needs 3",
        ),
    ],
)
def test_jobs_raise_on_invalid_training_data(
    spark, small, tmp_path, job, change, message
):
    rows = [
        row | change(i)
        for i, row in enumerate(read_rows(small, "credit_accounts")[:100])
    ]
    with pytest.raises(DataError, match=message):
        job(spark, write_table(tmp_path, "credit_accounts", rows, small))

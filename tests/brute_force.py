"""Slow, plain single-machine versions of the models and measures, to compare the jobs with."""

import math

import numpy as np
import pandas as pd

CATEGORICAL_COLUMNS = ["acquisition_type", "snapshot_type", "channel"]


def impute_accounts(accounts):
    """Label, score and balance filled over all accounts, then open outcomes dropped."""
    filled = accounts.assign(bad=accounts.bad.fillna(accounts.bad.median()))
    fills = {
        "vantage3_score": filled.vantage3_score.mean(),
        "bad_balance": filled.bad_balance[filled.bad == 1].mean(),
    }
    return (
        filled.fillna(fills)
        .query("bad != -1")
        .sort_values("row_id")
        .reset_index(drop=True)
    )


def named_features(rows, numbers, fitted_on=None):
    fitted_on = rows if fitted_on is None else fitted_on
    columns = {name: rows[name] for name in numbers}
    for name in CATEGORICAL_COLUMNS:
        for level in sorted(fitted_on[name].dropna().unique()):
            columns[f"{name}_{level}"] = rows[name] == level
    return pd.DataFrame(columns).astype(float)


def bracket_features(filled):
    edges = [-np.inf, 1e4, 3e4, 6e4, 1e5, 2e5, 3e5, 1e6, np.inf]
    labels = "0-10k 11k-30k 31k-60k 61k-100k 101k-200k 201k-300k 301k-1M 1.1M+".split()
    bracket = pd.cut(filled.annual_income, edges, labels=labels).astype(str)
    features = named_features(
        filled, ["bad_balance", "vantage3_score", "annual_income"]
    )
    return features.assign(
        **{label: 1.0 * (bracket == label) for label in sorted(set(bracket))}
    )


def filter_complete_accounts(accounts):
    kept = accounts[accounts.all0000.notna() & accounts.bad.isin([0, 1])]
    return kept.sort_values("row_id").reset_index(drop=True)


def all_features(rows, fitted_on=None):
    fitted_on = rows if fitted_on is None else fitted_on
    singles, indicators = {}, {}
    for name in rows.columns.drop(["row_id", "bad"]):
        known = fitted_on[name].dropna()
        if rows[name].dtype != object:
            if len(known):
                singles[name] = rows[name].fillna(known.mean())
            continue
        levels = sorted(set(known)) + [None] * (len(known) < len(fitted_on))
        if name == "state_code":
            singles[name] = [levels.index(v) if v in levels else -1 for v in rows[name]]
            continue
        for level in levels:
            label = "nan" if level is None else level
            indicators[f"{name}_{label}"] = [value == level for value in rows[name]]
    return pd.DataFrame(singles | indicators).astype(float)


def balanced(labels):
    labels = np.asarray(labels)
    return np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))


def with_intercept(features):
    return np.column_stack([np.ones(len(features)), features])


def probabilities(terms, features):
    return np.exp(-np.logaddexp(0, -with_intercept(features) @ terms))


def logistic_objective(terms, features, labels, weights=1.0):
    odds = with_intercept(features) @ terms
    losses = np.logaddexp(0, odds) - np.asarray(labels) * odds
    return (weights * losses).sum() + (terms[1:] ** 2).sum() / 2


def fit_logistic_regression(features, labels, weights=1.0):
    """Newton's method with step halving; the intercept comes first."""
    design = with_intercept(features)
    labels = np.asarray(labels)
    ridge = np.diag([0.0] + [1.0] * features.shape[1])
    terms = np.zeros(design.shape[1])
    for _ in range(50):
        chance = probabilities(terms, features)
        hessian = (design.T * (weights * chance * (1 - chance))) @ design + ridge
        step = np.linalg.solve(
            hessian, design.T @ (weights * (chance - labels)) + ridge @ terms
        )
        before = logistic_objective(terms, features, labels, weights)
        while logistic_objective(terms - step, features, labels, weights) > before:
            step /= 2
        terms -= step
    return terms


def least_squares(features, target):
    design = with_intercept(features)
    scale = np.abs(design).max(axis=0).clip(1)
    return np.linalg.lstsq(design / scale, target, rcond=1e-10)[0] / scale


def roc_auc(labels, scores):
    """The share of all pairs of a positive and a negative that are in the right order."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return (1 + np.sign(scores[labels == 1, None] - scores[labels == 0]).mean()) / 2


def binned_mutual_information(values, labels):
    width = (values.max() - values.min()) / 10
    bins = sum(values >= values.min() + index * width for index in range(1, 10))
    joint = pd.crosstab(bins, labels, normalize=True).to_numpy()
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    occupied = joint > 0
    return round(
        (joint[occupied] * np.log(joint[occupied] / independent[occupied])).sum(), 12
    )


def top_k_feature_names(features, scores, k=10):
    best = np.argsort(scores, kind="stable")[-k:]
    return list(features.columns[sorted(best)])


def chi_squared(values, labels):
    observed = np.array([values[labels == value].sum() for value in (0, 1)])
    expected = observed.sum() * np.array([1 - labels.mean(), labels.mean()])
    statistic = ((observed - expected) ** 2 / expected).sum()
    return statistic, math.erfc(math.sqrt(statistic / 2))


def knn_mutual_information(values, labels, k=3):
    """The nearest-neighbour estimate from all pairwise distances; the values must not tie."""
    values = np.asarray(values)
    labels = np.asarray(labels)
    harmonic = np.concatenate(
        [[np.nan, 0], np.cumsum(1 / np.arange(1, len(values) + 1))]
    )
    per_row = []
    for value, label in zip(values, labels):
        distances = np.abs(values - value)
        own = distances[labels == label]
        per_row.append(
            harmonic[len(own)] + harmonic[(distances < np.partition(own, k)[k]).sum()]
        )
    return max(0.0, harmonic[len(values)] + harmonic[k] - np.mean(per_row))


def add_jitter(values, seed=0):
    gap = np.diff(np.unique(values)).min(initial=1.0)
    return (
        np.asarray(values)
        + np.random.default_rng(seed).random(len(values)) * gap * 1e-3
    )


def tree_predictions(features, labels, queries, depth, choose=range):
    """Grow a variance-reducing tree over all thresholds; ``choose`` picks a node's features."""
    best_gain, best_split = 1e-12, None
    for index in choose(features.shape[1]) if depth and len(labels) > 1 else ():
        order = np.argsort(features[:, index])
        values = features[order, index]
        left_size = np.arange(1, len(labels))
        left_sum = np.cumsum(labels[order] - labels.mean())[:-1]
        gains = (
            left_sum**2
            / (left_size * (len(labels) - left_size))
            * (values[1:] > values[:-1])
        )
        if gains.max() > best_gain:
            at = gains.argmax()
            best_gain = gains[at]
            best_split = (index, (values[at] + values[at + 1]) / 2)
    predictions = np.full(len(queries), labels.mean())
    if best_split:
        index, threshold = best_split
        for side in (np.less_equal, np.greater):
            rows = side(features[:, index], threshold)
            asked = side(queries[:, index], threshold)
            predictions[asked] = tree_predictions(
                features[rows], labels[rows], queries[asked], depth - 1, choose
            )
    return predictions


def forest_probabilities(features, labels, queries, depth, n_trees=100):
    """For labels of 0 and 1, reducing variance is the same as reducing Gini impurity."""
    chance = np.random.default_rng(0)

    def choose(width):
        return chance.choice(width, round(math.sqrt(width)), replace=False)

    samples = [chance.integers(len(labels), size=len(labels)) for _ in range(n_trees)]
    votes = [
        tree_predictions(features[s], labels[s], queries, depth, choose)
        for s in samples
    ]
    return np.mean(votes, axis=0)


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.asarray(actual) - predicted) ** 2))

"""Calibrate raw scores to probabilities using label counts aggregated by score."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, greatest, least, lit


class IsotonicCalibrator(NamedTuple):
    """A non-decreasing piecewise linear curve that is constant outside the range of its knots."""

    scores: np.ndarray
    probabilities: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, dropping nulls and non-binary or conflicting labels."""
    label = col("label").cast("double")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(col("label").isin(0, 1))
    )


def compute_score_histogram(
    df: DataFrame, score: Column, min_score: float, max_score: float, n_bins: int = 4096
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean score, positive count and row count of each non-empty bin, in score order.

    Scores are clamped to the given range, so at most ``n_bins + 1`` rows are collected.
    """
    clamped = least(greatest(score, lit(min_score)), lit(max_score))
    bins = (
        df.select(clamped.alias("score"), "label")
        .groupBy(floor((col("score") - min_score) / (max_score - min_score) * n_bins))
        .agg(avg("score"), F.sum("label"), count("*"))
    )
    _, scores, positives, totals = (
        np.array(sorted(bins.collect()), float).reshape(-1, 4).T
    )
    return scores, positives, totals


def fit_isotonic(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> IsotonicCalibrator:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    ``scores`` must be in ascending order. If it is empty, every score maps to 0.5.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * totals, positives, totals]):
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, pooled_positives, sizes = np.array(pools or [[0.0, 0.5, 1.0]]).T
    return IsotonicCalibrator(score_sums / sizes, pooled_positives / sizes)


def fit_sigmoid(
    scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the intercept and slope, which stay finite on separable data."""
    n_positive = positives.sum()
    n_negative = (totals - positives).sum()
    targets = positives * (n_positive + 1) / (n_positive + 2)
    targets += (totals - positives) / (n_negative + 2)
    design = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return totals @ np.logaddexp(0, logits) - targets @ logits

    for _ in range(100):
        fitted = sigmoid(design @ weights)
        hessian = design.T * (totals * fitted * (1 - fitted)) @ design + 1e-9 * np.eye(
            2
        )
        step = np.linalg.solve(hessian, design.T @ (targets - totals * fitted))
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))

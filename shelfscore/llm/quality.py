"""A quality classifier: kernel ridge regression over text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition
computes partial sums of the normal equations, Spark aggregates them, and only the resulting square
system is solved on the driver. Training uses every labelled document, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    greatest,
    lit,
    stddev_pop,
)

from shelfscore.llm.arrays import list_array_to_matrix
from shelfscore.llm.calibration import (
    IsotonicCalibrator,
    compute_score_histogram,
    fit_isotonic,
    clean_labels,
)
from shelfscore.llm.text_statistics import STATISTICS, with_statistics
from shelfscore.session import checkpointed

N_FEATURES = 256
THRESHOLD = 0.3

# Each partial sum is as large as the full matrix, so each partition should cover many rows.
_ROWS_PER_SUM = 20_000
# Minimum standard deviation, so that scaling does not amplify near-constant statistics.
_LEAST_SPREAD = 0.05


class FourierFeatures(NamedTuple):
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, widths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``count`` random features for a kernel with the given per-statistic ``widths``."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(centre), count)) / widths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        angles += self.phases
        return np.cos(angles, out=angles) * math.sqrt(2 / len(self.phases))


class QualityModel(NamedTuple):
    """Ridge regression model with the mean label as its intercept, plus a score calibrator."""

    features: FourierFeatures
    mean_label: float
    weights: np.ndarray
    calibration: IsotonicCalibrator

    def score(self, doc_stats: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score`` and ``predicted`` columns to the output of `with_statistics`."""

        def predict_proba(statistics: pa.Array) -> pa.Array:
            raw_scores = (
                self.mean_label
                + self.features(list_array_to_matrix(statistics)) @ self.weights
            )
            return pa.array(self.calibration(raw_scores))

        scored = doc_stats.withColumn(
            "score", arrow_udf(predict_proba, "double")("statistics")
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and score ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``score`` (the probability of label 1) and ``predicted`` for every row,
    including duplicates and rows with a null id. The score depends only on the text, and null text
    is treated as empty. Null and conflicting labels are excluded from training. With no labels,
    every score is 0.5. Other columns are ignored.
    """
    doc_stats = checkpointed(
        with_statistics(documents.select("doc_id", "text")).drop("text")
    )
    return (
        fit_quality_model(doc_stats, labels)
        .score(doc_stats, threshold)
        .drop("statistics")
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    n_features: int = N_FEATURES,
    bandwidth: float = 1.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on the labelled rows of ``doc_stats`` (``doc_id``, ``statistics``).

    The kernel width is ``bandwidth`` times the typical distance from the mean, after scaling.
    The calibrator is fitted on exact leave-one-out scores to avoid in-sample bias.
    """
    distinct_stats = doc_stats.select("doc_id", "statistics").distinct()
    examples = checkpointed(
        distinct_stats.join(clean_labels(labels), "doc_id").drop("doc_id")
    )
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    n_examples, mean_label, means, stddevs = examples.agg(
        F.count("*"),
        coalesce(avg("label"), lit(0.5)),
        array(*(coalesce(avg(col), lit(0.0)) for col in stat_cols)),
        array(*(greatest(stddev_pop(col), lit(_LEAST_SPREAD)) for col in stat_cols)),
    ).first()
    widths = bandwidth * math.sqrt(len(stat_cols)) * np.array(stddevs)
    features = FourierFeatures.draw(np.array(means), widths, n_features, seed)

    examples = examples.coalesce(max(1, n_examples // _ROWS_PER_SUM))
    gram, moments = _compute_normal_equations(examples, features, mean_label)
    # Avoid ``np.linalg.inv``: multithreaded LU factorisation can hang in a process that has forked.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + penalty) @ eigenvectors.T
    weights = inverse @ moments

    def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design = features(list_array_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        self_influence = leverage * (label.to_numpy() - mean_label)
        return pa.array(
            mean_label + (design @ weights - self_influence) / (1 - leverage)
        )

    loo_score = arrow_udf(score_leave_one_out, "double")("statistics", "label")
    calibration = fit_isotonic(*compute_score_histogram(examples, loo_score, -0.5, 1.5))
    return QualityModel(features, mean_label, weights, calibration)


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gram matrix ``X.T @ X`` and moments ``X.T @ y``, with ``y`` the centred labels."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features + 1, n_features))
        for batch in batches:
            design = features(list_array_to_matrix(batch["statistics"]))
            sums[:n_features] += design.T @ design
            sums[n_features] += (batch["label"].to_numpy() - mean_label) @ design
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros((n_features + 1, n_features))
    totals.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return totals[:n_features], totals[n_features]

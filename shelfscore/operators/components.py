"""Principal component analysis (PCA). Vectors are projected without centring."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfscore.errors import DataError


def require_min_dimension(n_dims: int, k: int, description: str) -> None:
    """Raise ``DataError`` if there are too few dimensions for ``k`` components."""
    if n_dims < k:
        raise DataError(
            f"{k} components need at least {k} {description}, but there are {n_dims}"
        )


def compute_one_hot_axes(frequencies: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` principal axes of one-hot vectors as columns, given level frequencies.

    The covariance is ``diag(p) - p p'`` for relative frequencies ``p``, so neither the input rows
    nor the full matrix are needed. Row ``i`` of the result is also the projection of level ``i``.
    """
    require_min_dimension(len(frequencies), k, "levels")
    axes = np.column_stack(list(islice(_iter_one_hot_eigenvectors(frequencies), k)))
    axes /= np.linalg.norm(axes, axis=0)
    # Eigenvector signs are arbitrary; make the largest-magnitude entry positive for reproducibility.
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(k)])


def fit_pca(df: DataFrame, column: str, k: int) -> PCAModel:
    """Fit the top ``k`` principal axes of an array column from its unscaled covariance."""
    vectors = df.select(array_to_vector(col(column)).alias("_vector"))
    return PCA(k=k, inputCol="_vector", outputCol="_projected").fit(vectors)


def apply_pca(model: PCAModel, df: DataFrame, column: str) -> DataFrame:
    """Replace an array column with its projection onto the model's principal axes."""
    projected = model.transform(df.withColumn("_vector", array_to_vector(col(column))))
    replaced = projected.withColumn(column, vector_to_array(col("_projected")))
    return replaced.drop("_vector", "_projected")


def _iter_one_hot_eigenvectors(frequencies: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the eigenvectors of ``diag(p) - p p'`` in descending eigenvalue order.

    A frequency shared by several levels is the eigenvalue of their contrasts. Another eigenvalue
    ``x`` lies between each pair of adjacent distinct frequencies. It is the root of
    ``sum(p / (p - x))``, found by bisection, and its eigenvector is ``p / (p - x)``.
    """
    distinct = np.unique(frequencies)[::-1]
    for i, frequency in enumerate(distinct):
        tied = np.flatnonzero(frequencies == frequency)
        for count in range(1, len(tied)):
            contrast = np.zeros(len(frequencies))
            contrast[tied[:count]], contrast[tied[count]] = 1, -count
            yield contrast
        if i + 1 < len(distinct):
            # Shift the origin to the lower frequency to preserve precision for roots close to it.
            shifted = frequencies - distinct[i + 1]
            low, high = 0.0, frequency - distinct[i + 1]
            while low < (mid := (low + high) / 2) < high:
                is_below_root = np.sum(frequencies / (shifted - mid)) < 0
                low, high = (mid, high) if is_below_root else (low, mid)
            yield frequencies / (shifted - low)
    yield np.ones(len(frequencies))

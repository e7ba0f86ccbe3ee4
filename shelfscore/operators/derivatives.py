"""Compute a linear model's total loss, gradient and Hessian terms in one pass over the data.

Rows stay sparse: a label, the numeric features, and one level index per string column. Each task
computes partial sums with NumPy, and Spark aggregates them. A pass yields the Hessian's diagonal
and a block for a bounded number of leading terms; the rest is available through Hessian-vector
products. The collected result therefore grows linearly with the number of terms and is
independent of the row count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfscore.errors import DataError
from shelfscore.operators.encoding import INDICATOR, FeatureLayout
from shelfscore.operators.impute import column_means
from shelfscore.session import cached, register_module_by_value

register_module_by_value(__name__)

# Size of the leading Hessian block. It affects how many passes a fit takes, but not the optimum.
LEADING_TERMS = 256

# Maps linear predictors and labels to per-row losses and their first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


class Derivatives(NamedTuple):
    """An objective's value, gradient, Hessian diagonal and leading Hessian block at one point."""

    value: float
    gradient: np.ndarray
    diagonal: np.ndarray
    leading: np.ndarray
    block: np.ndarray
    hessian_times: Callable[[np.ndarray], np.ndarray]


class _Batch(NamedTuple):
    """A batch of rows: ``dense`` term values and each categorical column's active one-hot index.

    A row matching none of a column's levels uses the padding index ``width``, which is ignored.
    """

    width: int
    labels: np.ndarray
    dense: np.ndarray
    values: np.ndarray
    ones: list[np.ndarray]

    def times(self, vector: np.ndarray) -> np.ndarray:
        padded = np.append(vector, 0.0)
        return sum(
            (padded[indices] for indices in self.ones), vector[self.dense] @ self.values
        )

    def weighted_sums(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        sums = np.zeros(self.width + 1)
        sums[self.dense] = self.values**power @ weights
        for indices in self.ones:
            np.add.at(sums, indices, weights)
        return sums[:-1]

    def block(self, term_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        block_positions = np.full(self.width + 1, len(term_indices))
        block_positions[term_indices] = np.arange(len(term_indices))
        design = np.zeros((len(term_indices) + 1, len(weights)))
        design[block_positions[self.dense]] = self.values
        for indices in self.ones:
            design[block_positions[indices], np.arange(len(weights))] = 1.0
        design = design[:-1] * np.sqrt(weights)
        return design @ design.T


@dataclass(frozen=True)
class TrainingRows:
    """Labelled training rows in compact form.

    Model ``params`` are an intercept followed by one coefficient per feature. Numeric features are
    centred on their means, ``centres``, to avoid precision loss from large offsets.
    """

    rows: DataFrame
    layout: FeatureLayout
    centres: np.ndarray
    n_rows: int
    mean_label: float

    def derivatives(
        self, params: np.ndarray, loss: Loss, penalty: float = 0.0
    ) -> Derivatives:
        """Evaluate and differentiate the total loss plus ``penalty / 2 * sum(coefficients**2)``."""
        width, leading = len(params), self._leading
        ridge = np.array([0.0, *[penalty] * (width - 1)])

        def compute_batch_sums(batch: _Batch) -> np.ndarray:
            losses, gradients, hessians = loss(batch.times(params), batch.labels)
            hessian_parts = (
                batch.weighted_sums(hessians, power=2),
                batch.block(leading, hessians).ravel(),
            )
            return np.concatenate(
                [[losses.sum()], batch.weighted_sums(gradients), *hessian_parts]
            )

        def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
            def compute_batch_product(batch: _Batch) -> np.ndarray:
                *_, hessians = loss(batch.times(params), batch.labels)
                return batch.weighted_sums(hessians * batch.times(vector))

            return self._add_up(compute_batch_product, width) + ridge * vector

        sums = self._add_up(compute_batch_sums, 1 + 2 * width + len(leading) ** 2)
        (value,), gradient, diagonal, block = np.split(
            sums, [1, 1 + width, 1 + 2 * width]
        )
        return Derivatives(
            float(value + ridge @ params**2 / 2),
            gradient + ridge * params,
            diagonal + ridge,
            leading,
            block.reshape(len(leading), -1) + np.diag(ridge[leading]),
            hessian_vector_product,
        )

    def intercept(self, params: np.ndarray) -> float:
        """Return the intercept for the original, uncentred features."""
        return float(
            params[0] - params[1:][self.layout.single_positions] @ self.centres
        )

    @cached_property
    def _leading(self) -> np.ndarray:
        """Indices of the leading terms: intercept, numeric features, then most frequent indicators."""
        support = [
            f.n_rows or 0 if f.kind == INDICATOR else math.inf
            for f in self.layout.features
        ]
        return np.argsort(-np.array([math.inf, *support]), kind="stable")[
            :LEADING_TERMS
        ]

    def _add_up(
        self, batch_fn: Callable[[_Batch], np.ndarray], size: int
    ) -> np.ndarray:
        width, means = 1 + len(self.layout), self.centres
        dense_indices = np.array([-1, *self.layout.single_positions]) + 1
        term_lookups = [
            np.array([width - 1, *family.positions]) + 1
            for family in self.layout.families
        ]

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = np.zeros(size)
            for batch in batches:
                labels, *columns = (column.to_numpy() for column in batch.columns)
                centred = [column - mean for column, mean in zip(columns, means)]
                values = np.array([np.ones(len(labels)), *centred])
                one_hot_indices = [
                    lookup[levels]
                    for lookup, levels in zip(term_lookups, columns[len(means) :])
                ]
                partial_sums += batch_fn(
                    _Batch(width, labels, dense_indices, values, one_hot_indices)
                )
            indices = np.flatnonzero(partial_sums)
            yield pa.record_batch([indices, partial_sums[indices]], ["entry", "share"])

        partial_sums_df = self.rows.mapInArrow(
            sum_partition, "entry bigint, share double"
        )
        indices, totals = (
            partial_sums_df.groupBy("entry").sum("share").toArrow().columns
        )
        sums = np.zeros(size)
        sums[indices.to_numpy()] = totals.to_numpy()
        return sums


@contextmanager
def training_rows(
    frame: DataFrame, layout: FeatureLayout, label: str
) -> Iterator[TrainingRows]:
    """Cache the compact rows during a fit, failing if a label or numeric feature is missing."""
    numeric_features = [layout.features[i] for i in layout.single_positions]
    numeric_cols = [
        col(label).cast("double"),
        *[feature.column() for feature in numeric_features],
    ]
    columns = [*numeric_cols, *[family.level for family in layout.families]]
    aliased_cols = [column.alias(f"c{i}") for i, column in enumerate(columns)]
    with cached(layout.with_codes(frame).select(*aliased_cols)) as rows:
        numeric_df = rows.select(
            lit(1).alias("row"), *rows.columns[: len(numeric_cols)]
        )
        (_, n_rows), *means = column_means(numeric_df, numeric_df.columns).values()
        for name, mean in zip(
            [label, *[feature.name for feature in numeric_features]], means
        ):
            if mean.n < n_rows:
                raise DataError(
                    f"{name} has a value in only {mean.n} of {n_rows} training rows"
                )
        mean_label, *feature_means = [mean.value or 0.0 for mean in means]
        yield TrainingRows(rows, layout, np.array(feature_means), n_rows, mean_label)

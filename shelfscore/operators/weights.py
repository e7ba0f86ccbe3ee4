"""Class counts and training weights for a binary (0/1) label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from shelfscore.errors import DataError

CLASSES = (0.0, 1.0)


def class_sizes(df: DataFrame, label: str) -> dict[float, int]:
    """Count the rows in each of the two classes."""
    counts = df.agg(*[count_if(col(label) == value) for value in CLASSES]).first()
    return dict(zip(CLASSES, counts))


def require_both_classes(class_counts: Mapping[float, int], at_least: int = 1) -> None:
    """Raise ``DataError`` if either class has fewer than ``at_least`` rows."""
    for value in CLASSES:
        if class_counts[value] < at_least:
            raise DataError(
                f"class {value:g} has {class_counts[value]} rows but needs {at_least}"
            )


def balanced_weights(class_counts: Mapping[float, int]) -> dict[float, float]:
    """Return weights giving non-empty classes equal total weight, with a mean row weight of 1."""
    nonzero_counts = {value: count for value, count in class_counts.items() if count}
    n_rows = sum(nonzero_counts.values())
    return {
        value: n_rows / (len(nonzero_counts) * count)
        for value, count in nonzero_counts.items()
    }


def row_weight(label: str, class_weights: Mapping[float, float]) -> Column:
    """Return an expression mapping each row's label to its class weight."""
    weight_expr = lit(None).cast("double")
    for value, weight in class_weights.items():
        weight_expr = when(col(label) == value, float(weight)).otherwise(weight_expr)
    return weight_expr

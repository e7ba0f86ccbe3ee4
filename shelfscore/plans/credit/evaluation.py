"""Holdout evaluation and metric reporting for credit default models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shelfscore.operators.metrics import summarize_classifier, count_by_score
from shelfscore.plans.credit.accounts import is_defaulted

ROC_AREAS = ("auc", "auc_hard")

_FIELD_TYPES = {"predicted_positives": "bigint", "selected": "array<string>"}


def holdout_counts(scored: DataFrame) -> DataFrame:
    """Count defaults and non-defaults per ``probability`` among the ``is_test`` rows."""
    return count_by_score(scored.filter("is_test"), is_defaulted(), "probability")


def build_holdout_record(
    counts: DataFrame,
    n_rows: int,
    n_features: int,
    metric_names: Sequence[str] = ROC_AREAS,
) -> dict:
    """Build an evaluation record with the dataset size and the requested holdout metrics."""
    summary = summarize_classifier(counts)
    n_test = (col("n_positive") + col("n_negative")).alias("n_test")
    metrics = summary.select(n_test, *metric_names).first().asDict()
    return {"n_rows": n_rows, "n_features": n_features, **metrics}


def literal_columns(record: Mapping, *fields: str) -> list[Column]:
    """Return the given record fields as typed literal columns."""
    return [
        lit(record[field]).cast(_FIELD_TYPES.get(field, "double")).alias(field)
        for field in fields
    ]

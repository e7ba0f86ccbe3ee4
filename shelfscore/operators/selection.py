"""Univariate feature scoring and top-k selection for a binary (0/1) label."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if

from shelfscore.operators.columns import stack
from shelfscore.operators.encoding import CONSTANT_POSITION, FeatureLayout
from shelfscore.operators.ordering import add_row_numbers
from shelfscore.operators.profile import with_bins
from shelfscore.operators.weights import CLASSES

# Scores are rounded so that features which carry the same information tie exactly.
_INFORMATION_DECIMALS = 12
# Below these thresholds the statistic is rounding noise and the p-value loses precision.
_MIN_CHI2 = 1e-9
_MIN_P_VALUE = 1e-300


class ChiSquared(NamedTuple):
    """A chi-squared statistic and its p-value; both are None when the test does not apply."""

    chi2: float | None = None
    p_value: float | None = None


class _ClassTotals(NamedTuple):
    """A feature's minimum value, with its row count and value sum per class."""

    least: float = 0.0
    rows: Sequence[int] = (0, 0)
    amounts: Sequence[float] = (0.0, 0.0)


def binned_information(
    frame: DataFrame, layout: FeatureLayout, label: str, bins: int = 10
) -> list[float]:
    """Return each feature's mutual information with the label, in nats, using equal-width bins."""
    counts_df = (
        with_bins(layout.stack(frame, label), bins)
        .groupBy("position", "bin", label)
        .count()
    )
    crosstabs = defaultdict(dict)
    # There is at most one row for each feature, bin and class.
    for position, bin_index, class_value, n in counts_df.collect():
        crosstabs[position][bin_index, class_value] = n
    class_counts = {
        class_value: n for (_, class_value), n in crosstabs[CONSTANT_POSITION].items()
    }
    return [
        _mutual_information(crosstabs[position], class_counts)
        for position in range(len(layout))
    ]


def top_k_indices(scores: Sequence[float | None], k: int = 10) -> list[int]:
    """Return the indices of the top ``k`` scores, ascending. Ties go to the higher index."""
    ranked = sorted(
        (-math.inf if score is None else score, position)
        for position, score in enumerate(scores)
    )
    return sorted(position for _, position in ranked[::-1][:k])


def chi2_scores(
    frame: DataFrame, layout: FeatureLayout, label: str
) -> list[ChiSquared]:
    """Run a chi-squared test of each feature's per-class sums against the class proportions.

    Values are treated as counts, not categories, so a feature with a negative value or a total
    of 0 has no score. No feature is scored if either class is absent.
    """
    class_indicators = [(col(label) == value).cast("int") for value in CLASSES]
    totals = _class_totals(layout.stack(frame, label), col("value"), class_indicators)
    class_counts = totals[CONSTANT_POSITION].rows
    return [
        _chi_squared(totals[position], class_counts) for position in range(len(layout))
    ]


def chi2_scores_of_ranks(
    frame: DataFrame, layout: FeatureLayout, label: str
) -> list[ChiSquared]:
    """Compute ``chi2_scores`` with each value replaced by its dense rank.

    The ranks are never joined back to the rows: class counts per distinct value are enough.
    """
    counts_df = (
        stack(frame, layout.vector(), label)
        .groupBy("position", "value")
        .agg(
            *[
                count_if(col(label) == value).alias(f"rows_{value:g}")
                for value in CLASSES
            ]
        )
    )
    ranked_df = add_row_numbers(counts_df, ["value"], "rank", per_position=True)
    count_cols = [col(f"rows_{value:g}") for value in CLASSES]
    totals = _class_totals(ranked_df, col("rank").cast("double"), count_cols)
    return [
        _chi_squared(totals[position], totals[position].rows)
        for position in range(len(layout))
    ]


def sort_by_p_value_desc(
    names: Sequence[str], scores: Sequence[ChiSquared]
) -> list[tuple[str, ChiSquared]]:
    """Sort features by descending p-value, then ascending statistic and name; unscored ones last."""

    def sort_key(entry: tuple[str, ChiSquared]) -> tuple:
        name, (chi2, p_value) = entry
        return (math.inf, 0.0, name) if chi2 is None else (-p_value, chi2, name)

    return sorted(zip(names, scores), key=sort_key)


def _mutual_information(
    crosstab: Mapping[tuple, int], class_counts: Mapping[float, int]
) -> float:
    """Compute mutual information from (bin, class) counts. Implicit zeros form an extra bin."""
    joint_counts = Counter(crosstab)
    bin_counts = Counter()
    for value, count in class_counts.items():
        joint_counts[None, value] = count - sum(
            n for (_, label), n in crosstab.items() if label == value
        )
    for (bin_index, _), n in joint_counts.items():
        bin_counts[bin_index] += n
    n_rows = sum(class_counts.values())
    mutual_info = math.fsum(
        n
        / n_rows
        * math.log(n * n_rows / (bin_counts[bin_index] * class_counts[value]))
        for (bin_index, value), n in joint_counts.items()
        if n
    )
    return round(max(0.0, mutual_info), _INFORMATION_DECIMALS)


def _class_totals(
    stacked_df: DataFrame, value: Column, count_cols: Sequence[Column]
) -> dict[int, _ClassTotals]:
    """Aggregate stacked values by feature, weighted by the per-class counts in ``count_cols``."""
    totals_df = stacked_df.groupBy("position").agg(
        F.min(value),
        array(*[F.sum(n) for n in count_cols]),
        array(*[F.sum(value * n) for n in count_cols]),
    )
    return defaultdict(
        _ClassTotals,
        {position: _ClassTotals(*stats) for position, *stats in totals_df.collect()},
    )


def _chi_squared(totals: _ClassTotals, class_counts: Sequence[int]) -> ChiSquared:
    if totals.least < 0 or not all(class_counts) or sum(totals.amounts) == 0:
        return ChiSquared()
    expected = [
        sum(totals.amounts) * count / sum(class_counts) for count in class_counts
    ]
    chi2 = sum(
        (f_obs - f_exp) ** 2 / f_exp for f_obs, f_exp in zip(totals.amounts, expected)
    )
    chi2 = chi2 if chi2 >= _MIN_CHI2 else 0.0
    p_value = math.erfc(math.sqrt(chi2 / 2))
    return ChiSquared(chi2, p_value if p_value >= _MIN_P_VALUE else 0.0)

"""Exact evaluation metrics for predictions, over a whole table or per group.

Classification metrics are derived from ``count_by_score``, which returns one row per distinct
score. Ties are therefore aggregated before sorting, and the sort is range-partitioned so that a
heavily skewed group is still distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfscore.functions.numbers import squared_error, total
from shelfscore.operators.ordering import BLOCK, partition_by_range, add_running_totals

DECISION_THRESHOLD = 0.5


def predicts_positive(probability: Column) -> Column:
    """Return whether the predicted class is positive; a probability of exactly 0.5 is negative."""
    return probability > DECISION_THRESHOLD


def probability_bin(probability: Column, bins: int) -> Column:
    """Return the zero-based equal-width bin over [0, 1]. Inner edges belong to the lower bin."""
    return total(
        [lit(0), *[(probability > edge / bins).cast("int") for edge in range(1, bins)]]
    )


def mse(actual: Column, predicted: Column) -> Column:
    """Aggregate the mean squared error. For probabilities this is the Brier score."""
    return avg(squared_error(actual, predicted))


def rmse(actual: Column, predicted: Column) -> Column:
    """Aggregate the root mean squared error."""
    return sqrt(mse(actual, predicted))


def accuracy(is_positive: Column, probability: Column) -> Column:
    """Aggregate the fraction of correctly classified rows."""
    return avg((predicts_positive(probability) == is_positive).cast("double"))


def count_by_score(
    frame: DataFrame, is_positive: Column, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` for each distinct ``score`` in each group."""
    return frame.groupBy(*by, col(score).alias("score")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )


def summarize_classifier(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of ``count_by_score`` into one row of metrics per group.

    ``auc`` is the fraction of positive-negative pairs in which the positive scores higher, with
    ties counting half. ``auc_hard`` is the AUC of the predicted labels. Both are null if a class
    is absent. The row also includes the class counts, ``predicted_positives`` and ``mse``.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    predicted_label = predicts_positive(score).cast("int")
    score_window = Window.partitionBy(BLOCK, *by).orderBy("score")
    block_stats = (
        partition_by_range(counts, *by, "score")
        .withColumn("beaten", F.sum(negatives).over(score_window) - negatives / 2)
        .groupBy(BLOCK, *by)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(positives * col("beaten")).alias("wins"),
            F.sum(positives * predicted_label).alias("hits"),
            F.sum(negatives * predicted_label).alias("false_alarms"),
            F.sum(
                positives * (1 - score) * (1 - score) + negatives * score * score
            ).alias("error"),
        )
    )

    def merge_block(acc: Column, block: Column) -> Column:
        concordant_pairs = (
            acc["wins"] + block["wins"] + block["positives"] * acc["negatives"]
        )
        running_negatives = acc["negatives"] + block["negatives"]
        return struct(
            concordant_pairs.alias("wins"), running_negatives.alias("negatives")
        )

    # A group has at most one block per shuffle partition, so the collected list stays small.
    sorted_blocks = array_sort(
        collect_list(struct(BLOCK, "positives", "negatives", "wins"))
    )
    initial_acc = struct(lit(0.0).alias("wins"), lit(0.0).alias("negatives"))
    concordant_pairs = aggregate(sorted_blocks, initial_acc, merge_block)["wins"]
    n_positive = zeroifnull(F.sum(positives))
    n_negative = zeroifnull(F.sum(negatives))
    tp, fp = F.sum("hits"), F.sum("false_alarms")
    youden_j = try_divide(tp, n_positive) - try_divide(fp, n_negative)
    return block_stats.groupBy(*by).agg(
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        try_divide(concordant_pairs, n_positive.cast("double") * n_negative).alias(
            "auc"
        ),
        ((1 + youden_j) / 2).alias("auc_hard"),
        zeroifnull(tp + fp).alias("predicted_positives"),
        try_divide(F.sum("error"), n_positive + n_negative).alias("mse"),
    )


def roc_curve(
    counts: DataFrame, by: Sequence[str] = (), drop_intermediate: bool = True
) -> DataFrame:
    """Compute each group's ROC curve from ``count_by_score`` output, one point per distinct score.

    Each point counts the rows at or above its ``threshold``, which is null for the origin. By
    default, an intermediate point is dropped if the increments before and after it are equal.
    """
    count_columns = ["negatives", "positives"]
    cumulative = add_running_totals(counts, by, -col("score"), count_columns)
    delta = array(*count_columns)
    is_first = array("running_negatives", "running_positives") == delta
    if drop_intermediate:
        cumulative = cumulative.filter(
            is_first | (array("next_negatives", "next_positives") != delta)
        )

    def make_point(
        false_positives: Column, true_positives: Column, threshold: Column
    ) -> Column:
        return struct(
            false_positives.cast("bigint").alias("false_positives"),
            true_positives.cast("bigint").alias("true_positives"),
            threshold.cast("double").alias("threshold"),
        )

    point = make_point(col("running_negatives"), col("running_positives"), col("score"))
    origin = make_point(lit(0), lit(0), lit(None))
    points = when(is_first, array(origin, point)).otherwise(array(point))
    rates = {
        "fpr": try_divide("false_positives", "total_negatives"),
        "tpr": try_divide("true_positives", "total_positives"),
    }
    return (
        cumulative.select(*by, "total_negatives", "total_positives", inline(points))
        .withColumns(rates)
        .drop("total_negatives", "total_positives")
    )


def ks_statistic(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's Kolmogorov-Smirnov statistic from ``count_by_score`` output.

    ``ks`` is the largest gap between ``tpr`` and ``fpr``. Gaps are compared as exact integers, and
    ties go to the higher ``threshold``. Groups missing either class are omitted.
    """
    cumulative = add_running_totals(
        counts, by, -col("score"), ["negatives", "positives"]
    )
    tp = col("running_positives")
    fp = col("running_negatives")
    n_positive = col("total_positives")
    n_negative = col("total_negatives")
    scaled_gap = (
        tp.cast("decimal(19)") * n_negative - fp.cast("decimal(19)") * n_positive
    )
    fpr, tpr = fp / n_negative, tp / n_positive
    point = struct(
        F.abs(scaled_gap).alias("gap"),
        col("score").alias("threshold"),
        F.abs(tpr - fpr).alias("ks"),
        fpr.alias("fpr"),
        tpr.alias("tpr"),
    )
    with_both_classes = cumulative.filter((n_positive > 0) & (n_negative > 0))
    max_gaps = with_both_classes.groupBy(*by).agg(F.max(point).alias("at"))
    return max_gaps.select(*by, "at.ks", "at.threshold", "at.fpr", "at.tpr")


def calibration_curve_from_counts(counts: DataFrame, bins: int = 3) -> DataFrame:
    """Compute the ``calibration_curve`` from the pre-aggregated output of ``count_by_score``."""
    score = col("score")
    n = col("positives") + col("negatives")
    return counts.groupBy(probability_bin(score, bins).alias("bin")).agg(
        F.sum(n).alias("n"),
        (F.sum("positives") / F.sum(n)).alias("positive_rate"),
        (F.sum(score * n) / F.sum(n)).alias("mean_probability"),
    )


def calibration_curve(
    frame: DataFrame,
    is_positive: Column,
    probability: str,
    by: Sequence[str] = (),
    bins: int = 3,
) -> DataFrame:
    """Compare predicted and observed positive rates in each non-empty ``probability_bin``."""
    return frame.groupBy(*by, probability_bin(col(probability), bins).alias("bin")).agg(
        count("*").alias("n"),
        avg(is_positive.cast("double")).alias("positive_rate"),
        avg(probability).alias("mean_probability"),
    )

"""Evaluation of external scorecards against observed account outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from shelfscore.functions.numbers import to_nullable_double
from shelfscore.operators import metrics
from shelfscore.operators.joins import find_hot_keys, salted_join
from shelfscore.plans.credit.accounts import (
    KEY,
    LABEL,
    LOSS,
    is_defaulted,
    has_outcome,
    read_accounts,
)
from shelfscore.sources.tables import Inputs, read_table

_BY_SCORECARD = ["scorecard"]


def is_valid_probability() -> Column:
    """Check that the logged probability is in [0, 1], excluding missing values and error codes."""
    return col("probability").between(0, 1)


def known_outcomes(accounts: DataFrame) -> DataFrame:
    """Return the key, label and bad balance of accounts with a known outcome."""
    return accounts.filter(has_outcome()).select(KEY, LABEL, LOSS)


def join_outcomes(raw_scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Deduplicate scores and inner join them to account outcomes.

    Redelivered scores are exact duplicates, so they are dropped before the shuffle. Hot account
    keys are salted to reduce join skew.
    """
    hot_keys = find_hot_keys(raw_scores, KEY)
    return salted_join(
        raw_scores.distinct(),
        outcomes,
        KEY,
        "inner",
        hot=hot_keys,
        spread_by="score_id",
    )


def read_labelled_probabilities(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read valid probabilities from the scorecard log and join them to known account outcomes."""
    scorecard_log = read_table(spark, inputs, "scorecard_log")
    raw_scores = scorecard_log.filter(is_valid_probability()).select(
        "score_id", KEY, "scorecard", "probability"
    )
    return join_outcomes(raw_scores, known_outcomes(read_accounts(spark, inputs)))


def scorecard_roc_auc(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each scorecard's exact ROC AUC from both probabilities and predicted labels."""
    summary = metrics.summarize_classifier(_score_counts(spark, inputs), _BY_SCORECARD)
    return summary.select("scorecard", "n_positive", "n_negative", "auc", "auc_hard")


def scorecard_roc_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each scorecard's exact ROC curve, dropping redundant intermediate points."""
    return metrics.roc_curve(_score_counts(spark, inputs), _BY_SCORECARD)


def scorecard_separation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the threshold that best separates defaults from non-defaults for each scorecard.

    ``ks`` is the Kolmogorov-Smirnov statistic, the maximum gap between the true and false positive
    rates. Ties resolve to the higher threshold. Scorecards with only one class are omitted.
    """
    return metrics.ks_statistic(_score_counts(spark, inputs), _BY_SCORECARD)


def scorecard_loss_prevented(
    spark: SparkSession, inputs: Inputs, steps: int = 20
) -> DataFrame:
    """Compute the loss prevented and good accounts declined for each scorecard and cut-off.

    Each account is counted once and is declined if its maximum probability exceeds the cut-off.
    Cut-offs divide [0, 1] into ``steps`` equal bins. Defaults with a missing balance add no loss.
    """
    bin_totals = (
        read_labelled_probabilities(spark, inputs)
        .groupBy("scorecard", KEY, LABEL, LOSS)
        .agg(F.max("probability").alias("probability"))
        .groupBy(
            "scorecard", metrics.probability_bin(col("probability"), steps).alias("bin")
        )
        .agg(
            count("*").alias("n"),
            count_if(is_defaulted()).alias("defaults"),
            F.sum(when(is_defaulted(), to_nullable_double(LOSS))).alias("loss"),
        )
    )

    def sum_declined(column: str) -> Column:
        return zeroifnull(F.sum(when(col("bin") >= col("step"), col(column))))

    return (
        bin_totals.withColumn("step", explode(sequence(lit(1), lit(steps - 1))))
        .groupBy("scorecard", (col("step") / steps).alias("cutoff"))
        .agg(
            (sum_declined("n") / F.sum("n")).alias("declined_share"),
            sum_declined("defaults").alias("defaults_prevented"),
            sum_declined("loss").alias("loss_prevented"),
            (sum_declined("n") - sum_declined("defaults")).alias("good_accounts_lost"),
        )
    )


def scorecard_calibration(
    spark: SparkSession, inputs: Inputs, bins: int = 3
) -> DataFrame:
    """Compare each scorecard's predicted probabilities with the observed default rate, by bin."""
    scores = read_labelled_probabilities(spark, inputs)
    return metrics.calibration_curve(
        scores, is_defaulted(), "probability", _BY_SCORECARD, bins
    )


def scorecard_accuracy(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each scorecard's predicted positives, true positives, accuracy and Brier score."""
    probability = col("probability")
    is_predicted_default = metrics.predicts_positive(probability)
    return (
        read_labelled_probabilities(spark, inputs)
        .groupBy("scorecard")
        .agg(
            count("*").alias("n"),
            count_if(is_predicted_default).alias("predicted_positives"),
            count_if(is_predicted_default & is_defaulted()).alias("true_positives"),
            metrics.accuracy(is_defaulted(), probability).alias("accuracy"),
            metrics.mse(col(LABEL), probability).alias("mse"),
        )
    )


def scorecard_loss_error(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each scorecard's predicted losses with the actual bad balances."""
    actual = col(LOSS)
    predicted = col("predicted_loss")
    raw_scores = (
        read_table(spark, inputs, "scorecard_log")
        .filter(to_nullable_double(predicted).isNotNull())
        .select("score_id", KEY, "scorecard", predicted)
    )
    balances = (
        read_accounts(spark, inputs)
        .filter(to_nullable_double(actual).isNotNull())
        .select(KEY, actual)
    )
    return (
        join_outcomes(raw_scores, balances)
        .groupBy("scorecard")
        .agg(
            count("*").alias("n"),
            F.sum(predicted).alias("total_predicted_loss"),
            F.sum(actual).alias("total_actual_loss"),
            metrics.mse(actual, predicted).alias("mse"),
            metrics.rmse(actual, predicted).alias("rmse"),
        )
    )


def _score_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    scores = read_labelled_probabilities(spark, inputs)
    return metrics.count_by_score(scores, is_defaulted(), "probability", _BY_SCORECARD)

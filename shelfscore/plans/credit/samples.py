"""Train/test splits, cross-validation folds and class weights for the credit study."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from shelfscore.operators.splits import holdout_mask, stratified_folds
from shelfscore.operators.weights import (
    CLASSES,
    balanced_weights,
    class_sizes,
    row_weight,
)
from shelfscore.plans.credit.accounts import KEY, LABEL, has_outcome, read_accounts
from shelfscore.session import run_concurrently
from shelfscore.sources.tables import Inputs


class Holdout(NamedTuple):
    """A shuffled, unstratified split with an exact test set size."""

    share: float
    seed: int

    def is_test(self, accounts: DataFrame) -> Column:
        """Return a boolean column that flags the test rows of ``accounts``."""
        return holdout_mask(accounts, KEY, self.share, self.seed)


# Holdout splits, fixed class weights and fold count used by the study.
SMALL_HOLDOUT = Holdout(0.2, 42)
LARGE_HOLDOUT = Holdout(0.3, 42)
FOREST_HOLDOUT = Holdout(0.2, 0)
FIXED_WEIGHTS = {0.0: 0.92, 1.0: 0.08}
N_FOLDS = 3


def credit_train_test_split(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each labelled account's test flags for the study's three holdout splits."""
    accounts = read_accounts(spark, inputs).filter(has_outcome())
    splits = (SMALL_HOLDOUT, LARGE_HOLDOUT, FOREST_HOLDOUT)
    flags = run_concurrently(
        spark, *[partial(split.is_test, accounts) for split in splits]
    )
    names = [f"test_{round(split.share * 100)}_seed_{split.seed}" for split in splits]
    return accounts.select(KEY, *[flag.alias(name) for flag, name in zip(flags, names)])


def credit_stratified_folds(
    spark: SparkSession, inputs: Inputs, folds: int = N_FOLDS
) -> DataFrame:
    """Assign labelled accounts to stratified folds in key order."""
    accounts = read_accounts(spark, inputs).filter(has_outcome())
    fold = stratified_folds(accounts, KEY, LABEL, CLASSES, folds)
    return accounts.select(KEY, LABEL, fold.alias("fold"))


def credit_class_weights(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the fixed and class-balanced training weights for each labelled account."""
    accounts = read_accounts(spark, inputs).filter(has_outcome())
    balanced_class_weights = balanced_weights(class_sizes(accounts, LABEL))
    return accounts.select(
        KEY,
        LABEL,
        row_weight(LABEL, FIXED_WEIGHTS).alias("fixed_weight"),
        row_weight(LABEL, balanced_class_weights).alias("balanced_weight"),
    )

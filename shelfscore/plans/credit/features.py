"""Training data preparation and feature engineering for the credit models.

There are two preprocessing paths. ``ImputedAccounts`` imputes the label and a few specific columns,
and provides the small layouts for the default, loss and income-bracket models. Alternatively,
``filter_complete_accounts`` drops accounts without a label or a bureau file, and
``fit_all_column_layout`` encodes every column by type.

Both fit their fill values on all rows, and the bad balance is an outcome that leaks the label.
Models that use it are only descriptive; see ``risk.credit_risk_without_leakage`` for a realistic
estimate of production performance.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, struct

from shelfscore.errors import DataError
from shelfscore.functions.income import income_bracket
from shelfscore.functions.numbers import fill_missing, to_nullable_double
from shelfscore.operators import encoding
from shelfscore.operators.checks import collect_at_most
from shelfscore.operators.encoding import FeatureLayout, LevelCounts
from shelfscore.operators.impute import ColumnMean, median_from_counts, pooled_mean
from shelfscore.operators.weights import CLASSES
from shelfscore.plans.credit.accounts import (
    INCOME,
    KEY,
    LABEL,
    LOSS,
    SCORE,
    UNDETERMINED,
    has_outcome,
    read_accounts,
)
from shelfscore.session import checkpointed, run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

CATEGORICAL = ("acquisition_type", "snapshot_type", "channel")
BUREAU_TRADES = "all0000"
REGION = "state_code"
BRACKET = "income_bracket"

_LABELS = (UNDETERMINED, *CLASSES)


@dataclass(frozen=True)
class ImputedAccounts:
    """Accounts labelled 0 or 1 after imputation, along with the fill values used."""

    rows: DataFrame
    fills: Mapping[str, float]

    @classmethod
    def of(cls, accounts: DataFrame, with_loss: bool = False) -> ImputedAccounts:
        """Impute the label (median) and the score (mean), then drop undetermined outcomes.

        Fill values are computed over all accounts, including undetermined ones. ``with_loss`` also
        imputes every missing bad balance with the mean over defaulted accounts.
        """
        fills = _compute_fill_values(accounts, with_loss)
        rows = (
            accounts.withColumns(
                {name: fill_missing(name, fill) for name, fill in fills.items()}
            )
            .filter(col(LABEL) != UNDETERMINED)
            .select(
                KEY, *fills, INCOME, *CATEGORICAL, income_bracket(INCOME).alias(BRACKET)
            )
        )
        return cls(rows, fills)

    def kept(self) -> ImputedAccounts:
        """Return a copy checkpointed to shared storage, for jobs that scan the rows repeatedly."""
        return ImputedAccounts(checkpointed(self.rows), self.fills)

    @cached_property
    def levels(self) -> Mapping[str, LevelCounts]:
        """The level counts of each categorical column after filtering."""
        return encoding.count_levels(self.rows, [*CATEGORICAL, BRACKET])

    @property
    def n_rows(self) -> int:
        """The number of accounts after filtering."""
        return sum(self.levels[BRACKET].values())

    def default_layout(self) -> FeatureLayout:
        """Return the features known at application time: score, income and origination details."""
        return self._layout([SCORE, INCOME])

    def loss_layout(self) -> FeatureLayout:
        """Return the label, which indicates whether a loss occurred, then the default features."""
        return self._layout([LABEL, SCORE, INCOME])

    def bracket_layout(self) -> FeatureLayout:
        """Return the bad balance, the default features and one-hot encoded income brackets."""
        brackets = encoding.build_indicator_features(
            BRACKET, self.levels[BRACKET], prefix=False
        )
        return FeatureLayout((*self._layout([LOSS, SCORE, INCOME]).features, *brackets))

    def _layout(self, numeric_cols: Sequence[str]) -> FeatureLayout:
        features = [
            encoding.numeric_feature(name, self.fills.get(name))
            for name in numeric_cols
        ]
        for name in CATEGORICAL:
            features += encoding.build_indicator_features(name, self.levels[name])
        return FeatureLayout(tuple(features))


def filter_complete_accounts(accounts: DataFrame) -> DataFrame:
    """Return the accounts that have both a known outcome and a bureau file."""
    return accounts.filter(
        has_outcome() & to_nullable_double(BUREAU_TRADES).isNotNull()
    )


def fit_all_column_layout(
    accounts: DataFrame, exclude: Collection[str] = ()
) -> FeatureLayout:
    """Fit an encoding for every attribute. The region is ordinal-encoded rather than one-hot."""
    return encoding.fit_layout_by_type(
        accounts, {KEY, LABEL, *exclude}, ordinal=[REGION]
    )


def store_model_table(
    results: ResultFolder,
    name: str,
    accounts: DataFrame,
    layout: FeatureLayout,
    label_fill: float | None = None,
) -> DataFrame:
    """Write a feature table and the ``<name>_layout`` metadata needed to interpret its vectors."""
    feature_table, _ = run_concurrently(
        results.spark,
        lambda: results.write_table(name, layout.encode(accounts, KEY, LABEL)),
        lambda: layout.store(results, f"{name}_layout", label_fill=label_fill),
    )
    return feature_table


def credit_default_features(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write the default model's feature table: imputed label and score, income and indicators."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs))
    results = ResultFolder.of(spark, inputs, result_dir)
    layout = accounts.default_layout()
    label_fill = accounts.fills[LABEL]
    return store_model_table(
        results, "credit_default_features", accounts.rows, layout, label_fill
    )


def credit_indicator_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the default model's feature table with named one-hot columns instead of a vector."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs))
    return encoding.one_hot_encode_columns(accounts.rows.drop(BRACKET), CATEGORICAL)


def credit_bracket_features(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write the feature table that adds the imputed bad balance and income bracket indicators."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs), with_loss=True)
    results = ResultFolder.of(spark, inputs, result_dir)
    layout = accounts.bracket_layout()
    label_fill = accounts.fills[LABEL]
    return store_model_table(
        results, "credit_bracket_features", accounts.rows, layout, label_fill
    )


def credit_all_features(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write every complete account with all its attributes encoded into one feature vector."""
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    results = ResultFolder.of(spark, inputs, result_dir)
    return store_model_table(
        results, "credit_all_features", accounts, fit_all_column_layout(accounts)
    )


def credit_feature_layout(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each feature in the all-column vector with its source, kind, fill value and count."""
    layout = fit_all_column_layout(
        filter_complete_accounts(read_accounts(spark, inputs))
    )
    return create_local_frame(
        spark,
        [
            (i, f.name, f.source, f.kind, f.fill, f.n_rows)
            for i, f in enumerate(layout.features)
        ],
        "position int, feature string, source_column string, kind string, fill_value double, "
        "n_rows bigint",
    )


def _compute_fill_values(accounts: DataFrame, with_loss: bool) -> dict[str, float]:
    """Compute all fill values in a single pass by aggregating the accounts per label."""

    def mean_and_count(name: str):
        return struct(
            avg(to_nullable_double(name)), count(to_nullable_double(name))
        ).alias(name)

    per_label = accounts.groupBy(to_nullable_double(LABEL).alias(LABEL)).agg(
        count("*").alias("n"), mean_and_count(SCORE), mean_and_count(LOSS)
    )
    groups = collect_at_most(per_label, len(_LABELS) + 1, f"values of {LABEL}")
    counts = {group[LABEL]: group.n for group in groups if group[LABEL] is not None}
    if not set(counts) <= set(_LABELS):
        raise DataError(
            f"{LABEL} must be -1, 0, 1 or missing, but has {sorted(counts)}"
        )

    median_label = median_from_counts(counts)
    fills = {
        LABEL: median_label,
        SCORE: pooled_mean([ColumnMean(*group[SCORE]) for group in groups]),
    }
    if with_loss:
        defaulted_groups = [
            g for g in groups if (median_label if g[LABEL] is None else g[LABEL]) == 1
        ]
        fills[LOSS] = pooled_mean(
            [ColumnMean(*group[LOSS]) for group in defaulted_groups]
        )
    for name, fill in fills.items():
        if fill is None:
            raise DataError(f"there is no value to fill {name} with")
    if median_label not in _LABELS:
        raise DataError(
            f"the median of {LABEL} is {median_label}, which is not a label to fill with"
        )
    return fills

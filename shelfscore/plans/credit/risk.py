"""Logistic regression models for the probability of default.

Each holdout analysis returns every eligible account with its test flag and predicted probability.
Test metrics are added as constant columns and saved under the name of the analysis.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscore.operators.encoding import FeatureLayout
from shelfscore.operators.linear import (
    BALANCED,
    UNWEIGHTED,
    ClassWeight,
    LinearModel,
    fit_logistic,
)
from shelfscore.operators.metrics import (
    calibration_curve_from_counts,
    predicts_positive,
    roc_curve,
)
from shelfscore.plans.credit.accounts import KEY, LABEL, LOSS, read_accounts
from shelfscore.plans.credit.evaluation import (
    ROC_AREAS,
    holdout_counts,
    build_holdout_record,
    literal_columns,
)
from shelfscore.plans.credit.feature_selection import (
    select_by_bins,
    select_by_neighbours,
)
from shelfscore.plans.credit.features import (
    ImputedAccounts,
    fit_all_column_layout,
    filter_complete_accounts,
)
from shelfscore.plans.credit.samples import (
    FIXED_WEIGHTS,
    LARGE_HOLDOUT,
    SMALL_HOLDOUT,
    Holdout,
)
from shelfscore.session import checkpointed, run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs


@dataclass(frozen=True)
class Experiment:
    """An account dataset with its feature layout and train/test split."""

    accounts: DataFrame
    layout: FeatureLayout
    is_test: Column
    n_rows: int

    @classmethod
    def of(
        cls,
        accounts: ImputedAccounts,
        fit_layout: Callable[[], FeatureLayout],
        split: Holdout,
    ) -> Experiment:
        """Fit the layout and compute the split concurrently. The layout must not depend on the split."""
        df = accounts.rows
        layout, is_test = run_concurrently(
            df.sparkSession, fit_layout, lambda: split.is_test(df)
        )
        return cls(df, layout, is_test, accounts.n_rows)

    def scored(self, class_weight: ClassWeight) -> DataFrame:
        """Fit on the training set and predict ``probability`` for both training and test rows."""
        model = fit_logistic(
            self.accounts.filter(~self.is_test), self.layout, LABEL, class_weight
        )
        return self.layout.with_codes(self.accounts).select(
            KEY,
            LABEL,
            self.is_test.alias("is_test"),
            model.probability().alias("probability"),
        )

    def record(self, scored_df: DataFrame, *metric_names: str) -> dict:
        """Build a result record with the dataset dimensions and the requested test metrics."""
        return build_holdout_record(
            holdout_counts(scored_df), self.n_rows, len(self.layout), metric_names
        )


def fit_default_model(accounts: ImputedAccounts) -> LinearModel:
    """Fit the application scoring model on all eligible accounts."""
    return fit_logistic(accounts.rows, accounts.default_layout(), LABEL)


def credit_default_risk(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Fit the default model on 80% of the accounts and evaluate its probabilities on the rest.

    Also writes the ``credit_default_roc`` and ``credit_default_calibration`` tables for the test set.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    experiment = _build_default_experiment(spark, inputs)
    scored_df = experiment.scored(UNWEIGHTED)
    counts = checkpointed(holdout_counts(scored_df))
    record, *_ = run_concurrently(
        spark,
        lambda: build_holdout_record(
            counts, experiment.n_rows, len(experiment.layout), ["auc", "mse"]
        ),
        lambda: results.write_table("credit_default_roc", roc_curve(counts)),
        lambda: results.write_table(
            "credit_default_calibration", calibration_curve_from_counts(counts)
        ),
    )
    results.write_document("credit_default_risk", record)
    return scored_df.select("*", *literal_columns(record, "auc", "mse"))


def credit_default_roc_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the default model's ROC curve on the test set."""
    return roc_curve(
        holdout_counts(_build_default_experiment(spark, inputs).scored(UNWEIGHTED))
    )


def credit_default_calibration(
    spark: SparkSession, inputs: Inputs, bins: int = 3
) -> DataFrame:
    """Compute the default model's binned calibration curve on the test set."""
    scored_df = _build_default_experiment(spark, inputs).scored(UNWEIGHTED)
    return calibration_curve_from_counts(holdout_counts(scored_df), bins)


def credit_income_bracket_risk(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Fit a default model with income bracket features and fixed class weights on a 70/30 split."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs), with_loss=True).kept()
    experiment = Experiment.of(accounts, accounts.bracket_layout, LARGE_HOLDOUT)
    scored_df = experiment.scored(FIXED_WEIGHTS)
    record = experiment.record(scored_df, *ROC_AREAS)
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "credit_income_bracket_risk", record
    )
    return _with_predictions(scored_df, record)


def credit_selected_feature_risk(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Select ten features by binned mutual information and fit a class-balanced model (70/30 split)."""
    results = ResultFolder.of(spark, inputs, result_dir)
    return _score_with_selected_features(
        inputs, results, "credit_selected_feature_risk", select_by_bins
    )


def credit_knn_selected_feature_risk(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Select ten features by k-NN mutual information and fit a class-balanced model."""
    results = ResultFolder.of(spark, inputs, result_dir)
    return _score_with_selected_features(
        inputs, results, "credit_knn_selected_feature_risk", select_by_neighbours
    )


def credit_all_feature_risk(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Fit a class-balanced model on all columns with a 70/30 split and count predicted defaults."""
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    steps = lambda: fit_all_column_layout(
        accounts, exclude
    ), lambda: LARGE_HOLDOUT.is_test(accounts)
    experiment = Experiment(accounts, *run_concurrently(spark, *steps, accounts.count))
    scored_df = experiment.scored(BALANCED)
    record = experiment.record(scored_df, *ROC_AREAS, "predicted_positives")
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "credit_all_feature_risk", record
    )
    return _with_predictions(scored_df, record, "predicted_positives")


def credit_risk_without_leakage(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Evaluate the all-column model without data leakage.

    The bad balance is excluded because it is only known after the outcome. The data is split first,
    so imputation means, ordinal codes and category levels are fitted on the training set only.
    """
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    is_test, n_rows = run_concurrently(
        spark, lambda: LARGE_HOLDOUT.is_test(accounts), accounts.count
    )
    layout = fit_all_column_layout(accounts.filter(~is_test), {LOSS, *exclude})
    experiment = Experiment(accounts, layout, is_test, n_rows)
    scored_df = experiment.scored(BALANCED)
    record = experiment.record(scored_df, *ROC_AREAS)
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "credit_risk_without_leakage", record
    )
    return _with_predictions(scored_df, record)


def credit_logistic_coefficients(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the default model's coefficients and final objective value."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs))
    return _coefficient_table(spark, fit_default_model(accounts), accounts.n_rows).drop(
        "position"
    )


def credit_balanced_coefficients(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the coefficients of the class-balanced model fitted on all encoded columns."""
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    layout, n_rows = run_concurrently(
        spark, lambda: fit_all_column_layout(accounts), accounts.count
    )
    return _coefficient_table(
        spark, fit_logistic(accounts, layout, LABEL, BALANCED), n_rows
    )


def _build_default_experiment(spark: SparkSession, inputs: Inputs) -> Experiment:
    accounts = ImputedAccounts.of(read_accounts(spark, inputs)).kept()
    return Experiment.of(accounts, accounts.default_layout, SMALL_HOLDOUT)


def _score_with_selected_features(
    inputs: Inputs,
    results: ResultFolder,
    name: str,
    selector: Callable[[DataFrame, FeatureLayout], FeatureLayout],
) -> DataFrame:
    accounts = ImputedAccounts.of(
        read_accounts(results.spark, inputs), with_loss=True
    ).kept()
    experiment = Experiment.of(
        accounts,
        lambda: selector(accounts.rows, accounts.bracket_layout()),
        LARGE_HOLDOUT,
    )
    scored_df = experiment.scored(BALANCED)
    record = {
        **experiment.record(scored_df, *ROC_AREAS),
        "selected": experiment.layout.names,
    }
    results.write_document(name, record)
    return _with_predictions(scored_df, record, "selected")


def _with_predictions(
    scored_df: DataFrame, record: Mapping, *extra_fields: str
) -> DataFrame:
    prediction = predicts_positive(col("probability")).cast("int").alias("prediction")
    return scored_df.select(
        "*", prediction, *literal_columns(record, *ROC_AREAS, *extra_fields)
    )


def _coefficient_table(
    spark: SparkSession, model: LinearModel, n_rows: int
) -> DataFrame:
    return create_local_frame(
        spark,
        [(*term, n_rows, model.objective) for term in model.terms()],
        "position int, term string, coefficient double, n_rows bigint, objective double",
    )

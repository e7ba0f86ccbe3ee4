"""Feature encoding, drift detection and batch scoring for new credit applications.

Everything is fitted on the accounts, so no application affects the result of another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from shelfscore.functions.income import income_bracket
from shelfscore.functions.numbers import to_nullable_double
from shelfscore.operators import trees
from shelfscore.operators.columns import numeric_columns, text_columns
from shelfscore.operators.drift import compute_psi
from shelfscore.operators.encoding import FeatureLayout
from shelfscore.operators.linear import LinearModel
from shelfscore.operators.metrics import predicts_positive
from shelfscore.plans.credit.accounts import INCOME, LABEL, read_accounts
from shelfscore.plans.credit.features import (
    ImputedAccounts,
    fit_all_column_layout,
    filter_complete_accounts,
)
from shelfscore.plans.credit.forest import fit_account_forest
from shelfscore.plans.credit.loss import fit_loss_model
from shelfscore.plans.credit.risk import fit_default_model
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

_FOREST_MODEL_NAME = "default_forest"


def store_default_model(inputs: Inputs, results: ResultFolder, name: str) -> None:
    """Fit the default model and save it with its fill value and category levels."""
    model = fit_default_model(ImputedAccounts.of(read_accounts(results.spark, inputs)))
    results.write_document(name, model.to_document())


def score_applications(
    applications: DataFrame, model: LinearModel, *extra_columns: str
) -> DataFrame:
    """Return the ``probability`` of default and ``prediction``, both null if income is missing."""
    scored = applications.select(
        "application_id", *extra_columns, model.probability().alias("probability")
    )
    return scored.withColumn(
        "prediction", predicts_positive(col("probability")).cast("int")
    )


def application_income_brackets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign each application to an income bracket.

    Applications with missing income fall into the top bracket, flagged by ``income_missing``.
    """
    return read_table(spark, inputs, "credit_applications").select(
        "application_id",
        income_bracket(INCOME).alias("income_bracket"),
        to_nullable_double(INCOME).isNull().alias("income_missing"),
    )


def application_drift(spark: SparkSession, inputs: Inputs, bins: int = 10) -> DataFrame:
    """Compute the population stability index per column, comparing applications to accounts.

    By convention, a ``psi`` below 0.1 is stable and one above 0.25 calls for retraining.
    """
    applications = read_table(spark, inputs, "credit_applications")
    accounts = read_accounts(spark, inputs)
    account_only = set(accounts.columns) - set(applications.columns)
    numeric_cols = numeric_columns(accounts, account_only)
    text_cols = text_columns(accounts, account_only)
    return compute_psi(accounts, applications, numeric_cols, text_cols, bins)


def application_features(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Encode applications with a layout fitted on the accounts, using only shared columns.

    The layout is saved as ``application_layout`` and reloaded before it is applied.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    applications = read_table(spark, inputs, "credit_applications")
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    layout = fit_all_column_layout(
        accounts, set(accounts.columns) - set(applications.columns)
    )
    layout.store(results, "application_layout")
    return FeatureLayout.load(results, "application_layout").encode(
        applications, "application_id"
    )


def application_forest_scores(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every application with the saved forest and write ``application_forest_scores``.

    ``model_dir`` is the result folder of an earlier run; if it is set, accounts are not read.
    Otherwise, ``default_forest`` is trained first on the columns shared with applications.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    applications = read_table(spark, inputs, "credit_applications")
    model_folder = ResultFolder(spark, model_dir) if model_dir else results
    if not model_dir:
        store_default_forest(
            read_accounts(spark, inputs), applications.columns, model_folder
        )
    return results.write_table(
        "application_forest_scores", score_by_forest(applications, model_folder)
    )


def store_default_forest(
    accounts: DataFrame, columns: Sequence[str], model_folder: ResultFolder
) -> None:
    """Train the forest on ``columns`` and save it with its category levels and fill values."""
    excluded_columns = set(accounts.columns) - set(columns)
    layout, forest = fit_account_forest(
        filter_complete_accounts(accounts), excluded_columns
    )
    model_folder.write_model(_FOREST_MODEL_NAME, forest)
    layout.store(model_folder, f"{_FOREST_MODEL_NAME}_layout")


def score_by_forest(applications: DataFrame, model_folder: ResultFolder) -> DataFrame:
    """Return the ``probability`` of default and ``prediction`` from the saved forest."""
    encoded = FeatureLayout.load(model_folder, f"{_FOREST_MODEL_NAME}_layout").encode(
        applications, "application_id"
    )
    forest = RandomForestRegressionModel.load(model_folder.path(_FOREST_MODEL_NAME))
    scored = trees.predict(forest, encoded, "probability").drop("features")
    return scored.withColumn(
        "prediction", predicts_positive(col("probability")).cast("int")
    )


def application_default_scores(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Train, save and reload ``default_model``, then write its score for every application."""
    results = ResultFolder.of(spark, inputs, result_dir)
    applications = read_table(spark, inputs, "credit_applications")
    store_default_model(inputs, results, "default_model")

    model = LinearModel.from_document(results.read_document("default_model"))
    scores = score_applications(applications, model)
    return results.write_table("application_default_scores", scores)


def application_expected_loss(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Sum the expected loss (probability of default times loss given default) per channel."""
    applications = read_table(spark, inputs, "credit_applications")
    accounts = ImputedAccounts.of(read_accounts(spark, inputs), with_loss=True)
    default_model = fit_default_model(accounts)
    loss_model = fit_loss_model(accounts)
    return (
        applications.withColumn(LABEL, lit(1.0))
        .withColumns(
            {"chance": default_model.probability(), "loss": loss_model.response()}
        )
        .groupBy("channel")
        .agg(
            count("*").alias("n_applications"),
            count("chance").alias("n_scored"),
            zeroifnull(F.sum("chance")).alias("expected_defaults"),
            zeroifnull(F.sum(col("chance") * col("loss"))).alias("expected_loss"),
        )
    )

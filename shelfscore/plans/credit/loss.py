"""Linear regression model for the balance lost on an account.

The label is one of its features, so it predicts the loss conditional on the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfscore.operators.linear import LinearModel, fit_least_squares
from shelfscore.operators.metrics import mse
from shelfscore.plans.credit.accounts import KEY, LOSS, read_accounts
from shelfscore.plans.credit.evaluation import literal_columns
from shelfscore.plans.credit.features import ImputedAccounts
from shelfscore.plans.credit.samples import SMALL_HOLDOUT
from shelfscore.session import run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs


def fit_loss_model(accounts: ImputedAccounts) -> LinearModel:
    """Fit a least-squares model of the bad balance on all usable accounts."""
    return fit_least_squares(accounts.rows, accounts.loss_layout(), LOSS)


def credit_loss_estimate(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Fit the loss model on 80% of accounts and report total predicted loss and MSE on the rest.

    Predictions are not clipped, so negative ones lower the total.
    """
    accounts = ImputedAccounts.of(read_accounts(spark, inputs), with_loss=True)
    layout, is_test = run_concurrently(
        spark, accounts.loss_layout, lambda: SMALL_HOLDOUT.is_test(accounts.rows)
    )
    model = fit_least_squares(accounts.rows.filter(~is_test), layout, LOSS)
    scored = accounts.rows.select(
        KEY, LOSS, is_test.alias("is_test"), model.response().alias("prediction")
    )
    metrics = scored.filter("is_test").agg(
        count("*").alias("n_test"),
        F.sum("prediction").alias("total_predicted_loss"),
        mse(col(LOSS), col("prediction")).alias("mse"),
    )
    record = {
        "n_rows": accounts.n_rows,
        "n_features": len(layout),
        **metrics.first().asDict(),
    }
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "credit_loss_estimate", record
    )
    return scored.select("*", *literal_columns(record, "total_predicted_loss", "mse"))


def credit_loss_coefficients(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the loss model's coefficients and its training MSE."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs), with_loss=True)
    model = fit_loss_model(accounts)
    train_mse = model.objective / accounts.n_rows
    return create_local_frame(
        spark,
        [
            (term, coefficient, accounts.n_rows, train_mse)
            for _, term, coefficient in model.terms()
        ],
        "term string, coefficient double, n_rows bigint, mse double",
    )

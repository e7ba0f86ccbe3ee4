"""Entry point for the eight credit study analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from shelfscore.plans.credit import feature_selection, forest, loss, risk
from shelfscore.plans.runs import Step, run_steps
from shelfscore.session import MAX_CONCURRENT_STEPS
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

ANALYSES = (
    risk.credit_default_risk,
    loss.credit_loss_estimate,
    risk.credit_income_bracket_risk,
    risk.credit_selected_feature_risk,
    feature_selection.credit_feature_significance,
    risk.credit_all_feature_risk,
    forest.credit_forest_risk,
    forest.credit_forest_cross_validation,
)

_COMPARISON_SCHEMA = "n_rows bigint, n_features int, n_test bigint, auc double, auc_hard double, mse double"


def credit_study_run(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    names: Sequence[str] | None = None,
    at_once: int = MAX_CONCURRENT_STEPS,
) -> DataFrame:
    """Run the named credit analyses (all by default) and return a comparison of their metrics.

    Each analysis reads the raw accounts and is independent of the others. Pass the ``result_dir``
    of an interrupted run to resume it, skipping completed analyses. Metrics that an analysis does
    not report are null.
    """
    steps = {
        analysis.__name__: Step(analysis, ("credit_accounts",)) for analysis in ANALYSES
    }
    records = run_steps(
        steps, names, inputs, ResultFolder.for_run(spark, result_dir), at_once
    )
    return records.withColumn("fields", from_json("record", _COMPARISON_SCHEMA)).select(
        col("name").alias("analysis"), "fields.*", "record"
    )

"""Random forest models that predict default from all encoded account columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct, when

from shelfscore.operators import trees
from shelfscore.operators.encoding import FeatureLayout
from shelfscore.operators.metrics import accuracy, predicts_positive
from shelfscore.operators.profile import fit_histogram_bucket
from shelfscore.operators.splits import stratified_folds
from shelfscore.operators.weights import CLASSES, class_sizes, require_both_classes
from shelfscore.plans.credit.accounts import (
    KEY,
    LABEL,
    LOSS,
    is_defaulted,
    read_accounts,
)
from shelfscore.plans.credit.evaluation import (
    ROC_AREAS,
    holdout_counts,
    build_holdout_record,
    literal_columns,
)
from shelfscore.plans.credit.features import (
    fit_all_column_layout,
    filter_complete_accounts,
)
from shelfscore.plans.credit.samples import FOREST_HOLDOUT, N_FOLDS
from shelfscore.session import (
    checkpointed,
    saturates_cluster,
    run_concurrently,
    create_local_frame,
    repartition_deterministically,
)
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

# The maximum tree depth, the candidate depths for cross-validation, and the number of
# histogram bins used to derive the forest's class labels.
FOREST_DEPTH = 8
CANDIDATE_DEPTHS = (8, 10)
LABEL_BINS = 10

_FIRST_PARTITION_ROWS = 750


def fit_account_forest(
    accounts: DataFrame, exclude: Collection[str], depth: int = FOREST_DEPTH
) -> tuple[FeatureLayout, RandomForestRegressionModel]:
    """Encode the non-excluded columns of complete accounts and train a forest on all rows."""
    layout, class_counts = run_concurrently(
        accounts.sparkSession,
        lambda: fit_all_column_layout(accounts, exclude),
        lambda: class_sizes(accounts, LABEL),
    )
    require_both_classes(class_counts)
    examples = _build_examples(
        accounts, layout, sum(class_counts.values()), _FIRST_PARTITION_ROWS
    )
    return layout, trees.fit_forest(examples, LABEL, depth)


def credit_forest_risk(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Fit a random forest on 80% of the complete accounts and evaluate it on the rest.

    ``label`` and ``prediction`` are histogram bin indices of the outcome: 1 for no default and 11
    for a default.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    layout, is_test, label, n_rows = run_concurrently(
        spark,
        lambda: fit_all_column_layout(accounts),
        lambda: FOREST_HOLDOUT.is_test(accounts),
        lambda: fit_histogram_bucket(accounts, LABEL, LABEL_BINS),
        accounts.count,
    )
    require_both_classes(class_sizes(accounts.filter(~is_test), LABEL))
    extra_columns = label.alias("label"), is_test.alias("is_test")
    examples = checkpointed(
        _build_examples(accounts, layout, n_rows, _FIRST_PARTITION_ROWS, *extra_columns)
    )
    model = trees.fit_forest(examples.filter(~col("is_test")), LABEL, depth)
    # Checkpoint the scores: they are expensive to compute and feed both the metrics and the output.
    scored = checkpointed(
        trees.predict(model, examples, "probability").drop("features")
    )
    record = build_holdout_record(holdout_counts(scored), n_rows, len(layout))
    results.write_document("credit_forest_risk", record)

    prediction = when(predicts_positive(col("probability")), LABEL_BINS + 1).otherwise(
        1
    )
    metric_columns = literal_columns(record, *ROC_AREAS)
    return scored.drop(LABEL).select(
        "*", prediction.alias("prediction"), *metric_columns
    )


def credit_forest_importance(
    spark: SparkSession, inputs: Inputs, exclude: Collection[str] = (LOSS,)
) -> DataFrame:
    """Rank the features by their impurity-based importance in a random forest.

    The bad balance is excluded by default because it leaks the label. The metric is biased
    towards high-cardinality features, so compare features of similar cardinality.
    """
    layout, model = fit_account_forest(
        filter_complete_accounts(read_accounts(spark, inputs)), exclude
    )
    importances = model.featureImportances.toArray()
    ranked = sorted(zip(layout.features, importances), key=lambda entry: -entry[1])
    return create_local_frame(
        spark,
        [
            (rank, f.name, f.source, importance)
            for rank, (f, importance) in enumerate(ranked, start=1)
        ],
        "place int, feature string, source_column string, importance double",
    )


def credit_forest_cross_validation(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    folds: int = N_FOLDS,
) -> DataFrame:
    """Compare forest depths by accuracy using stratified k-fold cross-validation.

    Each fold's forest is trained once at the maximum depth and truncated for the smaller depths.
    ``majority_share`` is the baseline accuracy of always predicting the fold's majority class.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    layout, fold_column, class_counts = run_concurrently(
        spark,
        lambda: fit_all_column_layout(accounts),
        lambda: stratified_folds(accounts, KEY, LABEL, CLASSES, folds),
        lambda: class_sizes(accounts, LABEL),
    )
    require_both_classes(class_counts, at_least=folds)
    n_rows = sum(class_counts.values())
    encoded = _build_examples(
        accounts,
        layout,
        n_rows,
        folds * _FIRST_PARTITION_ROWS,
        fold_column.alias("fold"),
    )
    examples = checkpointed(encoded)

    def evaluate_fold(fold: int) -> list[dict]:
        model = trees.fit_forest(
            examples.filter(col("fold") != fold), LABEL, max(depths)
        )
        scored = trees.predict_at_depths(
            model, examples.filter(col("fold") == fold), depths
        )
        n_test, n_defaults, *accuracies = scored.agg(
            count("*"),
            count_if(is_defaulted()),
            *[accuracy(is_defaulted(), col(f"prediction_{depth}")) for depth in depths],
        ).first()
        fold_stats = {
            "fold": fold,
            "n_train": n_rows - n_test,
            "n_test": n_test,
            "majority_share": max(n_defaults, n_test - n_defaults) / n_test,
        }
        return [
            {"max_depth": d, **fold_stats, "accuracy": a}
            for d, a in zip(depths, accuracies)
        ]

    # Run the folds sequentially when a single fit already saturates the cluster.
    parallelism = 1 if saturates_cluster(spark, n_rows) else folds
    tasks = [partial(evaluate_fold, fold) for fold in range(folds)]
    fold_scores = run_concurrently(spark, *tasks, at_once=parallelism)
    scores = [score for depth_scores in zip(*fold_scores) for score in depth_scores]
    results.write_document(
        "credit_forest_cross_validation",
        {"n_rows": n_rows, "n_features": len(layout), "folds": scores},
    )
    return create_local_frame(
        spark,
        [score.values() for score in scores],
        "max_depth int, fold int, n_train bigint, n_test bigint, majority_share double, "
        "accuracy double",
    )


def _build_examples(
    accounts: DataFrame,
    layout: FeatureLayout,
    n_rows: int,
    first_partition_rows: int,
    *extra_columns: Column,
) -> DataFrame:
    """Repartition accounts deterministically, building feature vectors only after the shuffle."""
    # Evaluating ``extra_columns`` alongside the vector makes the generated method too large to compile.
    indexed = layout.with_codes(accounts).withColumn(
        "_kept", struct(KEY, LABEL, *extra_columns)
    )
    repartitioned = repartition_deterministically(
        indexed, KEY, n_rows, first_partition_rows
    )
    return repartitioned.select("_kept.*", layout.vector().alias("features"))

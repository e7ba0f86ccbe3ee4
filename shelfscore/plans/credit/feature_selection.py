"""Feature selection for predicting account default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscore.functions.numbers import to_nullable_double
from shelfscore.operators import selection
from shelfscore.operators.columns import numeric_columns
from shelfscore.operators.encoding import FeatureLayout
from shelfscore.operators.neighbour_information import estimate_mutual_information
from shelfscore.plans.credit.accounts import (
    KEY,
    LABEL,
    is_defaulted,
    has_outcome,
    read_accounts,
)
from shelfscore.plans.credit.features import (
    ImputedAccounts,
    fit_all_column_layout,
    filter_complete_accounts,
    store_model_table,
)
from shelfscore.session import create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs

N_SELECTED = 10


def select_by_bins(
    accounts: DataFrame, layout: FeatureLayout, k: int = N_SELECTED
) -> FeatureLayout:
    """Select the top ``k`` features by mutual information with default, using ten bins."""
    scores = selection.binned_information(accounts, layout, LABEL)
    return layout.keep(selection.top_k_indices(scores, k))


def select_by_neighbours(
    accounts: DataFrame, layout: FeatureLayout, k: int = N_SELECTED
) -> FeatureLayout:
    """Select the top ``k`` features by k-NN mutual information with default.

    Unlike the binned estimate, this does not collapse a long-tailed feature into a single bin.
    """
    estimates = estimate_mutual_information(
        accounts, layout.columns(), is_defaulted(), KEY
    )
    return layout.keep(
        selection.top_k_indices([estimate.information for estimate in estimates], k)
    )


def credit_mutual_information(
    spark: SparkSession,
    inputs: Inputs,
    result_dir: str | None = None,
    k: int = N_SELECTED,
) -> DataFrame:
    """Score every encoded feature by its mutual information with default and flag the top ``k``.

    Writes the accounts with only the selected features to ``credit_selected_features``.
    """
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    layout = fit_all_column_layout(accounts)
    scores = selection.binned_information(accounts, layout, LABEL)
    top_indices = selection.top_k_indices(scores, k)
    results = ResultFolder.of(spark, inputs, result_dir)
    store_model_table(
        results, "credit_selected_features", accounts, layout.keep(top_indices)
    )
    return create_local_frame(
        spark,
        [(i, name, scores[i], i in top_indices) for i, name in enumerate(layout.names)],
        "position int, feature string, information double, is_selected boolean",
    )


def credit_mutual_information_knn(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each numeric column's mutual information with default using k-NN (k = 3).

    Nothing is imputed: each column is scored on the ``n`` labelled accounts that have a value.
    """
    accounts = read_accounts(spark, inputs).filter(has_outcome())
    names = numeric_columns(accounts, [KEY, LABEL])
    estimates = estimate_mutual_information(
        accounts, [to_nullable_double(name) for name in names], is_defaulted(), KEY
    )
    return create_local_frame(
        spark,
        [(name, *estimate) for name, estimate in zip(names, estimates)],
        "column_name string, n bigint, information double",
    )


def credit_chi2_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run a chi-squared test of every non-negative encoded feature against default.

    Feature values are treated as counts.
    """
    accounts = filter_complete_accounts(read_accounts(spark, inputs))
    layout = fit_all_column_layout(accounts)
    scores = selection.chi2_scores(accounts, layout, LABEL)
    return create_local_frame(
        spark,
        [(i, name, *scores[i]) for i, name in enumerate(layout.names)],
        "position int, feature string, chi2 double, p_value double",
    )


def credit_feature_significance(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Rank-encode the ten selected features and order them by p-value, least significant first."""
    accounts = ImputedAccounts.of(read_accounts(spark, inputs), with_loss=True)
    layout = select_by_bins(accounts.rows, accounts.bracket_layout())
    scores = selection.chi2_scores_of_ranks(accounts.rows, layout, LABEL)
    sorted_scores = selection.sort_by_p_value_desc(layout.names, scores)
    ranking = [
        {"feature": name, **score._asdict(), "place": rank}
        for rank, (name, score) in enumerate(sorted_scores, start=1)
    ]
    ResultFolder.of(spark, inputs, result_dir).write_document(
        "credit_feature_significance",
        {"n_rows": accounts.n_rows, "n_features": len(layout), "ranking": ranking},
    )
    return create_local_frame(
        spark,
        [entry.values() for entry in ranking],
        "feature string, chi2 double, p_value double, place int",
    )

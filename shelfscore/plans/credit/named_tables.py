"""Feature tables with one named column per feature, for tools that do not support vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, when

from shelfscore.operators.columns import deduplicate_column_names, stack
from shelfscore.operators.encoding import FeatureLayout
from shelfscore.plans.credit.accounts import KEY, LABEL, is_defaulted, read_accounts
from shelfscore.plans.credit.feature_selection import select_by_bins
from shelfscore.plans.credit.features import (
    ImputedAccounts,
    fit_all_column_layout,
    filter_complete_accounts,
)
from shelfscore.session import run_concurrently, create_local_frame
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs


def credit_named_feature_tables(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Write the full and top-ten feature tables with named columns, and summarise each column.

    The tables are ``credit_named_all`` and ``credit_named_selected``. Column names are sanitised
    and deduplicated case-insensitively; the original feature name is kept in the column metadata.
    The returned counts and sums are computed from the written tables.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    accounts = read_accounts(spark, inputs)
    complete = filter_complete_accounts(accounts)
    imputed = ImputedAccounts.of(accounts, with_loss=True)
    full_layout, selected_layout = run_concurrently(
        spark,
        lambda: fit_all_column_layout(complete),
        lambda: select_by_bins(imputed.rows, imputed.bracket_layout()),
    )
    full_summary, selected_summary = run_concurrently(
        spark,
        lambda: _store_and_describe(results, "all", complete, full_layout),
        lambda: _store_and_describe(results, "selected", imputed.rows, selected_layout),
    )
    return full_summary.unionByName(selected_summary)


def _store_and_describe(
    results: ResultFolder, table: str, accounts: DataFrame, layout: FeatureLayout
) -> DataFrame:
    names = deduplicate_column_names(layout.names, taken=[KEY, LABEL], plain=True)
    columns = [
        feature.column().alias(name, metadata={"feature": feature.name})
        for feature, name in zip(layout.features, names)
    ]
    encoded = layout.with_codes(accounts).select(KEY, LABEL, *columns)
    feature_table = results.write_table(f"credit_named_{table}", encoded)
    value = col("value")
    column_stats = (
        stack(feature_table, array(*names).cast("array<double>"), LABEL)
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count_if(value != 0).alias("n_nonzero"),
            F.sum(value).alias("total"),
            F.sum(when(is_defaulted(), value)).alias("total_bad"),
        )
    )
    column_mapping = create_local_frame(
        results.spark,
        [(table, i, *pair) for i, pair in enumerate(zip(layout.names, names))],
        "table_name string, position int, feature string, column_name string",
    )
    summary = column_mapping.join(column_stats, "position", "left").fillna(0)
    return summary.select(*column_mapping.columns, *column_stats.columns[1:])

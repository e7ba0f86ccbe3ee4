"""Ingestion and exploratory profiling of credit accounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from shelfscore.functions.income import income_bracket
from shelfscore.functions.numbers import to_nullable_double
from shelfscore.operators import profile
from shelfscore.operators.checks import require_unique_key
from shelfscore.operators.columns import nan_to_null, numeric_columns, text_columns
from shelfscore.operators.impute import fill_with_medians
from shelfscore.operators.ordering import add_row_numbers, add_dense_ranks
from shelfscore.operators.weights import CLASSES
from shelfscore.session import run_concurrently
from shelfscore.sources.results import ResultFolder
from shelfscore.sources.tables import Inputs, read_table

KEY, LABEL, LOSS = "row_id", "bad", "bad_balance"
SCORE, INCOME = "vantage3_score", "annual_income"

# The label is 1 for a default, 0 for no default and -1 for an undetermined outcome.
UNDETERMINED = -1.0

CONTINUOUS_COLUMNS = (SCORE, "utilization", "credit_limit", "net_cash_flow")
RANKED_COLUMNS = ("state_code", INCOME, LOSS, "net_cash_flow")


def read_accounts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the full credit accounts table."""
    return read_table(spark, inputs, "credit_accounts")


def has_outcome() -> Column:
    """Return a predicate matching accounts with a known outcome (label 0 or 1)."""
    return col(LABEL).isin(*CLASSES)


def is_defaulted() -> Column:
    """Return a predicate matching defaulted accounts (the positive class)."""
    return col(LABEL) == 1


def credit_accounts_load(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Store the accounts as ``clean_credit_accounts`` with NaN made null, and report the gaps.

    Returns a row per column with its kind and its numbers of replaced, null and distinct values.
    """
    results = ResultFolder.of(spark, inputs, result_dir)
    accounts = require_unique_key(read_accounts(spark, inputs), KEY)
    clean_accounts, nan_counts = run_concurrently(
        spark,
        lambda: results.write_table("clean_credit_accounts", nan_to_null(accounts)),
        lambda: profile.nan_counts(accounts),
    )
    name = col("column_name")
    nan_count_map = map_from_arrays(
        lit(list(nan_counts)), lit(list(nan_counts.values()))
    )
    return profile.profile_columns(clean_accounts).select(
        name,
        when(name.isin(text_columns(clean_accounts)), "text")
        .otherwise("number")
        .alias("kind"),
        "n_rows",
        zeroifnull(try_element_at(nan_count_map, name))
        .cast("bigint")
        .alias("n_nan_replaced"),
        "n_null",
        "n_distinct",
    )


def credit_numeric_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for every numeric account column."""
    accounts = read_accounts(spark, inputs)
    return profile.describe(accounts, numeric_columns(accounts, [KEY]))


def credit_numeric_profile_approx(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Profile every numeric account column in one pass, approximating quartiles and cardinality."""
    accounts = read_accounts(spark, inputs)
    return profile.describe_approximately(accounts, numeric_columns(accounts, [KEY]))


def credit_histograms(spark: SparkSession, inputs: Inputs, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of every numeric account column."""
    accounts = read_accounts(spark, inputs)
    return profile.histograms(accounts, numeric_columns(accounts, [KEY]), bins)


def credit_balance_bins(
    spark: SparkSession, inputs: Inputs, bins: int = 10
) -> DataFrame:
    """Bin the bad balance. The bin index is the number of histogram edges at or below the value."""
    accounts = read_accounts(spark, inputs)
    return accounts.select(
        KEY, profile.fit_histogram_bucket(accounts, LOSS, bins).alias("balance_bin")
    )


def credit_median_fill(
    spark: SparkSession, inputs: Inputs, columns: Sequence[str] = CONTINUOUS_COLUMNS
) -> DataFrame:
    """Impute missing values in continuous account columns with their exact interpolated medians."""
    return fill_with_medians(
        read_accounts(spark, inputs).select(KEY, *columns), columns
    )


def credit_rank_codes(
    spark: SparkSession, inputs: Inputs, columns: Sequence[str] = RANKED_COLUMNS
) -> DataFrame:
    """Encode string and numeric account columns as dense ranks."""
    return add_dense_ranks(read_accounts(spark, inputs), KEY, columns)


def credit_income_order(
    spark: SparkSession, inputs: Inputs, result_dir: str | None = None
) -> DataFrame:
    """Assign row numbers by descending income and write the accounts to files in that order."""
    incomes = read_accounts(spark, inputs).select(KEY, INCOME)
    ordered = add_row_numbers(incomes, [desc(INCOME), KEY], "place")
    one_based = ordered.withColumn("place", col("place") + 1)
    return ResultFolder.of(spark, inputs, result_dir).write_table(
        "credit_income_order", one_based
    )


def income_bracket_default_rates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the default rate, mean score and mean loss on default per income bracket."""
    return (
        read_accounts(spark, inputs)
        .groupBy(income_bracket(INCOME).alias("income_bracket"))
        .agg(
            count("*").alias("n_accounts"),
            count_if(has_outcome()).alias("n_labelled"),
            avg(when(has_outcome(), col(LABEL))).alias("default_rate"),
            avg(to_nullable_double(SCORE)).alias("mean_score"),
            avg(when(is_defaulted(), to_nullable_double(LOSS))).alias(
                "mean_bad_balance"
            ),
        )
    )

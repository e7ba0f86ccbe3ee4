"""Income brackets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from shelfscore.functions.numbers import to_nullable_double

# (inclusive upper bound of annual income, label) for each bracket. The top bracket is unbounded.
INCOME_BRACKETS = (
    (10_000, "0-10k"),
    (30_000, "11k-30k"),
    (60_000, "31k-60k"),
    (100_000, "61k-100k"),
    (200_000, "101k-200k"),
    (300_000, "201k-300k"),
    (1_000_000, "301k-1M"),
)
TOP_BRACKET = "1.1M+"


def income_bracket(
    income: Column | str, missing_label: str | None = TOP_BRACKET
) -> Column:
    """Map an income to its bracket label.

    A missing income matches no upper bound, so it defaults to the top bracket. Set
    ``missing_label`` to use a different label, or to ``None`` to return null.
    """
    amount = to_nullable_double(income)
    bracket = when(amount.isNull(), lit(missing_label))
    for upper_bound, label in INCOME_BRACKETS:
        bracket = bracket.when(amount <= upper_bound, label)
    return bracket.otherwise(TOP_BRACKET)

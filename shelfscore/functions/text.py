"""Parsing and tokenization of review fields and product titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    lower,
    right,
    split,
    struct,
    substring_index,
    when,
)

# "[helpful, total]": two unsigned integers, with any number of spaces around each part.
_VOTE_PAIR = r"\A *+\[ *+[0-9]++ *+, *+[0-9]++ *+\] *+\z"
_YEAR = r"\A[0-9]{4}\z"


def vote_pair(text: Column) -> Column:
    """Parse ``"[2, 3]"`` into a struct of ``helpful_votes`` and ``total_votes``.

    Returns null if the text is malformed or either number overflows a 64-bit integer.
    """
    helpful = substring_index(substring_index(text, ",", 1), "[", -1).try_cast("bigint")
    total = substring_index(substring_index(text, ",", -1), "]", 1).try_cast("bigint")
    return when(
        text.rlike(_VOTE_PAIR) & helpful.isNotNull() & total.isNotNull(),
        struct(helpful.alias("helpful_votes"), total.alias("total_votes")),
    )


def review_year(text: Column) -> Column:
    """Extract the trailing four-digit year of a date like ``"09 13, 2009"``, or null if absent."""
    suffix = right(text, lit(4))
    return when(suffix.rlike(_YEAR), suffix.cast("bigint"))


def tokenize(text: Column) -> Column:
    """Lowercase the text and split it on single spaces, keeping empty tokens."""
    # The UNICODE collation makes case mapping independent of the executor's locale.
    lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
    return split(lowercased, " ")

"""Strict parsing of CSV lines and numeric fields.

Spark's CSV reader is permissive, so a line truncated inside a quoted field would parse as a record.
These expressions accept only well-formed lines, which lets a job quarantine malformed ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, when

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_QUOTED_FIELD = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_FIELD = r'[^,"]*+'
_FIELD = rf'(?:"{_QUOTED_FIELD}"|{_UNQUOTED_FIELD})'
_NEXT_FIELD = rf'\G"?+((?<="){_QUOTED_FIELD}|{_UNQUOTED_FIELD})"?+,'
_INTEGER = r"\A[+-]?[0-9]++\z"
_SHORT_INTEGER = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_valid_record(line: Column, n_fields: int) -> Column:
    """Check whether the line consists of exactly ``n_fields`` well-formed fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}\z")


def split_raw_fields(line: Column) -> Column:
    """Split a well-formed line into fields, stripping outer quotes. Inner quotes stay escaped."""
    return regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD), 1)


def unquote(field: Column) -> Column:
    """Unescape doubled quotes in a raw field, returning null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def parse_double(text: Column) -> Column:
    """Parse a finite double or return null. Rejects spaces, ``NaN`` and suffixes like ``1d``."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < float("inf")), value)


def parse_bigint(text: Column) -> Column:
    """Parse a 64-bit integer, returning null on malformed input or overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def value_class(text: Column) -> Column:
    """Classify an unquoted field as ``empty``, ``integer``, ``decimal`` or ``other``."""
    return (
        when(text.isNull(), "empty")
        .when(~text.rlike(_DECIMAL), "other")
        .when(text.rlike(_SHORT_INTEGER), "integer")
        .otherwise("decimal")
    )

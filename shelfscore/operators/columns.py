"""Helpers for selecting columns by type and unpivoting columns into rows."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, isnan, lit, posexplode, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from shelfscore.functions.numbers import (
    literal_array,
    named,
    to_nullable_double,
    normalize_negative_zero,
)


def _columns_of_type(df: DataFrame, types, exclude: Collection[str]) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType, exclude)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN, in schema order."""
    return _columns_of_type(df, (FloatType, DoubleType), ())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, leaving all other values unchanged."""
    return df.withColumns(
        {name: when(~isnan(named(name)), named(name)) for name in floating_columns(df)}
    )


def normalize_for_comparison(df: DataFrame, name: str) -> Column:
    """Normalize a column for equality comparison: NaN becomes null and -0.0 becomes 0.0."""
    return (
        normalize_negative_zero(to_nullable_double(name))
        if name in floating_columns(df)
        else named(name)
    )


def deduplicate_column_names(
    names: Sequence[str], taken: Collection[str], plain: bool = False
) -> list[str]:
    """Return column names that are distinct from each other and from ``taken``, ignoring case.

    Names without a collision are kept; the rest get the suffixes ``_1``, ``_2``, ... in order. With
    ``plain``, names are sanitized to ASCII letters, digits and underscores and begin with a letter.
    """
    name_counts = Counter(name.casefold() for name in (*taken, *names))
    suffixes = Counter()

    def make_unique(name: str) -> str:
        stem = (
            re.sub(r"^(?![A-Za-z])", "f_", re.sub(r"(?a)\W", "_", name))
            if plain
            else name
        )
        if stem == name and name_counts[name.casefold()] == 1:
            return name
        candidate = stem
        while name_counts[candidate.casefold()]:
            suffixes[stem.casefold()] += 1
            candidate = f"{stem}_{suffixes[stem.casefold()]}"
        name_counts[candidate.casefold()] += 1
        return candidate

    return [make_unique(name) for name in names]


def column_name_at(names: Sequence[str], position: Column | str = "position") -> Column:
    """Look up the column name at ``position`` in ``names``."""
    return get(literal_array(names, "array<string>"), position)


def stack(
    df: DataFrame, values: Column | Sequence[Column], *id_cols: Column | str
) -> DataFrame:
    """Unpivot an array, or columns of the same type, into ``position`` and ``value`` rows.

    In long format, a single aggregation can process any number of columns in one pass.
    """
    array = values if isinstance(values, Column) else F.array(*values)
    return df.select(*id_cols, posexplode(array).alias("position", "value"))


def unpivot_mixed_types(
    df: DataFrame, names: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Unpivot columns of different types without casting them.

    The result has ``position`` and one value column per type; each row populates only one of them.
    Also returns the value column that each of ``names`` maps to.
    """
    normalized = df.select(
        *[normalize_for_comparison(df, name).alias(name) for name in names]
    )
    types = list(dict.fromkeys(field.dataType for field in normalized.schema))
    value_cols = [f"value_{index}" for index in range(len(types))]
    nulls = [lit(None).cast(data_type) for data_type in types]
    stack_args, target_cols = [], []
    for position, field in enumerate(normalized.schema):
        type_idx = types.index(field.dataType)
        stack_args += [
            lit(position),
            *nulls[:type_idx],
            named(field.name),
            *nulls[type_idx + 1 :],
        ]
        target_cols.append(value_cols[type_idx])
    return (
        normalized.select(
            F.stack(lit(len(names)), *stack_args).alias("position", *value_cols)
        ),
        target_cols,
    )

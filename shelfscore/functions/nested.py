"""Accessors for the nested array and map columns of the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    map_keys,
    map_values,
    nullif,
    try_element_at,
)

ALSO_VIEWED = "also_viewed"


def first_category(paths: Column) -> Column:
    """Return the root of the first category path, or null if the array, path or name is empty."""
    return nullif(get(get(paths, 0), 0), lit(""))


def first_map_key(mapping: Column) -> Column:
    """Return the first key in storage order, or null for a null or empty map."""
    return get(map_keys(mapping), 0)


def first_map_value(mapping: Column) -> Column:
    """Return the first value in storage order, which is not necessarily the smallest."""
    return get(map_values(mapping), 0)


def get_related_items(related: Column, relation: str = ALSO_VIEWED) -> Column:
    """Return the product keys listed under ``relation``, or null if the relation is missing."""
    return try_element_at(related, lit(relation))


def related_count(related: Column, relation: str = ALSO_VIEWED) -> Column:
    """Count the items under ``relation``, returning null if it is missing and 0 if it is empty."""
    return array_size(get_related_items(related, relation))

"""Helpers for building maps from key and value arrays, and extracting map entries as columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_from_arrays_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from two parallel arrays, keeping the last value for duplicate keys."""
    distinct_keys = F.array_distinct(keys)

    def get_last_value(key: Column) -> Column:
        return F.element_at(values, -F.array_position(F.reverse(keys), key).cast("int"))

    return F.when(
        F.size(distinct_keys) == F.size(keys), F.map_from_arrays(keys, values)
    ).otherwise(
        F.map_from_arrays(distinct_keys, F.transform(distinct_keys, get_last_value))
    )


def map_to_columns(map_col: Column, keys: Mapping[str, str]) -> dict[str, Column]:
    """Extract a column for each (column name, map key) pair in ``keys``; missing keys give null."""
    return {name: F.try_element_at(map_col, F.lit(key)) for name, key in keys.items()}

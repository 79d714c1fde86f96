"""Assign surrogate keys and add dimension members without changing the existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.ordering import add_row_numbers


def next_id(stored: DataFrame) -> int:
    """Return the table's maximum ``id`` plus one, or 1 if the table is empty."""
    max_id = stored.agg(F.max("id")).first()[0]
    return 1 if max_id is None else max_id + 1


def find_new_members(
    stored: DataFrame, candidates: DataFrame, value_col: str
) -> DataFrame:
    """Return the distinct non-null values in ``candidates`` that are not in ``stored``."""
    return (
        candidates.select(value_col)
        .dropna()
        .distinct()
        .join(stored, value_col, "left_anti")
    )


def build_new_members(
    stored: DataFrame, candidates: DataFrame, value_col: str
) -> DataFrame:
    """Return the new values with ids assigned in value order, continuing from ``stored``."""
    new_members = find_new_members(stored, candidates, value_col)
    return add_row_numbers(
        new_members, [value_col], "id", start=next_id(stored)
    ).select("id", value_col)


def with_dense_ids(df: DataFrame, source_id: str, start: int) -> DataFrame:
    """Set ``id`` to consecutive values from ``start``, ordered by the unique ``source_id`` column.

    Source ids that are already contiguous are offset by a constant, which avoids a shuffle.
    Otherwise only the source ids are sorted and numbered, then joined back.
    """
    min_id, max_id, row_count = df.agg(
        F.min(source_id), F.max(source_id), F.count("*")
    ).first()
    if not row_count or max_id - min_id + 1 == row_count:
        return df.withColumn("id", F.col(source_id) - min_id + start)
    return df.join(
        add_row_numbers(df.select(source_id), [source_id], "id", start), source_id
    )

"""Select rows per key. Each task reduces its rows map-side, so hot keys shuffle little data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key."""
    return _select_row_per_key(df, keys, F.max_by, order)


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key."""
    return _select_row_per_key(df, keys, F.min_by, order)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[..., Column],
    order: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order)).alias("_chosen")
    return df.groupBy(*keys).agg(selected_row).select(*keys, "_chosen.*")


def get_top_n_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= n)


def deduplicate_rows(
    df: DataFrame, order_col: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Remove duplicate rows, keeping the one with the lowest ``order_col``; nulls compare equal.

    ``carried`` columns are excluded from the comparison and take their values from the kept row.
    """
    dedup_cols = [
        name for name in df.columns if name != order_col and name not in carried
    ]
    carried_aggs = [F.min_by(name, order_col).alias(name) for name in carried]
    return (
        df.groupBy(*dedup_cols)
        .agg(F.min(order_col).alias(order_col), *carried_aggs)
        .select(*df.columns)
    )

"""Profile multiple columns of a table in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``by``, ``column_name`` and a string ``value``."""
    string_df = df.select(*by, *(F.col(name).cast("string") for name in columns))
    return string_df.unpivot(list(by), list(columns), "column_name", "value")


def list_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null."""
    return unpivot_columns(df, columns).distinct()


def count_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact distinct counts, named ``distinct_COLUMN``; null is a value."""
    return list_distinct(df, columns).agg(
        *(
            F.count_if(F.col("column_name") == name).alias(f"distinct_{name}")
            for name in columns
        )
    )


def count_equal(
    df: DataFrame, column_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row with ``row_count`` and the null-safe match count of each column pair."""
    return df.agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(F.equal_null(*pair)).alias(name)
            for name, pair in column_pairs.items()
        ),
    )


def sketch_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute exact row and null counts and a HyperLogLog ``sketch`` per ``by`` and column."""
    # Hashing gives all columns one type and preserves empty strings, which the sketch would skip.
    hashes = [
        F.when(F.isnotnull(name), F.xxhash64(name)).alias(name) for name in columns
    ]
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_agg(name, _SKETCH_BITS).alias("sketch"),
        )
        for name in columns
    ]
    grouped_df = (
        df.select(*by, *hashes).groupBy(*by).agg(F.array(*summaries).alias("all"))
    )
    return grouped_df.select(*by, F.inline("all"))


def merge_sketches(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge :func:`sketch_columns` rows into counts and an ``estimate`` per column and ``by``."""
    return sketches_df.groupBy("column_name", *by).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Return non-null values found in at least ``1 / one_in`` of rows, with their exact ``count``.

    The first pass counts hashes to avoid shuffling long strings. At most ``one_in`` hashes per
    column can reach the threshold; the second pass counts only the values with those hashes.
    """
    values_df = (
        unpivot_columns(df, columns).dropna().withColumn("hash", F.xxhash64("value"))
    )
    is_frequent = F.col("count") * one_in >= df.agg(F.count("*")).scalar()
    frequent_hashes = (
        values_df.groupBy("column_name", "hash").count().where(is_frequent)
    )
    candidates = values_df.join(
        F.broadcast(frequent_hashes), ["column_name", "hash"], "left_semi"
    )
    return candidates.groupBy("column_name", "value").count().where(is_frequent)

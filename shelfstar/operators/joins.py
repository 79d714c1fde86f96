"""Equi-joins that handle data skew, where one key holds a large share of the rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.session import run_concurrently, shuffle_partitions
from shelfstar.sources import files
from shelfstar.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.shelfstar.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLES_PER_SALT = 4
# Salted keys are hash-partitioned, which only balances the load if each partition gets many.
_SALTS_PER_PARTITION = 16
_BLOOM_FILTER_WORDS = 2**20
_TILE_COLUMNS = ("_down", "_across")


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_size_in_memory(table: DataFrame, limit: int) -> int | None:
    """Estimate the size of ``table`` in bytes, or return None if its files are too large to scan.

    The compression ratio can be arbitrarily high, so rows are measured even for very small files.
    """
    if not files.is_input_within_size(table, limit // 4):
        return None
    row_size = F.octet_length(F.struct("*").cast("string")) + 16 * len(table.columns)
    return table.coalesce(1).agg(F.sum(row_size)).first()[0] or 0


def estimate_hot_key_salts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from the hash of each hot key to its number of salts.

    A key is hot if it would fill more than half of an average shuffle partition and has at least
    a few hundred rows, so it always has far fewer salts than rows. Counts are estimated from a
    random sample, which can only affect partitioning, never the join result.
    """
    sample_df = df.select(F.xxhash64(*keys).alias("hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    key_counts = sample_df.groupBy("hash").count()
    avg_partition_rows = key_counts.agg(F.sum("count")).scalar() / shuffle_partitions(
        df.sparkSession
    )
    min_samples = F.lit(_MIN_SAMPLES_PER_SALT)
    hot_keys = key_counts.where(
        F.col("count") > F.greatest(avg_partition_rows / 2, min_samples)
    )
    num_salts = F.ceil(
        F.col("count")
        / F.greatest(avg_partition_rows / _SALTS_PER_PARTITION, min_samples)
    )
    return dict(hot_keys.select("hash", num_salts).collect())


def _salt_count(key_hash: Column, hot_key_salts: Mapping[int, int]) -> Column:
    """Return a row's salt count, rounded up to a power of two to need only a few set lookups."""
    hashes_by_count = defaultdict(list)
    for hash_value, num_salts in hot_key_salts.items():
        hashes_by_count[1 << (num_salts - 1).bit_length()].append(hash_value)
    cases = (
        F.when(key_hash.isin(hashes), count)
        for count, hashes in hashes_by_count.items()
    )
    return F.coalesce(*cases, F.lit(1))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has at most one row per key.

    The table is broadcast if it comes from small files and is within the session's broadcast
    limit, so materialize a small aggregate of large data first. Otherwise both sides are shuffled:
    each hot key is salted by hashing ``spread_by``, columns that distinguish rows with the same
    key, and its lookup row is replicated for every salt.
    """
    size_bytes = _estimate_size_in_memory(table, _get_broadcast_limit(df))
    return _join_with_size_estimate(
        df, table, size_bytes, list(keys), spread_by, how, nulls_equal
    )


def join_lookups(
    df: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Apply a left :func:`join_lookup` to each table by its keys, estimating sizes concurrently."""
    size_tasks = [
        partial(_estimate_size_in_memory, table, _get_broadcast_limit(df))
        for table in tables.values()
    ]
    for keys, size_bytes in zip(
        tables, run_concurrently(df.sparkSession, size_tasks), strict=True
    ):
        df = _join_with_size_estimate(
            df, tables[keys], size_bytes, list(keys), spread_by, "left", False
        )
    return df


def _join_with_size_estimate(
    df: DataFrame,
    table: DataFrame,
    size_bytes: int | None,
    keys: list[str],
    spread_by: Sequence[str],
    how: str,
    nulls_equal: bool,
) -> DataFrame:
    _require_same_types(df, table, keys)
    can_broadcast = size_bytes is not None and size_bytes <= _get_broadcast_limit(df)
    if not can_broadcast and (hot_key_salts := estimate_hot_key_salts(df, keys)):
        num_salts = _salt_count(F.xxhash64(*keys), hot_key_salts)
        df = df.withColumn("_piece", _deterministic_salt(spread_by, num_salts))
        table = table.withColumn("_piece", _explode_salts(num_salts))
        keys.append("_piece")
    if size_bytes is not None:
        # Without a hint, Spark would choose the join strategy from the file size.
        table = table.hint("broadcast" if can_broadcast else "merge")
    if nulls_equal:
        return join_null_safe(df, table, keys, how).drop("_piece")
    return df.join(table, keys, how).drop("_piece")


def split_by_bloom_filter(
    df: DataFrame, members_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``members_df`` and rows whose keys are not.

    The member keys are hashed into a Bloom filter of a fixed 2**26 bits, which is broadcast, so
    ``df`` is not shuffled. False positives increase as many millions of keys saturate the filter,
    but there are no false negatives.
    """
    _require_same_types(df, members_df, keys)
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS)).alias(
        "_word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = materialize(
        members_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed_df = df.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return tuple(
        probed_df.where(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows of a large ``table`` whose keys are not in ``batch_df``.

    A small table is returned unchanged. Apply this before shuffling a table to join it to a much
    smaller batch.
    """
    if not table.inputFiles() or files.is_input_within_size(
        table, _get_broadcast_limit(table)
    ):
        return table
    return split_by_bloom_filter(table, batch_df, keys)[0]


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: str,
    right_id: str,
    how: str = "inner",
    tile_rows: int = 512,
) -> DataFrame:
    """Perform an inner or left join in which a key may have many rows on both sides.

    A key's output size is the product of its two row counts, which shuffle sizes do not reveal.
    Each key with a large product is therefore split into tiles of about ``tile_rows`` rows per
    side, and the tiles are distributed over all tasks. ``left_id`` and ``right_id`` name non-null
    columns that distinguish rows.
    """
    keys = list(keys)
    right = right.dropna(subset=keys)
    grids = materialize(_plan_tile_grids(left, right, keys, tile_rows))
    if grids.isEmpty():
        return left.join(right, keys, how)

    def assign_tiles(
        df: DataFrame, id_col: str, salt_axis: str, replicate_axis: str
    ) -> DataFrame:
        with_grid = join_lookup(df, grids, keys, spread_by=[id_col], nulls_equal=True)
        num_salts = {
            axis: F.coalesce(f"_grid.{axis}", F.lit(1))
            for axis in (salt_axis, replicate_axis)
        }
        salted_df = with_grid.withColumn(
            salt_axis, _deterministic_salt([id_col], num_salts[salt_axis])
        )
        replicated_df = salted_df.withColumn(
            replicate_axis, _explode_salts(num_salts[replicate_axis])
        )
        # A fixed partition count stops AQE from coalescing tiles with small input but large output.
        return replicated_df.repartition(
            shuffle_partitions(df.sparkSession), *keys, *_TILE_COLUMNS
        )

    tiled_right = assign_tiles(right, right_id, *reversed(_TILE_COLUMNS)).drop("_grid")
    joined_df = assign_tiles(left, left_id, *_TILE_COLUMNS).join(
        tiled_right, [*keys, *_TILE_COLUMNS], how
    )
    # A left row replicated across several tiles always has matches, even if one tile holds none.
    is_unmatched_replica = F.isnull(right_id) & (F.zeroifnull("_grid._across") > 1)
    return joined_df.where(~is_unmatched_replica).drop("_grid", *_TILE_COLUMNS)


def _plan_tile_grids(
    left: DataFrame, right: DataFrame, keys: list[str], tile_rows: int
) -> DataFrame:
    """Return the tile grid dimensions for each key whose join output exceeds one tile."""
    left_keys = left.select(*keys, F.lit(True).alias("is_left"))
    all_keys = left_keys.union(right.select(*keys, F.lit(False)))
    height, width = (
        F.greatest(F.count_if(side_condition), F.lit(1)) / tile_rows
        for side_condition in (F.col("is_left"), ~F.col("is_left"))
    )
    grid = F.struct(F.ceil(height).alias("_down"), F.ceil(width).alias("_across"))
    grids = all_keys.groupBy(*keys).agg(F.when(height * width > 1, grid).alias("_grid"))
    return grids.where(F.isnotnull("_grid"))


def _deterministic_salt(columns: Sequence[str], num_salts: Column) -> Column:
    """Derive a salt by hashing ``columns``, so a retried task partitions rows the same way."""
    return F.pmod(F.xxhash64(*columns), num_salts).cast("int")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts.cast("int") - 1))


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, as equal values of different types hash differently."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} must have the same type on both sides")

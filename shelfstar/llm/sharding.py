"""Size-balanced sharding that keeps each group in one shard (minimax contiguous partitioning).

Groups are ordered by hash, which also shuffles the corpus. A capacity is feasible if greedily
filling shards in that order needs no more than the requested number of shards. Binary search finds
the minimum feasible capacity, and the greedy pass at that capacity gives the shard boundaries.

The search avoids collecting every group to the driver. It starts from the sizes of 4,096 hash
ranges and uses Spark to refine only the ranges around a boundary, until every boundary lies between
two known groups. The result matches a search over all groups. No Python runs on the executors.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.frames import pack_columns, unpack_columns
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.sources.scratch import materialize

_FIRST_BITS = 12
_FURTHER_BITS = 8
_NEIGHBOURS_DIVIDED = 2


def assign_shards(
    df: DataFrame, num_shards: int, *, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot`` (zero-based position within the shard).

    Rows with the same ``group`` value, including null, get consecutive slots in one shard, sorted
    by ``order`` with ties broken arbitrarily. A ``size`` that is null or below 1 counts as 1.
    The largest shard is as small as any contiguous partition of the ordered groups allows.
    A group that exceeds the capacity gets its own shard, so the other shards stay balanced. With
    fewer groups than shards, the trailing shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = F.greatest(size.cast("long"), F.lit(1))
    keyed_df = pack_columns(df, key=F.xxhash64(group), size=weight, order=order)
    aggs = [F.sum("size").alias("size"), F.count("*").alias("rows")]
    ranges, shard_starts = _plan_shards(
        materialize(keyed_df.groupBy("key").agg(*aggs)), num_shards
    )

    row_offsets = [0, *accumulate(key_range.rows for key_range in ranges)]
    shard_offsets = F.array(
        *(F.lit(row_offsets[start]).cast("long") for start in shard_starts)
    )
    shard = _bucketize(F.col("key"), [ranges[start].key for start in shard_starts[1:]])
    numbered_df = add_row_numbers(
        keyed_df.drop("size"), ["key", "order"], "number", start=0
    )
    sharded_df = numbered_df.withColumn("shard", shard)
    slot = F.col("number") - shard_offsets[F.col("shard")]
    return unpack_columns(sharded_df, shard=F.col("shard"), slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new path as Parquet partitioned by ``shard``.

    This adds no shuffle. A large shard is written by multiple tasks, each file sorted by slot.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _KeyRange(NamedTuple):
    """Totals for the groups whose keys differ only in the lowest ``free_bits`` bits."""

    key: int
    free_bits: int
    size: int
    rows: int
    groups: int


def _plan_shards(
    groups_df: DataFrame, num_shards: int
) -> tuple[list[_KeyRange], list[int]]:
    """Return sorted key ranges covering all groups, and the index of each shard's first range."""
    ranges = _summarize_ranges(groups_df, F.lit(64 - _FIRST_BITS))
    while True:
        offsets = [0, *accumulate(key_range.size for key_range in ranges)]
        capacity = _find_min_capacity(ranges, offsets, num_shards)
        boundaries = _find_greedy_boundaries(ranges, offsets, capacity, num_shards)
        # Both passes must be exact: one proves the capacity feasible, the other proves it minimal.
        candidates = [
            *boundaries,
            *_find_greedy_boundaries(ranges, offsets, capacity - 1, num_shards),
        ]
        unresolved = {
            index
            for bound in candidates
            if offsets[index := bisect_right(offsets, bound) - 1] != bound
        }
        if not unresolved:
            shard_starts = [
                0,
                *(bisect_left(offsets, bound) for bound in boundaries[:-1]),
            ]
            return ranges, _fill_empty_shards(shard_starts, offsets, num_shards)
        ranges = _refine_ranges(groups_df, ranges, unresolved)


def _find_min_capacity(
    ranges: Sequence[_KeyRange], offsets: Sequence[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return offsets[-1] in _find_greedy_boundaries(
            ranges, offsets, capacity, num_shards
        )

    return 1 + bisect_left(range(1, offsets[-1]), True, key=is_feasible)


def _find_greedy_boundaries(
    ranges: Sequence[_KeyRange], offsets: Sequence[int], capacity: int, num_shards: int
) -> list[int]:
    """Return each shard's end offset when filled greedily, with at least one group per shard.

    A range with multiple groups is treated as splittable at any offset. The result is exact if no
    boundary falls inside a range.
    """
    boundaries, position = [], 0
    while len(boundaries) < num_shards and position < offsets[-1]:
        limit = min(position + capacity, offsets[-1])
        index = bisect_right(offsets, limit) - 1
        if index == len(ranges) or ranges[index].groups > 1:
            position = limit
        else:
            position = (
                offsets[index] if offsets[index] > position else offsets[index + 1]
            )
        boundaries.append(position)
    return boundaries


def _refine_ranges(
    groups_df: DataFrame, ranges: Sequence[_KeyRange], unresolved: Iterable[int]
) -> list[_KeyRange]:
    """Subdivide the unresolved ranges, and their neighbours since boundaries may move into them."""
    radius = _NEIGHBOURS_DIVIDED
    nearby = {
        key_range
        for index in unresolved
        for key_range in ranges[max(index - radius, 0) : index + radius + 1]
    }
    to_split = {key_range for key_range in nearby if key_range.groups > 1}

    prefixes: dict[tuple[int, int], list[int]] = {}
    for key_range in to_split:
        new_free_bits = (
            0
            if key_range.groups <= 2**_FURTHER_BITS
            else key_range.free_bits - _FURTHER_BITS
        )
        prefixes.setdefault((key_range.free_bits, new_free_bits), []).append(
            key_range.key >> key_range.free_bits
        )
    cases = [
        F.when(F.shiftright("key", free_bits).isin(values), new_free_bits)
        for (free_bits, new_free_bits), values in prefixes.items()
    ]
    return sorted(
        [*(set(ranges) - to_split), *_summarize_ranges(groups_df, F.coalesce(*cases))]
    )


def _summarize_ranges(groups_df: DataFrame, free_bits: Column) -> list[_KeyRange]:
    """Aggregate groups into sorted key ranges, skipping groups where ``free_bits`` is null."""
    selected_df = groups_df.withColumn("free_bits", free_bits).dropna(
        subset="free_bits"
    )
    totals_df = selected_df.groupBy(
        "free_bits", F.expr("shiftright(key, free_bits)")
    ).agg(
        F.min("key").alias("key"),
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.count("*").alias("groups"),
    )
    return sorted(map(_KeyRange._make, totals_df.select(*_KeyRange._fields).collect()))


def _fill_empty_shards(
    shard_starts: list[int], offsets: Sequence[int], num_shards: int
) -> list[int]:
    """Split the largest shards in half to fill any that the greedy pass left empty."""
    range_count = len(offsets) - 1
    while len(shard_starts) < min(num_shards, range_count):
        splittable = (
            pair
            for pair in pairwise([*shard_starts, range_count])
            if pair[1] - pair[0] > 1
        )
        start, end = max(
            splittable, key=lambda pair: offsets[pair[1]] - offsets[pair[0]]
        )
        middle = bisect_left(
            offsets, (offsets[start] + offsets[end]) // 2, start + 1, end - 1
        )
        shard_starts = sorted([*shard_starts, middle])
    return shard_starts


def _bucketize(value: Column, bounds: Sequence[int], first_bucket: int = 0) -> Column:
    """Build a binary search expression counting the ascending ``bounds`` that are <= ``value``."""
    if not bounds:
        return F.lit(first_bucket)
    middle = len(bounds) // 2
    below = _bucketize(value, bounds[:middle], first_bucket)
    above = _bucketize(value, bounds[middle + 1 :], first_bucket + middle + 1)
    return F.when(value < bounds[middle], below).otherwise(above)

"""Row numbers, running aggregates and exact quantiles that never sort a group in one task.

Rows are range-partitioned by the sort order, so a large group spans many partitions. Each partition
is processed independently and needs only a summary of the others. The partitions are materialized
before they are summarized, because Spark would choose different range boundaries on recomputation.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstar.session import shuffle_partitions
from shelfstar.sources.scratch import materialize

Order = Sequence[Column | str]
Aggregate = tuple[Callable[[str], Column], Column]


def add_row_numbers(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, sorted by ``order``.

    Ties are broken arbitrarily. An empty ``order`` avoids the shuffle.
    """
    sorted_df = (
        df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    )
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    partitioned_df = materialize(sorted_df.withColumns(helper_cols))
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(F.min("_row"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1]["_slice"] + 1 if partition_stats else 1)
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return partitioned_df.withColumn(output_col, F.col("_row") + offset).drop(
        *helper_cols
    )


def add_row_numbers_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    order_col: str,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Like :func:`add_row_numbers`, for wide rows in blocks of bounded size, such as pages.

    Rows are ordered by the non-null ``block_cols``, then ``order_col``. Only the block sizes are
    range-partitioned and materialized, so the rows are shuffled once with no intermediate write.
    """
    block_sizes = df.groupBy(*block_cols).count()
    offsets = add_running_aggregates(
        block_sizes, [], block_cols, _rows=(F.sum, F.col("count"))
    ).drop("count")
    numbered_df = df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*block_cols).orderBy(order_col)),
    )
    row_number = F.zeroifnull("_rows_before") + F.col(output_col) + (start - 1)
    return numbered_df.join(offsets, list(block_cols)).select(
        *df.columns, row_number.alias(output_col)
    )


def add_running_aggregates(
    df: DataFrame, group: Sequence[str], order: Order, **aggregates: Aggregate
) -> DataFrame:
    """Add ``NAME_before`` and ``NAME_overall`` for each ``NAME=(function, value)``.

    ``NAME_before`` aggregates the value over the group's preceding rows, and is null for its first
    row. ``NAME_overall`` aggregates it over the whole group. The function must give the same result
    when applied to partial aggregates, as ``F.sum``, ``F.min`` and ``F.max`` do.
    """
    agg_funcs = {name: agg_func for name, (agg_func, _) in aggregates.items()}
    values_df = df.withColumns(
        {f"_{name}": value for name, (_, value) in aggregates.items()}
    )
    if not group:
        values_df = values_df.withColumn("_everything", F.lit(True))
        group = ["_everything"]
    repartitioned_df = values_df.repartitionByRange(*group, *order)
    partitioned_df = materialize(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )

    # Each partition of a group gets a header row holding the aggregate of the preceding partitions.
    group_window = Window.partitionBy(*group)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy(*group, "_slice").agg(
        *(
            agg_func(f"_{name}").alias(f"_{name}")
            for name, agg_func in agg_funcs.items()
        )
    )
    preceding_rows = (
        Window.partitionBy(*group, "_slice")
        .orderBy(F.desc_nulls_last("_header"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header_cols = {"_header": F.lit(True)}
    result_cols = {}
    for name, agg_func in agg_funcs.items():
        header_cols[f"_{name}"] = agg_func(f"_{name}").over(preceding_partitions)
        header_cols[f"{name}_overall"] = agg_func(f"_{name}").over(group_window)
        result_cols[f"{name}_before"] = agg_func(f"_{name}").over(preceding_rows)
        result_cols[f"{name}_overall"] = F.first(f"{name}_overall").over(preceding_rows)

    return (
        partitioned_df.unionByName(
            subtotals.withColumns(header_cols), allowMissingColumns=True
        )
        .repartitionById(shuffle_partitions(df.sparkSession), "_slice")
        .withColumns(result_cols)
        .where(F.col("_header").isNull())
        .select(*df.columns, *result_cols)
    )


def compute_order_statistics(
    df: DataFrame,
    group: Sequence[str],
    column: str,
    rank_funcs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return, per group, the values at given ranks among the sorted non-null ``column`` values.

    ``rank_funcs`` maps each output column name to a function from the group size to a 1-based
    rank. Equal values are counted first, so only distinct values are sorted.
    """
    histogram = df.where(F.col(column).isNotNull()).groupBy(*group, column).count()
    cumulative_df = add_running_aggregates(
        histogram, group, [column], seen=(F.sum, F.col("count"))
    )
    cumulative_count = F.coalesce("seen_before", F.lit(0)) + F.col("count")
    return cumulative_df.groupBy(*group).agg(
        *(
            F.min(
                F.when(
                    cumulative_count >= rank_func(F.col("seen_overall")), F.col(column)
                )
            ).alias(name)
            for name, rank_func in rank_funcs.items()
        )
    )

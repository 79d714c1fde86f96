"""Tests that the generic operators match naive implementations and mitigate data skew."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfstar.operators import constraints, joins, ordering
from shelfstar.operators.components import connected_components
from shelfstar.operators.distances import compute_hop_distances
from shelfstar.operators.picking import get_top_n_rows
from shelfstar.sources import files
from shelfstar.sources.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import create_df

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 7 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, F.col("id") % 500)
    return spark.range(NUM_ROWS).select(
        "id", key.alias("key"), (F.hash("id") % 50).alias("value")
    )


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("nulls_equal", [False, True])
def test_lookup_join_salts_hot_keys_without_changing_results(
    spark, skewed, as_if_large, nulls_equal
):
    names = {7: "hot", 1: "cold", None: "null", 9999: "unused"}
    lookup_df = create_df(spark, "key bigint, name string", list(names.items()))
    joined_df = joins.join_lookup(
        skewed, lookup_df, ["key"], spread_by=["id"], nulls_equal=nulls_equal
    )
    expected_names = names if nulls_equal else names | {None: None}
    assert_same_rows(
        joined_df,
        [
            row | {"name": expected_names.get(row["key"])}
            for row in collect_rows(skewed)
        ],
    )
    assert get_max_partition_share(joined_df) < 0.45


def test_broadcasts_only_tables_of_known_small_size(spark, skewed, as_if_large, capsys):
    computed_df = spark.range(100).toDF("key")
    materialized_df = materialize(computed_df)

    def is_broadcast(lookup_df, limit):
        spark.conf.set(joins.BROADCAST_LIMIT_SETTING, limit)
        joined_df = joins.join_lookup(skewed, lookup_df, ["key"], spread_by=["id"])
        return "Broadcast" in get_query_plan(joined_df, capsys)

    assert is_broadcast(materialized_df, limit=10**6)
    assert not is_broadcast(materialized_df, limit=100)
    assert not is_broadcast(computed_df, limit=10**6)


def test_does_not_broadcast_table_with_large_uncompressed_size(spark, skewed, capsys):
    lookup_df = spark.range(100_000).select(
        F.col("id").alias("key"), F.lit("x" * 1000).alias("text")
    )
    joined_df = joins.join_lookup(
        skewed, materialize(lookup_df), ["key"], spread_by=["id"]
    )
    assert "Broadcast" not in get_query_plan(joined_df, capsys)


def test_checks_uncompressed_size_even_for_tiny_files(spark, skewed, capsys):
    text = F.repeat(F.lit("x"), 300_000).alias("text")
    lookup_df = materialize(
        spark.range(1000, numPartitions=1).select(F.col("id").alias("key"), text)
    )
    assert files.is_input_within_size(lookup_df, joins.DEFAULT_BROADCAST_LIMIT // 1000)
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], spread_by=["id"])
    assert "Broadcast" not in get_query_plan(joined_df, capsys)


def test_high_partition_count_does_not_flag_rare_keys_as_hot(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 8000)
    distinct_df = session.range(400_000).toDF("key")
    assert joins.estimate_hot_key_salts(distinct_df, ["key"]) == {}
    hot_key_df = distinct_df.selectExpr("greatest(key, 133333) AS key")
    [num_salts] = joins.estimate_hot_key_salts(hot_key_df, ["key"]).values()
    assert 100 < num_salts < 1000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, skewed):
    candidate_df, unmatched_df = joins.split_by_bloom_filter(
        skewed, spark.range(0, NUM_ROWS, 3), ["id"]
    )
    assert unmatched_df.where("id % 3 = 0").isEmpty()
    assert (
        NUM_ROWS / 3
        <= candidate_df.count()
        == NUM_ROWS - unmatched_df.count()
        < NUM_ROWS / 3 + 20
    )


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="same type"):
        joins.join_lookup(
            skewed, create_df(spark, "key int", []), ["key"], spread_by=["id"]
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_plain_join_and_balances_partitions(skewed, how):
    left_df = skewed.where("id < 300").select("key", F.col("id").alias("a"))
    right_df = skewed.where("id < 200").select("key", F.col("id").alias("b"))
    id_columns = {"left_id": "a", "right_id": "b"}
    joined_df = joins.join_many_to_many(
        left_df, right_df, ["key"], **id_columns, how=how, tile_rows=8
    )
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "key", how)))
    assert get_max_partition_share(joined_df) < 0.4


def test_row_numbers_are_contiguous_across_partitions(skewed, as_if_large):
    order_by = [F.desc_nulls_last("key"), "value", "id"]
    numbered_df = ordering.add_row_numbers(skewed, order_by, "number", start=2**40)
    expected_number = F.row_number().over(Window.orderBy(*order_by)) + (2**40 - 1)
    assert_same_rows(
        numbered_df, collect_rows(skewed.withColumn("number", expected_number))
    )
    assert get_max_partition_share(numbered_df) < 0.45


def test_row_numbers_by_block_match_global_window(skewed, as_if_large):
    numbered_df = ordering.add_row_numbers_by_block(
        skewed, ["value"], "id", "number", start=-5
    )
    expected_number = F.row_number().over(Window.orderBy("value", "id")) - 6
    assert_same_rows(
        numbered_df, collect_rows(skewed.withColumn("number", expected_number))
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_accumulate_across_partitions(skewed, as_if_large, group):
    value = F.nullifzero("value")
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_columns = {
        f"{name}_{suffix}": agg_func(value).over(window)
        for name, agg_func in (("sum", F.sum), ("max", F.max))
        for suffix, window in (("before", preceding_window), ("overall", group_window))
    }
    result_df = ordering.add_running_aggregates(
        skewed, group, ["id"], sum=(F.sum, value), max=(F.max, value)
    )
    assert_same_rows(result_df, collect_rows(skewed.withColumns(expected_columns)))


def test_top_n_limit_is_applied_before_shuffle(skewed, capsys):
    plan = get_query_plan(
        get_top_n_rows(skewed, ["key"], [F.desc("id")], 10, "place"), capsys
    )
    assert "row_number(), 10, Partial" in plan.partition("Exchange")[2]


def test_connected_components_of_chain_star_and_pair(spark):
    chain = Random(1).sample(range(400), 400)
    expected = [set(chain), set(range(1000, 1500)), {2000, 2001}]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in expected[1]),
    ]
    edges += [(2000, 2001), (2001, 2000), (3000, 3000)]
    labels_df = connected_components(create_df(spark, "source int, target int", edges))
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        sorted(nodes) for nodes in expected
    ]


def test_hop_distances_use_shortest_path_across_blocks(spark):
    nodes = [
        ("start", 1, True, ["a", "elsewhere", "unknown"]),
        ("a", 1, False, ["b"]),
        ("b", 1, False, ["c"]),
        ("c", 1, False, ["end", "start"]),
        ("end", 1, False, None),
        ("elsewhere", 2, False, ["c"]),
        ("unreached", 2, False, ["a"]),
    ]
    ddl = "node string, block int, is_start boolean, targets array<string>"
    distances = dict(compute_hop_distances(create_df(spark, ddl, nodes)).collect())
    assert distances == {"start": 0, "a": 1, "elsewhere": 1, "b": 2, "c": 2, "end": 3}


def test_constraint_audit_counts_every_violating_row(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, "a"),
        (None, None),
        (2, None),
        (3, "long"),
        (4, ""),
    ]
    rules = [
        constraints.primary_key("id"),
        constraints.unique("name"),
        constraints.not_null("name"),
        constraints.max_length("name", 3),
    ]
    df = create_df(spark, "id int, name string", rows)
    audit_df = constraints.audit_constraints({"things": df}, {"things": rules})
    counts = {
        row.rule: (row.violations, row.rows_checked) for row in audit_df.collect()
    }
    assert counts == {
        "primary_key": (4, 7),
        "unique": (3, 7),
        "not_null": (2, 7),
        "max_length": (1, 7),
    }
    with pytest.raises(constraints.ConstraintViolation, match="primary_key"):
        constraints.require_constraints(df, "things", rules)


def test_referential_integrity_rejects_orphans_but_allows_null_keys(spark):
    dimensions = {"ref": create_df(spark, "id bigint", [(1,)])}
    constraints.require_referential_integrity(
        create_df(spark, "ref bigint", [(1,), (None,)]), dimensions
    )
    with pytest.raises(constraints.ConstraintViolation, match="'orphan_facts': 2"):
        constraints.require_referential_integrity(
            create_df(spark, "ref bigint", [(2,), (2,)]), dimensions
        )

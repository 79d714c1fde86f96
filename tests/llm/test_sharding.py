"""Tests for shard assignment against the optimal partitioning found by dynamic programming."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from shelfstar.llm import sharding
from shelfstar.llm.jobs import shard_assignment, document_size_bytes
from shelfstar.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    preserves_colliding_columns,
    read_stored_rows,
    with_colliding_columns,
)


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = [
            np.maximum(best[: n + 1], prefix_sums[n] - prefix_sums[: n + 1]).min()
            for n in range(len(prefix_sums))
        ]
        best = np.array(best)
    return best[-1]


def assert_valid_sharding(rows: list[tuple]) -> None:
    """Assert that (group, shard, slot) rows have no gaps and each group is contiguous in one shard."""
    slots_by_shard = defaultdict(list)
    positions_by_group = defaultdict(list)
    for group, shard, slot in rows:
        slots_by_shard[shard].append(slot)
        positions_by_group[group].append((shard, slot))
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        max(positions) == (min(positions)[0], min(positions)[1] + len(positions) - 1)
        for positions in positions_by_group.values()
    )


def compute_shard_sizes(
    spark, rows: list[tuple], num_shards: int
) -> tuple[list[int], list[int]]:
    """Shard the (id, group, size) rows and return the group and shard sizes, both in shard order."""
    df = spark.createDataFrame(rows, "id long, name long, size long")
    sharded_df = assign_shards(df, num_shards, size=df.size, group=df.name, order=df.id)
    sharded_rows = sharded_df.orderBy("shard", "slot").collect()
    assert sorted(row[:3] for row in sharded_rows) == sorted(rows)
    assert_valid_sharding([(row.name, row.shard, row.slot) for row in sharded_rows])
    group_sizes, shard_sizes = Counter(), Counter()
    for row in sharded_rows:
        group_sizes[row.name] += row.size
        shard_sizes[row.shard] += row.size
    return list(group_sizes.values()), list(shard_sizes.values())


@pytest.mark.parametrize(
    "first_bits, further_bits, shards", [(12, 8, 40), (2, 3, 5), (12, 8, 1)]
)
def test_max_shard_size_is_optimal(
    spark, monkeypatch, first_bits, further_bits, shards
):
    monkeypatch.setattr(sharding, "_FIRST_BITS", first_bits)
    monkeypatch.setattr(sharding, "_FURTHER_BITS", further_bits)
    rng = random.Random(shards)
    rows = [
        (n, rng.randrange(2500), int(rng.lognormvariate(5, 1.3)) + 1)
        for n in range(4000)
    ]
    group_sizes, shard_sizes = compute_shard_sizes(spark, rows, shards)
    assert len(shard_sizes) == shards
    assert max(shard_sizes) == optimal_max_shard_size(group_sizes, shards)


def test_skewed_group_leaves_other_shards_balanced(spark):
    _, shard_sizes = compute_shard_sizes(
        spark, [(n, max(n, 999), 10) for n in range(3000)], 12
    )
    assert len(shard_sizes) == 12 and max(shard_sizes) == 10_000
    assert sorted(shard_sizes)[-2] <= 20_000 / 10


def test_edge_case_rows_round_trip_through_shard_directories(spark, tmp_path):
    def shard_documents(docs_df):
        return assign_shards(
            docs_df,
            40,
            size=document_size_bytes(),
            group=docs_df.text,
            order=docs_df.doc_id,
        )

    assert shard_documents(documents(spark, [])).collect() == []
    write_shards(
        shard_documents(
            with_colliding_columns(documents(spark, make_edge_case_rows()))
        ),
        f"{tmp_path}/out",
    )
    stored_df = spark.read.parquet(f"{tmp_path}/out")
    assert sort_rows(stored_df.select(*stored_df.columns[:4])) == sort_rows(
        make_edge_case_rows()
    )
    assert_valid_sharding(stored_df.select("text", "shard", "slot").collect())
    assert preserves_colliding_columns(stored_df, ("shard", "slot"))


def test_job_assigns_every_stored_document_to_a_shard(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    assignments = shard_assignment(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert_valid_sharding(
        [(texts[row.doc_id], row.shard, row.slot) for row in assignments]
    )
    assert max(row.shard for row in assignments) == 39

"""Tests for source mixing against reference targets, and for blocks against their source texts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfstar.llm.jobs import source_mix_usage, build_default_mix
from shelfstar.llm.mixing import MixConfig, mix_sources, permute_index
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    preserves_colliding_columns,
    read_stored_rows,
    with_colliding_columns,
)


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining, total_weight = sizes.total() - sum(capped_targets.values()), sum(
            weights.values()
        )
        targets = {
            source: remaining * weight / total_weight
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    """Assert that ``usage`` covers all (doc_id, text, source) rows and meets each source's target."""
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert sort_rows((row[0], row.source, row.size) for row in usage) == sort_rows(
        doc_sizes
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in usage:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size


def make_numbered_word_docs(spark):
    """Build documents, skewed towards one source, whose words encode their doc ID and position."""
    sources = ["big"] * 7 + ["small", "small", "unwanted"]
    texts = [" ".join(f"{n}.{i}" for i in range(n * 7 % 45)) for n in range(600)]
    return documents(
        spark, [(n, text, "en", sources[n % 10]) for n, text in enumerate(texts)]
    )


@pytest.mark.parametrize("count", [1, 2, 97, 1024])
def test_permute_index_produces_seeded_permutations(spark, count):
    permutations = [
        permute_index(F.col("id"), F.lit(count), F.lit(seed)) for seed in (1, 2)
    ]
    first, second = zip(
        *spark.range(count).select(*permutations).collect(), strict=True
    )
    assert sorted(first) == sorted(second) == list(range(count))
    assert sum(a == b for a, b in zip(first, second, strict=True)) <= 6


def test_job_meets_every_target(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix_usage(spark, sample_dir).collect(), rows)


def test_handles_edge_case_rows_and_capped_sources_without_broadcasts(
    spark, as_if_large
):
    mix = build_default_mix(
        with_colliding_columns(documents(spark, make_edge_case_rows()))
    )
    assert_meets_targets(
        mix.usage().collect(), [(n, t, s) for n, t, _, s in make_edge_case_rows()]
    )
    sampled_df = mix.documents()
    row_counts = Counter(tuple(row[:4]) for row in sampled_df.collect())
    assert set(row_counts) <= set(make_edge_case_rows())
    assert [row_counts[row] for row in make_edge_case_rows() if row[3] == "b"] == [
        3,
        6,
        6,
        3,
        3,
    ]
    assert preserves_colliding_columns(sampled_df)


def test_block_contents_match_reported_usage(spark):
    docs_df = make_numbered_word_docs(spark)
    config = MixConfig(block_words=16, shard_blocks=100)
    mix = mix_sources(docs_df, {"big": 1, "small": 1}, config)
    blocks = mix.blocks().collect()
    usage = mix.usage().collect()

    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == {row.key: row.taken for row in usage if row.taken}
    assert max(word_counts.values()) == 3
    assert sorted(block.shard * 100 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(block.words) != 16 for block in blocks) <= 4

    small_source_counts = Counter(
        block.shard for block in blocks if block.source == "small"
    )
    full_shard_counts = [
        small_source_counts[shard] for shard in range(len(blocks) // 100)
    ]
    assert 30 < min(full_shard_counts) < max(full_shard_counts) < 70
    epochs = [block.epoch for block in sorted(blocks) if block.source == "small"]
    assert epochs == sorted(epochs)

    words_per_source = Counter()
    for row in mix.documents().collect():
        words_per_source[row.source] += len(row.text.split())
    assert words_per_source == pytest.approx(
        {"big": word_counts.total() / 2, "small": word_counts.total() / 2}, rel=0.1
    )

    repartitioned_mix = mix_sources(
        docs_df.repartition(5), {"big": 1, "small": 1}, config
    )
    assert sort_rows(repartitioned_mix.usage()) == sort_rows(usage)


def test_long_document_can_be_reassembled_from_blocks(spark):
    words = list(map(str, range(200_000)))
    docs_df = documents(spark, [(1, " ".join(words), "en", "a")])
    blocks = (
        mix_sources(docs_df, {"a": 1}, MixConfig(block_words=64)).blocks().collect()
    )
    sorted_blocks = sorted(
        (block.words for block in blocks), key=lambda block_words: int(block_words[0])
    )
    assert [word for block_words in sorted_blocks for word in block_words] == words


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a"), (2, " ", None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    mix = build_default_mix(documents(spark, rows))
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.blocks().collect() == mix.documents().collect() == []

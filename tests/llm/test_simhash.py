"""Tests for SimHash clustering against brute-force pairwise fingerprint comparison."""

import random
import re
import tracemalloc

import pytest
from xxhash import xxh64_intdigest

from shelfstar.llm.components import label_components
from shelfstar.llm.jobs import simhash_groups
from shelfstar.llm.simhash import (
    SimHash,
    _build_block_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    preserves_colliding_columns,
    prose,
    read_stored_rows,
    with_colliding_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[i : i + 3]), 42):064b}" for i in starts
    ]
    bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def reference_components(nodes, edges) -> dict:
    """Map each node to its connected component, represented as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    distinct_fingerprints = {value for _, value in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_pairs_within_radius(distinct_fingerprints)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        min_doc_ids[components[value]] = doc_id
    return [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in doc_fingerprints
    ]


def make_near_duplicates() -> list[tuple]:
    words = prose(50, 400).split()
    return [
        (100 + i, " ".join([*words[: 7 * i], "other", *words[7 * i + 1 :]]))
        for i in range(50)
    ]


@pytest.mark.parametrize(
    "gap", [" ", " " * 65_534, "\n" * 140_000, "x" * 70_000 + " "], ids=len
)
def test_shingles_span_chunk_boundaries_in_long_text(gap):
    for count in range(7):
        text = gap.join(prose(count, count).split()) + gap
        assert SimHash().fingerprint(text.encode()) == reference_fingerprint(text)


def test_fingerprint_peak_memory_is_smaller_than_input():
    text = " ".join(["w" * 200, "x" * 200, "y" * 200] * 5000).encode()
    tracemalloc.start()
    SimHash().fingerprint(text)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < len(text) / 4


def test_job_clusters_every_stored_document(spark, sample_dir):
    expected = brute_force_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sort_rows(simhash_groups(spark, sample_dir)) == sort_rows(expected)


def test_handles_edge_case_rows_and_skewed_cluster_without_broadcasts(
    spark, as_if_large
):
    rows = (
        make_edge_case_rows()
        + make_near_duplicates()
        + [(1000 + i, "the same text") for i in range(1500)]
    )
    clusters = group_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    actual = [
        (doc_id, f"{value % 2**64:016x}", cluster_id)
        for doc_id, value, cluster_id in clusters
    ]
    assert sort_rows(actual) == sort_rows(brute_force_clusters(rows))


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_oversized_bins_and_small_tiles_preserve_connectivity(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(10)]
    while len(fingerprints) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, 8))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_values = {value - 2**64 * (value >= 2**63) for value in fingerprints}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint long"
    )
    config = SimHash(radius=radius, bin_rows=200, part_rows=60, tile_rows=8)
    edges = build_fingerprint_edges(fingerprints_df, config).collect()
    assert reference_components(signed_values, edges) == reference_components(
        signed_values, find_pairs_within_radius(signed_values, radius)
    )


@pytest.mark.parametrize("bins, tables", [(1, 4), (10**5, 10), (10**8, 20)])
def test_at_least_one_mask_excludes_any_three_differing_bits(bins, tables):
    masks = _build_block_masks(3, bins)
    rng = random.Random(bins)
    assert len(masks) == tables
    for _ in range(3000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & differing_bits == 0 for mask in masks)


def test_labels_components_spanning_multiple_tasks(spark):
    edges = [(n, n + 1) for n in range(300) if n != 150] + [
        (-1, -n) for n in range(2, 200)
    ]
    random.Random(0).shuffle(edges)
    edges_df = spark.createDataFrame(edges, "source long, target long")
    labels = label_components(edges_df, links_per_task=150).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and len({label for _, label in labels}) == 3
    assert reference_components(nodes, labels) == reference_components(nodes, edges)


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    deduplicated_df = drop_near_duplicates(
        with_colliding_columns(documents(spark, rows))
    )
    # ID 10 is kept twice because its two texts differ, and one null-ID text has no duplicate.
    expected = [*{cluster_id for _, _, cluster_id in brute_force_clusters(rows)}, 10]
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(zip(expected))
    assert preserves_colliding_columns(deduplicated_df)


def test_empty_table_produces_no_clusters(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []

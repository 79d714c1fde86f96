"""Tests for benchmark decontamination against a brute-force n-gram search."""

import hashlib
import re
from collections import defaultdict

import pytest

from shelfstar.llm.decontamination import (
    remove_leaked_spans,
    drop_contaminated_documents,
    find_leaks,
)
from shelfstar.llm.jobs import benchmark_leaks
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    preserves_colliding_columns,
    prose,
    read_stored_rows,
    with_colliding_columns,
)

BENCHMARK_WORDS = prose(100, 30).split()
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[5:20])),
    (10, "a second text of item ten"),
    (3, "Café, TWO"),
    (4, "one"),
    (5, None),
    (6, " ... "),
    (None, "an item without any id"),
]
ROWS = [
    (20, f"Before é😀: {', '.join(BENCHMARK_WORDS[:12]).replace('a', 'A')}! After."),
    (21, " ".join(BENCHMARK_WORDS[:9])),
    (22, " ".join(BENCHMARK_WORDS[9:18])),
    (
        23,
        "\n".join(BENCHMARK_WORDS[3:25])
        + " clean words "
        + " ".join(BENCHMARK_WORDS[20:]),
    ),
    (24, "café two one CAFÉ two"),
    (25, "An item without any ID; a second text of item ten"),
]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    leaks = []
    for doc_id, text, *_ in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        leaks.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return leaks


@pytest.fixture
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("index_bytes", [1 << 20, 150])
def test_leaks_match_brute_force_for_any_index_size(
    spark, benchmark_items, index_bytes
):
    rows = make_edge_case_rows() + ROWS
    leaks_df = find_leaks(
        documents(spark, rows), benchmark_items, index_bytes=index_bytes
    )
    result_df = leaks_df.select("doc_id", "n_words", "n_hit", "item_ids")
    assert sort_rows(result_df) == sort_rows(brute_force_leaks(rows, BENCHMARK_ITEMS))


def test_job_reports_every_stored_document(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    leaks = brute_force_leaks(
        rows, read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in leaks
    ]
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_leaks(spark, sample_dir)) == sort_rows(expected)


def test_removes_leaked_spans_or_contaminated_documents(spark, benchmark_items):
    docs_df = with_colliding_columns(documents(spark, [(1, None), (2, ""), *ROWS[:4]]))
    redacted_df = remove_leaked_spans(docs_df, benchmark_items)
    assert dict(redacted_df.select("doc_id", "text").collect()) == {
        1: None,
        2: "",
        20: "Before é😀: \n! After.",
        21: ROWS[1][1],
        22: ROWS[2][1],
        23: "\n clean words \n",
    }
    filtered_df = drop_contaminated_documents(docs_df, benchmark_items)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2, 21, 22]
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert preserves_colliding_columns(
        find_leaks(docs_df, benchmark_items), ("n_words",)
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark_items):
    assert find_leaks(documents(spark, []), benchmark_items).collect() == []
    result = find_leaks(
        documents(spark, [(1, "one two")]), benchmark_items.limit(0)
    ).first()
    assert (result.n_words, result.n_hit, result.item_ids) == (2, 0, [])

"""Tests for verified PII spans against reference regexes, and for the tagger on held-out examples.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import re
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfstar.llm.identifiers import PII_TYPES, find_verified_spans
from shelfstar.llm.jobs import personal_data_spans
from shelfstar.llm.personal_data import fit_tagger
from shelfstar.llm.planting import generate_synthetic_examples
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_colliding_columns,
    prose,
    read_stored_rows,
    with_colliding_columns,
)

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
FRAGMENTS = [
    *"@.-+_ (é07",
    "a@b.c",
    "1.2.3",
    "0255",
    "256",
    "4111 1111 1111 1111",
    "+1 555 010 99",
]


def reference_spans(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_checksum = sum(digits[::-2]) + sum(
                2 * d - 9 * (d > 4) for d in digits[-2::-2]
            )
            checks = (
                True,
                kind == 1 and all(int(octet) <= 255 for octet in match[0].split(".")),
                14 <= len(digits) <= 19 and luhn_checksum % 10 == 0,
                10 <= len(digits) <= 15,
            )
            if checks[kind]:
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        generate_synthetic_examples(
            documents(spark, [(n, prose(n, 50)) for n in range(600)])
        )
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_verified_spans_match_reference_patterns(text):
    assert [span[:3] for span in find_verified_spans(text)] == reference_spans(text)


@pytest.mark.parametrize("run", ["a", "1", "1.", "a.b", "+1(", "1 "])
def test_long_repetitive_input_is_scanned_in_linear_time(run):
    assert all(
        span.kind == PII_TYPES.index("ip")
        for span in find_verified_spans(f"{run * 200_000} @")
    )


def test_job_reports_all_verified_spans_without_tagging_prose(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    results = personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    unverified_matches = []
    for row in results:
        regex_spans = reference_spans(texts[row.doc_id])
        base_spans = [
            f"{PII_TYPES[kind]}:{start}:{end}" for start, kind, end in regex_spans
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans) for kind in PII_TYPES
        ]
        spans = row.spans.split(",") if row.spans else []
        assert [span for span in spans if span in base_spans] == base_spans
        for _, start, end in (
            span.split(":") for span in spans if span not in base_spans
        ):
            unverified_matches.append(texts[row.doc_id][int(start) : int(end)])
    assert unverified_matches and all(
        re.search("[0-9]{4}", text) for text in unverified_matches
    )


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    background_df = documents(spark, [(n, prose(n, 50)) for n in range(1000, 1100)])
    examples_df = generate_synthetic_examples(background_df, seed=1).withColumnRenamed(
        "spans", "planted"
    )
    rows = tagger.find(examples_df).collect()
    expected = {(n, *span) for n, row in enumerate(rows) for span in row.planted}
    predicted = {(n, *span[:3]) for n, row in enumerate(rows) for span in row.spans}
    verified = {
        (n, *span[:3])
        for n, row in enumerate(rows)
        for span in row.spans
        if span.verified
    }
    assert len(expected & verified) / len(expected) < 0.5
    assert len(expected & predicted) / len(expected) > 0.85
    assert len(expected & predicted) / len(predicted) > 0.85


def test_detects_spans_across_window_boundaries(spark, tagger):
    rows = [
        (n, f"{prose(5, 200)[:n]}é (202) 555-0143 {prose(6, 20)}")
        for n in range(290, 330)
    ]
    for model in (tagger, replace(tagger, stride=40)):
        for row in model.find(documents(spark, rows)).collect():
            assert row.spans == [("phone", row.doc_id + 2, row.doc_id + 16, False)]


def test_redact_handles_edge_case_rows(spark, tagger):
    rows = [
        *make_edge_case_rows(),
        (20, f"{prose(1, 30_000)} ann@example.com or 202-555-0143 and so"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    redacted_df = tagger.redact(docs_df)
    expected = [row[1] for row in rows[:-1]] + [
        f"{prose(1, 30_000)} [EMAIL] or [PHONE] and so"
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert preserves_colliding_columns(redacted_df)
    assert preserves_colliding_columns(tagger.find(docs_df), ("spans",))


def test_untrained_tagger_reports_only_verified_spans(spark):
    untrained_tagger = fit_tagger(generate_synthetic_examples(documents(spark, [])))
    assert untrained_tagger.find(documents(spark, [])).collect() == []
    result = untrained_tagger.find(
        documents(spark, [(1, "202-555-0143 at 192.0.2.7")])
    ).first()
    assert result.spans == [("ip", 16, 25, True)]

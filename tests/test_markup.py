"""Tests for extracting values from HTML, including malformed HTML. All markup is synthetic."""

import sys
import time
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType

from shelfstar.operators import markup
from shelfstar.operators.markup import (
    PRESENT,
    TEXT,
    ExtractionRule,
    Tag,
    attribute,
    find_all,
    fields,
    first,
    next_sibling,
    parse_markup,
)
from tests.support.compare import collect_rows
from tests.support.plain_html import parse_html, text_of, has_class
from tests.support.rows import create_df

PARAGRAPH_SELECTOR = find_all(Tag("p"))
HTML_FRAGMENTS = [
    *(
        "<p>",
        "<P CLASS=x>",
        '<p class="y x" title="a>b">',
        "<p class='X'>",
        "<div>",
        "<b>",
        "<br>",
    ),
    *(
        "</p>",
        "</P >",
        "</div>",
        "</b>",
        "</br>",
        "</none>",
        "<img src=a/>",
        "<!doctype html>",
    ),
    *("<!-- <p>no</p> -->", "<script>'<p>no</p>'</script>", "<STYLE>p > a {}</style>"),
    *("word", " ", "\n", "&amp;", "&#163;", "&nbsp;", "1 < 2", ">"),
]


def pick(spark, rule, *pages, **options):
    pages_df = create_df(spark, "number int, html string", list(enumerate(pages)))
    parsed_rows = collect_rows(
        parse_markup(pages_df, {"html": rule}, **options).orderBy("number")
    )
    return [row["html"] for row in parsed_rows]


@pytest.mark.parametrize(
    ("html", "rule", "expected"),
    [
        ("<div><p>a<p>b</div><p>c", PARAGRAPH_SELECTOR, ["ab", "b", "c"]),
        ("<p>a</b>b<br>c</br>d</p>", PARAGRAPH_SELECTOR, ["abcd"]),
        ("<p>&nbsp; a &lt;<i>b</i>\n</p>", PARAGRAPH_SELECTOR, ["a <b"]),
        ("<p>&am<b></b>p;</p>", PARAGRAPH_SELECTOR, ["&amp;"]),
        ("<p>a<!-- never closed <p>b", PARAGRAPH_SELECTOR, ["a"]),
        ("<p>a<script>never closed <p>b", PARAGRAPH_SELECTOR, ["a"]),
        ("<p>a<b class", PARAGRAPH_SELECTOR, ["a<b class"]),
        ("<p/>a", PARAGRAPH_SELECTOR, ["a"]),
        ("<p class='b a'>1</p><p class=' a\tb '>2</p>", first(Tag("p", "a b")), "2"),
        (
            "<p class='next-day'>1</p><p class='x next'>2</p>",
            first(Tag("p", "next")),
            "2",
        ),
        ("<a href>", first(Tag("a"), attribute("href")), ""),
        ("<a data-href=1>", first(Tag("a"), attribute("href")), None),
        ("<A HREF = ' a&amp;b '>", first(Tag("a"), attribute("href")), " a&b "),
        (
            "<h1><p>1</p></h1><b><p>2</p></b><p>3</p>",
            first(Tag("h1"), next_sibling(Tag("p"))),
            "3",
        ),
        ("<b><h1></h1></b><p>1</p>", first(Tag("h1"), next_sibling(Tag("p"))), None),
        ("", first(Tag("p"), PRESENT), None),
        (None, PARAGRAPH_SELECTOR, None),
    ],
)
def test_extraction_rules(spark, html, rule, expected):
    assert pick(spark, rule, html) == [expected]


def test_self_closing_tags_are_honored_when_enabled(spark):
    pages = [
        "<p/>a<p class='x' />b<p>c",
        "<p title=a/>b",
        "<script/><p>a",
        "<p>a<p/>b</p>c",
    ]
    expected = [["", "", "c"], ["b"], ["a"], ["ab", ""]]
    assert pick(spark, PARAGRAPH_SELECTOR, *pages, self_closing=True) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), min_size=30
    )
)
def test_malformed_html_matches_reference_parser(spark, pages):
    fields_rule = fields(
        text=TEXT, title=attribute("title"), after=next_sibling(Tag("p"))
    )
    expected = [
        [
            {
                "text": text_of(p),
                "title": p.attributes.get("title"),
                "after": text_of(p.next_sibling("p")),
            }
            for p in parse_html(html).all("p", has_class("x"))
        ]
        for html in pages
    ]
    assert pick(spark, find_all(Tag("p", "x"), fields_rule), *pages) == expected


def test_pathological_html_parses_within_time_limit(spark):
    fragments = ["<a ", '<a b="', "<b>", "<b></i>", "<!--", "<script>", "<", "</", "<!"]
    pages = [f"<p>ok</p>{fragment * 200_000}" for fragment in fragments] + [
        f"<p>&#{'9' * 5000};</p>"
    ]
    start_time = time.monotonic()
    assert pick(spark, first(Tag("p")), *pages)[:-1] == ["ok"] * len(fragments)
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "sizes",
    [[100] * 5000, range(2000, 2200)],
    ids=["many pages of one layout", "long pages of many layouts"],
)
def test_task_memory_stays_bounded_across_pages(spark, sizes):
    texts = [[f"{number:030}"] * size for number, size in enumerate(sizes)]
    pages = ["".join(f"<p>{text}</p>" for text in page) for page in texts]
    pages_df = create_df(
        spark, "number int, html string", list(enumerate([None, *pages, None]))
    )
    allocation_rule = ExtractionRule(
        LongType(), lambda page, element: sys.getallocatedblocks()
    )
    parsed_df = parse_markup(
        pages_df.coalesce(1),
        {"html": fields(texts=PARAGRAPH_SELECTOR, objects=allocation_rule)},
    )
    parsed_rows = parsed_df.select("number", "html.*").collect()
    assert [row[:2] for row in parsed_rows] == list(enumerate([None, *texts, None]))
    allocated_blocks = [row.objects for row in parsed_rows[1:-1]]
    assert max(allocated_blocks) - allocated_blocks[0] < 250_000


@pytest.mark.parametrize(
    ("count", "padding"),
    [(600, "A" * 30_000), (30_000, "")],
    ids=["long tag names", "many tiny layouts"],
)
def test_element_tree_cache_memory_is_bounded(count, padding):
    tree_cache = markup._ElementTreeCache()
    rule = first(Tag("p"))
    tracemalloc.start()
    try:
        for number in range(count):
            page = markup._Page(
                f"<S{number}{padding}><p>{number}", tree_cache, self_closing=False
            )
            assert rule.read(page, markup._WHOLE_PAGE) == str(number)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 12 << 20


def test_large_pages_are_parsed_in_small_batches_without_truncation(
    spark, small_workers
):
    sizes = [40_000] * 300 + [4_200_000] + [40_000] * 100
    pages = [f"<p>{'a' * size}</p>" for size in sizes]
    pages_df = create_df(spark, "number int, html string", list(enumerate(pages)))
    parsed_df = parse_markup(pages_df.coalesce(1), {"html": first(Tag("p"))})
    assert parsed_df.selectExpr("number", "length(html)").collect() == list(
        enumerate(sizes)
    )


def test_user_configured_arrow_batch_size_is_preserved(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "16m")
    assert pick(session, PARAGRAPH_SELECTOR, "<p>a</p>") == [["a"]]
    assert session.conf.get(config_key) == "16m"

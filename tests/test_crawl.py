"""Tests for crawl extraction: example pages, custom selectors and long link chains."""

import pickle
import sys
from dataclasses import replace
from urllib.parse import urljoin

import pytest

from shelfstar.operators import markup
from shelfstar.plans.crawl import extraction, links, listings, steps, template
from shelfstar.plans.crawl.other_sites import extract_custom_selectors
from shelfstar.schemas import RECORD_FIELDS, TEXT, build_schema
from shelfstar.sources.inputs import read_table
from shelfstar.sources.tables import Table
from tests.support.compare import assert_same_rows
from tests.support.plain_crawl import ReferenceCrawl
from tests.support.plain_html import parse_html, text_of, has_class
from tests.support.rows import (
    CATALOGUE_URL,
    SHOP_URL,
    card,
    detail,
    make_fetch,
    listing,
    read_rows,
    table,
    write_tables,
)


def test_custom_selectors_match_python_reference(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "pages"):
        page = parse_html(row["html"])
        heading, menu = page.first("h1"), page.first("nav") or parse_html("")
        hrefs = [a.attributes["href"] for a in menu.all("a") if "href" in a.attributes]
        expected.append(
            {
                "page_id": row["page_id"],
                "heading": text_of(heading),
                "ad_text": text_of(page.first("div", has_class("ad"))),
                "lead": text_of(heading and heading.next_sibling("p")),
                "third_item": next(map(text_of, menu.all("li")[2:]), None),
                "links": [urljoin(row["url"], href) for href in hrefs],
            }
        )
    assert_same_rows(extract_custom_selectors(spark, data_dir), expected)


def test_joins_card_and_detail_page_into_one_record(spark, tmp_path):
    fetches = [
        make_fetch(1, "page-1.html", listing(card("item/index.html"), last=True)),
        make_fetch(2, "item/index.html", detail(upc="superseded")),
        make_fetch(3, "item/index.html", detail()),
        make_fetch(4, "item/index.html", "Server error", status=500),
    ]
    result = extraction.extract(table(spark, "crawl_pages", fetches), str(tmp_path))
    assert (result.extracted, result.rejected) == (1, 0)
    assert result.records.select(*RECORD_FIELDS).first().asDict() == {
        "title": "Nuts & bolts",
        "price": "Â£12.50",
        "rating": "Three",
        "availability": "In stock",
        "category": "Tools",
        "book_url": f"{CATALOGUE_URL}item/index.html",
        "book_thumbnail_url": f"{SHOP_URL}media/cover.jpg",
        "product_description": "A box of parts.",
        "upc": "U17",
        "product_type": "Books",
        "price_excl_tax": "£12.00",
        "price_incl_tax": "£12.50",
        "tax": "£0.50",
        "available_quantity": 11,
        "no_of_reviews": 0,
    }


@pytest.mark.parametrize(
    ("second_page", "expected"),
    [
        ({"html": listing(card("b"))}, ("last", 3, 3, 0)),
        ({"html": listing(card("b"), last=True)}, ("last", 2, 2, 1)),
        ({"html": listing()}, ("empty", 1, 1, 2)),
        ({"html": None}, ("empty", 1, 1, 2)),
        ({"html": listing(card("b")), "status": 503}, ("failed", 1, 1, 1)),
    ],
)
def test_pagination_ends_at_first_stop_condition(
    spark, tmp_path, second_page, expected
):
    fetches = [
        make_fetch(1, "page-1.html", listing(card("a"))),
        make_fetch(2, "page-2.html", **second_page),
        make_fetch(3, "page-3.html", listing(card("c"), last=True)),
    ]
    report_df = listings.crawl_cutoff(
        spark, write_tables(tmp_path, crawl_pages=fetches)
    )
    assert report_df.collect() == [(1, SHOP_URL, *expected)]


def test_only_missing_pages_are_listed_for_refetch(spark, tmp_path):
    cards = [card("gone"), card("gone"), card("broken"), card("unseen", price="")]
    fetches = [
        make_fetch(1, "page-1.html", listing(*cards)),
        make_fetch(2, "gone", None, status=410),
        make_fetch(3, "broken", detail(crumbs="")),
    ]
    data_dir = write_tables(tmp_path, crawl_pages=fetches)
    rejects_df = extraction.extraction_rejects(spark, data_dir, f"{tmp_path}/out")
    assert rejects_df.orderBy("position").select("reason", "last_status").collect() == [
        ("no_detail_page", 410),
        ("no_detail_page", 410),
        ("no_breadcrumb", 200),
        ("no_price", None),
    ]
    refetch_table = Table(
        spark, f"{tmp_path}/out/urls_to_fetch", build_schema(book_url=TEXT)
    )
    assert refetch_table.read().collect() == [(f"{CATALOGUE_URL}gone",)]


def test_strict_extraction_raises_on_invalid_markup_and_writes_nothing(spark, tmp_path):
    fetches_df = table(
        spark,
        "crawl_pages",
        [make_fetch(1, "page-1.html", listing(card("a", image="")))],
    )
    with pytest.raises(ValueError, match="no_image"):
        extraction.extract(fetches_df, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_click_depths_are_independent_of_shop_partitioning(spark, sample_dir):
    depths_df = links.click_depths(
        read_table(spark, sample_dir, "crawl_pages"), links_per_block=3
    )
    assert_same_rows(
        depths_df, ReferenceCrawl(read_rows(sample_dir, "crawl_pages")).click_depths()
    )


def test_click_depth_has_no_upper_limit(spark):
    chain = [
        make_fetch(n, f"page-{n}.html", f'<a href="page-{n + 1}.html">')
        for n in range(1, 3001)
    ]
    depths_df = links.click_depths(
        table(spark, "crawl_pages", chain), links_per_block=1000
    )
    assert sorted(row.depth for row in depths_df.collect()) == list(range(3000))


@pytest.fixture
def long_crawl(tmp_path, monkeypatch):
    """Write 1,500 listings of 20 cards each, where the last card has no detail page.

    A task that accumulates parsed cards in memory raises MemoryError.
    """
    rule, block_counts = template.LISTING, []

    def read_with_memory_check(page, element):
        block_counts.append(sys.getallocatedblocks())
        if block_counts[-1] - block_counts[0] > 150_000:
            raise MemoryError("the task keeps the cards of too many listings")
        return rule.read(page, element)

    monkeypatch.setattr(template, "LISTING", replace(rule, read=read_with_memory_check))
    html = listing(*[card("found")] * 19, card("gone"))
    fetches = [make_fetch(n, f"page-{n}.html", html) for n in range(1, 1501)]
    return write_tables(
        tmp_path, crawl_pages=[make_fetch(0, "found", detail()), *fetches]
    )


def test_long_crawl_joins_details_in_bounded_memory(spark, long_crawl):
    joined_df = steps.cards_with_details(spark, long_crawl).select(
        "page_no", "position", "upc"
    )
    expected = [
        (page, position, "U17") for page in range(1, 1501) for position in range(1, 20)
    ]
    assert sorted(joined_df.collect()) == expected


def test_long_crawl_extracts_records_in_bounded_memory(spark, long_crawl):
    records_df = extraction.extract_records(spark, long_crawl).select(
        "seq", "page_no", "position"
    )
    card_keys = [
        (page, position) for page in range(1, 1501) for position in range(1, 20)
    ]
    assert sorted(records_df.collect()) == [
        (seq, *key) for seq, key in enumerate(card_keys, 1)
    ]


def test_long_crawl_finds_rejects_in_bounded_memory(spark, long_crawl):
    rejects_df = extraction.extraction_rejects(spark, long_crawl)
    expected = [(page, 20, "no_detail_page") for page in range(1, 1501)]
    assert (
        sorted(rejects_df.select("page_no", "position", "reason").collect()) == expected
    )


@pytest.fixture
def heavy_crawl(tmp_path, small_workers):
    """Write a 401-card listing. All but the last have a detail page with 40 KB of synthetic padding."""
    cards = [card(f"item-{n}") for n in range(1, 402)]
    padding = f"<!-- {'x' * 40_000} -->"
    pages = [
        make_fetch(n, f"item-{n}", padding + detail(upc=f"U{n}")) for n in range(1, 401)
    ]
    return write_tables(
        tmp_path, crawl_pages=[make_fetch(0, "page-1.html", listing(*cards)), *pages]
    )


def test_extracts_large_pages_in_small_batches(spark, heavy_crawl):
    records_df = extraction.extract_records(spark, heavy_crawl).select(
        "seq", "position", "upc"
    )
    assert sorted(records_df.collect()) == [(n, n, f"U{n}") for n in range(1, 401)]


def test_finds_rejects_among_large_pages_in_small_batches(spark, heavy_crawl):
    rejects_df = extraction.extraction_rejects(spark, heavy_crawl)
    expected = [(401, "no_detail_page", f"{CATALOGUE_URL}item-401")]
    assert rejects_df.select("position", "reason", "book_url").collect() == expected


def test_finds_rejects_among_malformed_pages_in_bounded_memory(
    spark, tmp_path, monkeypatch
):
    original_pick = markup._pick_in_stretches

    def pick_with_memory_check(batch, rules, parse):
        yield from original_pick(batch, rules, parse)
        if len(pickle.dumps(dict(parse.keywords["nestings"]))) > 12 << 20:
            raise MemoryError("the task keeps the tags of too many pages")

    monkeypatch.setattr(markup, "_pick_in_stretches", pick_with_memory_check)
    # These error pages are synthetic. Each echoes a token that is parsed as an HTML tag.
    error_pages = [
        make_fetch(n, f"item-{n}", f"No session <S{n}{'A' * 30_000}>")
        for n in range(1, 401)
    ]
    cards = [card(f"item-{n}") for n in range(1, 402)]
    valid_pages = [
        make_fetch(0, "page-1.html", listing(*cards)),
        make_fetch(401, "item-401", detail()),
    ]
    data_dir = write_tables(tmp_path, crawl_pages=[*error_pages, *valid_pages])
    rejects_df = extraction.extraction_rejects(spark, data_dir)
    expected = [(n, "no_breadcrumb", 200) for n in range(1, 401)]
    assert (
        sorted(rejects_df.select("position", "reason", "last_status").collect())
        == expected
    )

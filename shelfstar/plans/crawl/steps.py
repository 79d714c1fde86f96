"""Individual extraction steps, exposed as jobs for debugging missing values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.maps import map_to_columns
from shelfstar.functions.numbers import first_integer, int_or_default
from shelfstar.functions.text import first_token_excluding
from shelfstar.plans.crawl import template
from shelfstar.plans.crawl.details import detail_pages, extract_page_attributes
from shelfstar.plans.crawl.extraction import (
    compute_card_outcomes,
    join_cards_to_details,
    parse_crawl,
    with_detail_fields,
)
from shelfstar.plans.crawl.listings import (
    CARD_KEY,
    resolve_link,
    card_defect,
    extract_card_fields,
    extract_listing_pages,
    flag_reachable_listings,
    explode_cards,
)
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    listing_key_columns,
    parse_responses,
    is_successful_response,
)
from shelfstar.schemas import RECORD_FIELDS
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def _select_card_columns(fetches: DataFrame, *columns: Column | str) -> DataFrame:
    listings = extract_listing_pages(parse_responses(fetches, listing=template.LISTING))
    return explode_cards(listings).select(*CARD_KEY, *columns)


def _select_detail_field(fetches: DataFrame, field: str) -> DataFrame:
    return detail_pages(parse_responses(fetches, detail=template.DETAIL)).select(
        *PAGE_KEY, field
    )


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that extraction reads, with each listing's shop and page number."""
    responses = (
        _read_fetches(spark, data_dir)
        .where(is_successful_response())
        .withColumns(listing_key_columns())
    )
    return responses.select("fetch_id", *PAGE_KEY, "shop", "page_no", "html")


def card_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product card in document order, with its first missing element, if any."""
    return _select_card_columns(
        _read_fetches(spark, data_dir), card_defect().alias("defect")
    )


def card_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw title, link and cover image URL from each card's HTML attributes."""
    return _select_card_columns(
        _read_fetches(spark, data_dir), "card.link.*", "card.image.src"
    )


def card_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and availability text of each card."""
    return _select_card_columns(
        _read_fetches(spark, data_dir), "card.price", "card.availability"
    )


def card_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's rating word and the CSS classes it was extracted from."""
    classes = F.col("card.rating")
    rating_word = first_token_excluding(classes, template.RATING_MARKER)
    return _select_card_columns(
        _read_fetches(spark, data_dir),
        classes.alias("classes"),
        rating_word.alias("rating"),
    )


def card_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's product and cover image URLs, resolved against the listing URL."""
    return _select_card_columns(
        _read_fetches(spark, data_dir),
        resolve_link(F.col("card.link.href")).alias("book_url"),
        resolve_link(F.col("card.image.src")).alias("book_thumbnail_url"),
    )


def walked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages reachable through each catalogue's pagination."""
    parsed = parse_responses(
        _read_fetches(spark, data_dir), listing=template.LISTING_OUTLINE
    )
    return (
        flag_reachable_listings(materialize(parsed))
        .where("walked")
        .select(*PAGE_KEY, "shop", "page_no")
    )


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category from each detail page's breadcrumb."""
    return _select_detail_field(_read_fetches(spark, data_dir), "category")


def page_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paragraph after the description heading on each detail page."""
    return _select_detail_field(_read_fetches(spark, data_dir), "product_description")


def attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven known attributes of each detail page as unparsed string columns."""
    columns = map_to_columns(F.col("attributes"), template.ATTRIBUTE_HEADERS)
    return (
        extract_page_attributes(_read_fetches(spark, data_dir))
        .withColumns(columns)
        .select(*PAGE_KEY, *columns)
    )


def page_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail page's raw availability text and the quantity parsed from it."""
    raw_text = F.col("available_quantity")
    return attribute_columns(spark, data_dir).select(
        *PAGE_KEY,
        raw_text.alias("printed"),
        first_integer(raw_text).alias("available_quantity")
    )


def page_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail page's review count as raw text and as a parsed integer."""
    raw_text = F.col("no_of_reviews")
    return attribute_columns(spark, data_dir).select(
        *PAGE_KEY,
        raw_text.alias("printed"),
        int_or_default(raw_text).alias("no_of_reviews")
    )


def cards_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cards to their detail pages, including cards on listings unreachable by pagination."""
    parsed = parse_crawl(_read_fetches(spark, data_dir))
    joined = join_cards_to_details(
        extract_card_fields(extract_listing_pages(parsed)), detail_pages(parsed)
    )
    return joined.where(F.isnull("reason")).select(*CARD_KEY, *RECORD_FIELDS)


def unnumbered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 fields of each extracted record without writing the records table."""
    parsed = parse_crawl(_read_fetches(spark, data_dir))
    return with_detail_fields(compute_card_outcomes(parsed), parsed).select(
        *RECORD_FIELDS
    )

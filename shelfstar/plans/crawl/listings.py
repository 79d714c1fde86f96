"""Extract product cards from listing pages and find where each catalogue's pagination stops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import first_matching_label, first_token_excluding
from shelfstar.functions.urls import resolve_url
from shelfstar.operators.joins import join_lookup
from shelfstar.plans.crawl import template
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    is_listing,
    listing_key_columns,
    get_latest_pages,
    parse_responses,
)
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize

CATALOGUE_KEY = ["run_id", "shop"]
LISTING_KEY = [*CATALOGUE_KEY, "page_no"]
CARD_KEY = [*LISTING_KEY, "position"]
CARD_FIELDS = [
    "title",
    "price",
    "rating",
    "availability",
    "book_url",
    "book_thumbnail_url",
]


def extract_listing_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest listing response per run and URL, with its ``shop`` and ``page_no``."""
    return get_latest_pages(parsed_df.where(is_listing()).drop("detail")).withColumns(
        listing_key_columns()
    )


def explode_cards(listings: DataFrame) -> DataFrame:
    """Explode listings into one row per product ``card``, with its 1-based page ``position``."""
    cards = listings.select(
        "*", F.posexplode("listing.cards").alias("position", "card")
    )
    return cards.withColumn("position", F.col("position") + 1)


def card_defect() -> Column:
    """Return a label for a ``card``'s first missing element (e.g. ``no_price``), or null."""
    required_fields = template.CARD_PARTS.data_type.names
    return first_matching_label(
        {f"no_{field}": F.isnull(f"card.{field}") for field in required_fields}
    )


def resolve_link(link: Column) -> Column:
    """Resolve a link against the listing's ``url``, falling back to that URL if null or empty."""
    return F.when(link != "", resolve_url(F.col("url"), link)).otherwise(F.col("url"))


def extract_card_fields(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per card with its key, six record fields, ``defect`` and ``extra_columns``."""
    return explode_cards(listings).select(
        *CARD_KEY,
        "card.link.title",
        "card.price",
        first_token_excluding(F.col("card.rating"), template.RATING_MARKER).alias(
            "rating"
        ),
        "card.availability",
        resolve_link(F.col("card.link.href")).alias("book_url"),
        resolve_link(F.col("card.image.src")).alias("book_thumbnail_url"),
        card_defect().alias("defect"),
        *extra_columns,
    )


def find_pagination_stops(listing_summaries: DataFrame) -> DataFrame:
    """Compute ``pages_walked`` (pages reachable from page 1) and ``stop_reason`` per catalogue.

    ``listing_summaries`` has one row per listing with its ``cards`` count and ``has_next`` marker.
    Each page also emits the next page number, which exposes gaps. Pagination ends at the lowest
    number that meets a stop condition, which avoids sorting a whole catalogue in a single task.
    """
    page_no = F.col("page_no")
    is_own_page = F.col("number") == page_no
    candidate_pages = (
        listing_summaries.withColumn(
            "number", F.explode(F.array(F.lit(1), page_no, page_no + 1))
        )
        .groupBy(*CATALOGUE_KEY, "number")
        .agg(
            *(
                F.max(F.when(is_own_page, F.col(name))).alias(name)
                for name in ("cards", "has_next")
            )
        )
    )
    stop_reason = first_matching_label(
        {
            "failed": F.isnull("cards"),
            "empty": F.col("cards") == 0,
            "last": F.isnull("has_next"),
        }
    )
    last_reachable_page = F.when(stop_reason == "last", F.col("number")).otherwise(
        F.col("number") - 1
    )
    return (
        candidate_pages.where(stop_reason.isNotNull())
        .groupBy(*CATALOGUE_KEY)
        .agg(
            F.min_by(stop_reason, "number").alias("stop_reason"),
            F.min(last_reachable_page).cast("bigint").alias("pages_walked"),
        )
    )


def flag_reachable_listings(parsed_df: DataFrame) -> DataFrame:
    """Return :func:`extract_listing_pages` with a ``walked`` flag and the ``stop_reason``.

    ``walked`` marks listings reachable from page 1. ``parsed_df`` should be materialized.
    """
    card_count = F.size("listing.cards").alias("cards")
    listing_summaries = extract_listing_pages(
        parsed_df.select(*PAGE_KEY, "fetch_id", card_count, "listing.has_next")
    )
    pagination_stops = materialize(find_pagination_stops(listing_summaries))
    joined_df = join_lookup(
        extract_listing_pages(parsed_df),
        pagination_stops,
        CATALOGUE_KEY,
        spread_by=["page_no"],
    )
    return joined_df.withColumn("walked", F.col("page_no") <= F.col("pages_walked"))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every complete product card, with absolute URLs, using only the listing pages.

    This is enough to monitor prices or choose which detail pages to fetch. Pagination is ignored.
    """
    parsed_df = parse_responses(
        read_table(spark, data_dir, "crawl_pages"), listing=template.LISTING
    )
    return (
        extract_card_fields(extract_listing_pages(parsed_df))
        .where(F.isnull("defect"))
        .drop("defect")
    )


def crawl_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each catalogue's pagination stops, with one row per run and shop.

    A single failed or empty listing excludes all of a shop's later pages from extraction;
    ``pages_beyond`` counts the stored listings lost this way.
    """
    fetches = read_table(spark, data_dir, "crawl_pages")
    listings = flag_reachable_listings(
        materialize(parse_responses(fetches, listing=template.LISTING_OUTLINE))
    )
    # These rows don't affect the counts, but keep a catalogue in the report if all requests failed.
    attempted_catalogues = fetches.where(is_listing()).select(
        "run_id", listing_key_columns()["shop"].alias("shop")
    )
    is_reachable = F.col("walked")
    return (
        listings.unionByName(attempted_catalogues, allowMissingColumns=True)
        .groupBy(*CATALOGUE_KEY)
        .agg(
            F.coalesce(F.max("stop_reason"), F.lit("failed")).alias("stop_reason"),
            F.count_if(is_reachable).alias("pages_walked"),
            F.sum(F.when(is_reachable, F.size("listing.cards")).otherwise(0)).alias(
                "cards"
            ),
            F.count_if(~is_reachable).alias("pages_beyond"),
        )
    )

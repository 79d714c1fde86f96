"""Join product cards to their detail pages to build raw records.

Every card on a reachable listing produces either a record or a reject with a rejection reason.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.plans.crawl import template
from shelfstar.plans.crawl.details import DETAIL_FIELDS, extract_detail_responses
from shelfstar.plans.crawl.listings import (
    CARD_FIELDS,
    CARD_KEY,
    extract_card_fields,
    flag_reachable_listings,
)
from shelfstar.plans.crawl.pages import PAGE_KEY, get_latest_pages, parse_responses
from shelfstar.schemas import RECORD_FIELDS
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import save_table

log = logging.getLogger(__name__)

OFFER_KEY = ["run_id", "book_url"]
NO_DETAIL_PAGE = "no_detail_page"
RECORDS, REJECTS = "raw_records", "rejected_cards"


@dataclass(frozen=True)
class ExtractionResult:
    """The stored records and rejected cards from one extraction, with their row counts."""

    records: DataFrame
    rejects: DataFrame
    extracted: int
    rejected: int


def join_cards_to_details(
    cards: DataFrame, details: DataFrame, fields: Sequence[str] = tuple(DETAIL_FIELDS)
) -> DataFrame:
    """Left join cards to their detail page's ``fields``, setting ``reason`` for rejected cards."""
    detail_lookup = details.select(
        "run_id",
        F.col("url").alias("book_url"),
        *fields,
        F.col("defect").alias("page_defect"),
        F.lit(True).alias("found"),
    )
    keyed_cards = cards.withColumn(
        "book_url", F.when(F.isnull("defect"), F.col("book_url"))
    )
    reason = F.coalesce(
        "defect", F.when(F.isnull("found"), NO_DETAIL_PAGE), "page_defect"
    )
    joined_df = join_lookup(keyed_cards, detail_lookup, OFFER_KEY, spread_by=CARD_KEY)
    return joined_df.select(*CARD_KEY, *CARD_FIELDS, *fields, reason.alias("reason"))


def parse_crawl(fetches: DataFrame) -> DataFrame:
    """Parse listing and detail pages in one pass, materializing to avoid reparsing the HTML."""
    parsed_df = parse_responses(
        fetches, listing=template.LISTING, detail=template.DETAIL
    )
    return materialize(
        parsed_df.withColumn("response", F.monotonically_increasing_id())
    )


def compute_card_outcomes(parsed_df: DataFrame) -> DataFrame:
    """Apply :func:`join_cards_to_details` to the cards of all reachable listings.

    Detail pages are referenced by ``response`` ID, so descriptions are not read at this stage.
    :func:`with_detail_fields` joins them in later.
    """
    cards = materialize(
        extract_card_fields(flag_reachable_listings(parsed_df).where("walked"))
    )
    responses = extract_detail_responses(parsed_df).select(
        *PAGE_KEY, "fetch_id", "defect", "response"
    )
    return join_cards_to_details(cards, get_latest_pages(responses), ["response"])


def with_detail_fields(outcomes: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Filter out rejected cards and join the rest to their detail page fields."""
    details = extract_detail_responses(parsed_df).select("response", *DETAIL_FIELDS)
    # Both sides are plain scans, so AQE can handle the skew when many cards link to the same page.
    return outcomes.where(F.isnull("reason")).join(details, "response")


def rejected_cards(outcomes: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return rejected cards with the HTTP status of the latest request for their detail page."""
    rejects = outcomes.where(F.isnotnull("reason")).select(
        *CARD_KEY, "reason", "book_url"
    )
    latest_statuses = fetches.groupBy("run_id", F.col("url").alias("book_url")).agg(
        F.max_by("status", "fetch_id").alias("last_status")
    )
    rejects_with_status = join_lookup(
        rejects, latest_statuses, OFFER_KEY, spread_by=CARD_KEY
    )
    return rejects_with_status.select(*rejects.columns, "last_status")


def extract_and_store(
    fetches: DataFrame,
    write_table: Callable[[DataFrame, str], DataFrame],
    strict: bool = False,
) -> ExtractionResult:
    """Extract and write ``raw_records``, numbered in crawl order, and ``rejected_cards``.

    ``write_table`` takes a DataFrame and a table name, and returns the stored rows. If ``strict``
    is set, malformed markup raises a ValueError before either table is written.
    """
    spark = fetches.sparkSession
    with scratch_scope(spark):
        parsed_df = parse_crawl(fetches)
        outcomes = materialize(compute_card_outcomes(parsed_df))
        malformed_df = outcomes.where(F.col("reason") != NO_DETAIL_PAGE).select(
            *CARD_KEY, "reason"
        )
        if strict and (example := malformed_df.first()):
            raise ValueError(f"broken markup, for example {example.asDict()}")

        def save_records() -> DataFrame:
            numbered_df = add_row_numbers(
                outcomes.where(F.isnull("reason")), CARD_KEY, "seq"
            )
            records = with_detail_fields(numbered_df, parsed_df)
            return write_table(
                records.select("seq", *CARD_KEY, *RECORD_FIELDS), RECORDS
            )

        def save_rejects() -> DataFrame:
            return write_table(rejected_cards(outcomes, fetches), REJECTS)

        records, rejects = run_concurrently(spark, [save_records, save_rejects])
    record_count, reject_count = run_concurrently(spark, [records.count, rejects.count])
    log.info("extracted %d records; %d cards gave none", record_count, reject_count)
    return ExtractionResult(records, rejects, record_count, reject_count)


def extract(
    fetches: DataFrame, output_dir: str, strict: bool = False
) -> ExtractionResult:
    """Run :func:`extract_and_store`, overwriting both output tables with a new version."""

    def overwrite_table(df: DataFrame, name: str) -> DataFrame:
        return save_table(df, f"{output_dir}/{name}")

    return extract_and_store(fetches, overwrite_table, strict)


def extract_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract raw product records from the stored listing and detail pages of every crawl run.

    A product that appears on two cards produces two records. No cleaning is applied, so the
    cleaning rules can change without reparsing the pages.
    """
    fetches = read_table(spark, data_dir, "crawl_pages")
    return extract(fetches, output_dir or new_scratch_path(spark, "extraction")).records


def extraction_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report every rejected card and save the detail page URLs to refetch.

    Reject and record counts sum to the number of cards on reachable listings, so no product is
    silently dropped. Malformed cards have a null URL.
    """
    fetches = read_table(spark, data_dir, "crawl_pages")
    base_dir = output_dir or new_scratch_path(spark, "rejects")
    with scratch_scope(spark):
        failed_cards = compute_card_outcomes(parse_crawl(fetches)).where(
            F.isnotnull("reason")
        )
        outcomes = materialize(failed_cards.select(*CARD_KEY, "reason", "book_url"))
        rejects = save_table(rejected_cards(outcomes, fetches), f"{base_dir}/{REJECTS}")
    missing_urls = (
        rejects.where(F.col("reason") == NO_DETAIL_PAGE).select("book_url").distinct()
    )
    save_table(missing_urls, f"{base_dir}/urls_to_fetch")
    return rejects

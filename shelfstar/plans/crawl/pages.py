"""Derive pages from the fetch log: the latest successful response per crawl run and URL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.joins import split_by_bloom_filter
from shelfstar.operators.markup import ExtractionRule, parse_markup
from shelfstar.operators.picking import get_latest_rows
from shelfstar.plans.crawl.template import LISTING_ENDING
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import save_table

PAGE_KEY = ["run_id", "url"]


def is_successful_response() -> Column:
    """Return whether the response has HTTP status 200."""
    return F.col("status") == 200


def is_listing() -> Column:
    """Return whether ``url`` matches the listing page pattern."""
    return F.col("url").rlike(LISTING_ENDING)


def page_kind() -> Column:
    """Classify a page as ``listing`` if its URL matches the listing pattern, else ``detail``."""
    return F.when(is_listing(), "listing").otherwise("detail")


def listing_key_columns() -> dict[str, Column]:
    """Extract ``shop`` and ``page_no`` from a listing's ``url``; both are null for other pages."""
    return {
        "shop": F.when(is_listing(), F.regexp_replace("url", LISTING_ENDING, "")),
        "page_no": F.when(
            is_listing(), F.regexp_extract("url", LISTING_ENDING, 1).try_cast("int")
        ),
    }


def page_html() -> Column:
    """Return the response body, or an empty string if it is null."""
    return F.coalesce("html", F.lit(""))


def get_latest_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate successful responses, keeping the highest ``fetch_id`` per run and URL."""
    return get_latest_rows(responses, PAGE_KEY, ["fetch_id"])


def parse_responses(
    fetches: DataFrame,
    *extra_columns: Column,
    listing: ExtractionRule | None = None,
    detail: ExtractionRule | None = None,
) -> DataFrame:
    """Parse each successful response with the rule for its page kind, skipping kinds with no rule.

    Returns ``run_id``, ``url``, ``fetch_id``, ``extra_columns``, and a ``listing`` or ``detail``
    column for each rule given. Superseded responses are parsed too, because that is much cheaper
    than shuffling HTML to deduplicate them first.
    """
    rules = {
        kind: rule
        for kind, rule in {"listing": listing, "detail": detail}.items()
        if rule
    }
    html_columns = [
        F.when(page_kind() == kind, page_html()).alias(kind) for kind in rules
    ]
    filtered_fetches = fetches.where(
        is_successful_response() & page_kind().isin(*rules)
    )
    responses = filtered_fetches.select(
        *PAGE_KEY, "fetch_id", *extra_columns, *html_columns
    )
    return parse_markup(responses, rules)


def snapshot(fetches: DataFrame) -> DataFrame:
    """Return one row per page, with its kind, its ``html`` and the number of fetch attempts.

    Duplicate page keys are found without reading the HTML, so only pages that may need
    deduplication have their HTML shuffled.
    """
    count_columns = [
        F.count("*").alias("rows"),
        F.count_distinct("fetch_id").alias("attempts"),
    ]
    duplicate_keys = materialize(
        fetches.groupBy(*PAGE_KEY).agg(*count_columns).where("rows > 1").drop("rows")
    )
    responses = fetches.where(is_successful_response()).select(
        *PAGE_KEY, "fetch_id", "fetched_at", "html"
    )
    possible_duplicates, unique_pages = split_by_bloom_filter(
        responses, duplicate_keys, PAGE_KEY
    )
    deduplicated = get_latest_pages(possible_duplicates).join(
        duplicate_keys, PAGE_KEY, "left"
    )
    pages = deduplicated.unionByName(unique_pages, allowMissingColumns=True).fillna(
        {"attempts": 1}
    )
    return pages.withColumns(listing_key_columns()).select(
        *PAGE_KEY,
        page_kind().alias("kind"),
        "shop",
        "page_no",
        "fetch_id",
        "fetched_at",
        F.length(page_html()).alias("html_length"),
        "attempts",
        "html",
    )


def page_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest successful response per crawl run and URL, and return them without HTML.

    A failed request never replaces a successful one, even if it is more recent.
    """
    folder = output_dir or new_scratch_path(spark, "snapshot")
    with scratch_scope(spark):
        pages = snapshot(read_table(spark, data_dir, "crawl_pages"))
        return save_table(pages, f"{folder}/pages").drop("html")

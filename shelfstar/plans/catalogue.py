"""Shared definitions for the book catalogue jobs: shop, offer, observation and valid UPC."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.ordering import add_row_numbers
from shelfstar.operators.picking import get_latest_rows

# The load timestamp used when a job is not given one, fixed so that output is reproducible.
DEFAULT_LOAD_TIME = datetime(2025, 1, 6, tzinfo=UTC)


def extract_shop(url: Column) -> Column:
    """Extract the shop: the URL before the first ``catalogue/``, or the whole URL if absent."""
    return F.substring_index(url, "catalogue/", 1)


def is_valid_upc(upc: Column) -> Column:
    """Return whether a UPC is valid, meaning it is not null, empty or all zeros."""
    return F.coalesce(upc.rlike("[^0]"), F.lit(False))


def within_runs_of(rows: DataFrame) -> Column:
    """Build a predicate on the few crawl runs in ``rows``, so that a scan can prune all others."""
    return F.col("run_id").isin(
        [row.run_id for row in rows.select("run_id").distinct().collect()]
    )


def observations(staging_df: DataFrame, *columns: str) -> DataFrame:
    """Return each offer's last row per load: ``book_url``, ``created_at``, ``id`` and ``columns``.

    Deduplicating to one row per offer and load keeps the window partitions over an offer's
    history small, however often the offer repeats.
    """
    selected_df = staging_df.select("book_url", "created_at", "id", *columns)
    return get_latest_rows(selected_df, ["book_url", "created_at"], ["id"])


def get_current_offers(staging_df: DataFrame, *columns: str) -> DataFrame:
    """Return each offer's latest row: ``book_url``, ``created_at``, ``id`` and ``columns``."""
    selected_df = staging_df.select("book_url", "created_at", "id", *columns)
    return get_latest_rows(selected_df, ["book_url"], ["created_at", "id"])


def build_load_calendar(staging_df: DataFrame) -> DataFrame:
    """Return one row per load: ``created_at``, ``load_rows`` and a chronological ``load_no``."""
    loads = staging_df.groupBy("created_at").agg(F.count("*").alias("load_rows"))
    return add_row_numbers(loads, ["created_at"], "load_no")

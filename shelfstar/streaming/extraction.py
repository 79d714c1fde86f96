"""Streaming record extraction from an in-progress crawl."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.streaming import DataStreamWriter

from shelfstar.operators.joins import join_lookup
from shelfstar.operators.picking import get_latest_rows
from shelfstar.plans.catalogue import within_runs_of
from shelfstar.plans.crawl import template
from shelfstar.plans.crawl.details import DETAIL_FIELDS, detail_pages
from shelfstar.plans.crawl.extraction import OFFER_KEY, join_cards_to_details
from shelfstar.plans.crawl.listings import (
    CARD_FIELDS,
    CARD_KEY,
    LISTING_KEY,
    extract_card_fields,
    extract_listing_pages,
)
from shelfstar.plans.crawl.pages import PAGE_KEY, get_latest_pages, parse_responses
from shelfstar.schemas import (
    INT,
    LONG,
    RAW_RECORD_SCHEMA,
    RECORD_FIELDS,
    TEXT,
    build_schema,
)
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import KeyedTable, Table
from shelfstar.streaming.runner import foreach_batch, replay

_LISTING_KEY_TYPES = {"run_id": LONG, "shop": TEXT, "page_no": INT}


def _schema_with_fields(fields: list[str], **columns: DataType) -> StructType:
    return StructType(
        [*build_schema(**columns), *(RAW_RECORD_SCHEMA[name] for name in fields)]
    )


_LISTINGS_SCHEMA = build_schema(**_LISTING_KEY_TYPES, fetch_id=LONG)
_CARDS_SCHEMA = _schema_with_fields(
    CARD_FIELDS, **_LISTING_KEY_TYPES, position=INT, fetch_id=LONG, defect=TEXT
)
_DETAILS_SCHEMA = _schema_with_fields(
    DETAIL_FIELDS, run_id=LONG, url=TEXT, fetch_id=LONG, defect=TEXT
)
_RECORDS_SCHEMA = _schema_with_fields(
    list(RECORD_FIELDS), **_LISTING_KEY_TYPES, position=INT
)


class RecordExtractionJob:
    """Join each card to its detail page to produce a record, regardless of arrival order.

    A newer response for either page updates or deletes the record, which a stream-stream join
    cannot do. Instead, all parsed responses are stored in tables and each batch recomputes only
    the affected cards. Pagination is not applied, as it is unknown until the crawl has ended.
    """

    reads = ("fetch_id", "run_id", "url", "status", "html")

    def __init__(self, spark: SparkSession, output_dir: str):
        self.listings = Table(
            spark, f"{output_dir}/seen_listings", _LISTINGS_SCHEMA
        ).create()
        self.cards = Table(spark, f"{output_dir}/seen_cards", _CARDS_SCHEMA).create()
        self.details = Table(
            spark, f"{output_dir}/seen_details", _DETAILS_SCHEMA
        ).create()
        self.records = KeyedTable(
            spark, f"{output_dir}/live_records", _RECORDS_SCHEMA, CARD_KEY
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_responses(
            stream_df, listing=template.LISTING, detail=template.DETAIL
        )
        return foreach_batch(parsed_df, self._apply, self.records.path)

    def read(self) -> DataFrame:
        return self.records.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_batch(table: Table, df: DataFrame) -> DataFrame:
            return table.append(df.sortWithinPartitions("run_id"), str(batch_id))

        parsed_df = materialize(batch_df)
        listings_df = extract_listing_pages(parsed_df)
        new_listings_df, _, new_details_df, run_filter = run_concurrently(
            batch_df.sparkSession,
            [
                partial(append_batch, self.listings, listings_df),
                partial(
                    append_batch,
                    self.cards,
                    extract_card_fields(listings_df, "fetch_id"),
                ),
                partial(append_batch, self.details, detail_pages(parsed_df)),
                partial(within_runs_of, parsed_df),
            ],
        )
        affected_df = _get_affected_cards(
            self.cards.read().where(run_filter), new_listings_df, new_details_df
        )
        cards_df = materialize(
            _resolve_current_cards(affected_df, self.listings.read().where(run_filter))
        )

        page_keys_df = cards_df.select(
            "run_id", F.col("book_url").alias("url")
        ).distinct()
        details_df = self.details.read().where(run_filter)
        responses_df = join_lookup(
            details_df, page_keys_df, PAGE_KEY, spread_by=["fetch_id"], how="inner"
        )
        changes_df = join_cards_to_details(cards_df, get_latest_pages(responses_df))
        self.records.upsert(changes_df, batch_id, deleted=F.isnotnull("reason"))


def _get_affected_cards(
    cards_df: DataFrame, new_listings_df: DataFrame, new_details_df: DataFrame
) -> DataFrame:
    """Return the stored versions of cards whose listing or detail page is in the batch."""
    listing_keys_df = new_listings_df.select(
        *LISTING_KEY, F.lit(True).alias("new_listing")
    )
    detail_keys_df = new_details_df.select("run_id", "url", F.lit(True)).toDF(
        *OFFER_KEY, "new_detail"
    )
    for lookup_df, join_key in (
        (listing_keys_df, LISTING_KEY),
        (detail_keys_df, OFFER_KEY),
    ):
        cards_df = join_lookup(cards_df, lookup_df, join_key, spread_by=CARD_KEY)
    return cards_df.where("new_listing OR new_detail")


def _resolve_current_cards(affected_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return one row per affected card, setting ``defect`` if it is no longer on its listing."""
    latest_fetches_df = listings_df.groupBy(*LISTING_KEY).agg(
        F.max("fetch_id").alias("newest_fetch_id")
    )
    is_current = F.col("fetch_id") == F.col("newest_fetch_id")
    defect = F.when(is_current, F.col("defect")).otherwise("superseded").alias("defect")
    versions_df = affected_df.join(latest_fetches_df, LISTING_KEY).where(
        is_current | F.col("new_listing")
    )
    flagged_df = versions_df.select(*CARD_KEY, *CARD_FIELDS, "fetch_id", defect)
    return get_latest_rows(flagged_df, CARD_KEY, ["fetch_id"])


def stream_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetch log as a stream, incrementally updating a table of raw records."""
    job = RecordExtractionJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "crawl_pages"), "fetch_id")

"""End-to-end pipeline from crawled pages to the warehouse star schema."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import fingerprint
from shelfstar.operators.joins import join_lookup
from shelfstar.plans.catalogue import DEFAULT_LOAD_TIME, within_runs_of
from shelfstar.plans.cleaning.records import CleaningReport, clean, report_cleaning
from shelfstar.plans.crawl.extraction import RECORDS, REJECTS, extract_and_store
from shelfstar.plans.crawl.listings import CARD_KEY
from shelfstar.plans.staging.load import (
    Staging,
    StagingReport,
    batch_name,
    load_time_of,
    with_load_timestamp,
)
from shelfstar.plans.warehouse.load import (
    denormalize_facts,
    merge_load,
    denormalize_merged_facts,
    plain_load,
)
from shelfstar.plans.warehouse.star import Warehouse
from shelfstar.schemas import RECORD_FIELDS, TABLES, build_schema
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Row counts for each stage of a pipeline run."""

    extracted: int
    rejected_cards: int
    cleaning: CleaningReport
    staging: StagingReport


def run_catalogue(
    fetches: DataFrame,
    output_dir: str,
    load_time: datetime,
    *,
    incremental: bool = True,
    strict: bool = False,
    keep_uncategorised: bool = False,
) -> RunReport:
    """Extract, clean and stage ``fetches`` as one load, then update the star schema.

    All tables are stored in ``output_dir`` and retain rows from earlier loads, including rejects.
    An ``incremental`` run is idempotent: it merges only records not already loaded for their crawl
    run into the star schema. Otherwise the whole staging table goes through :func:`plain_load`.
    Reusing a ``load_time`` for different pages raises a ValueError. ``strict`` is passed to
    extraction and ``keep_uncategorised`` to :func:`clean`.
    """
    writer = partial(_append_load, fetches, output_dir, load_time, incremental)
    extraction = extract_and_store(fetches, writer, strict)
    stage_reports = _load_records(
        extraction.records, output_dir, load_time, incremental, keep_uncategorised
    )
    report = RunReport(extraction.extracted, extraction.rejected, *stage_reports)
    log.info("%s", report)
    return report


def _append_load(
    fetches: DataFrame,
    folder: str,
    load_time: datetime,
    only_new: bool,
    rows: DataFrame,
    name: str,
) -> DataFrame:
    """Append extracted records or rejects to their table as one batch, and return that batch."""
    content_hash = fingerprint(
        *(("run_id", *RECORD_FIELDS) if name == RECORDS else rows.columns)
    )
    rows = with_load_timestamp(rows, load_time)
    batch = batch_name(load_time)
    table = Table(rows.sparkSession, f"{folder}/{name}", rows.schema).create()
    if table.batches():
        existing_rows = table.read().where(within_runs_of(fetches))
        existing_hashes = materialize(
            existing_rows.select(content_hash.alias("content")).distinct()
        )
        hashed_rows = rows.withColumn("content", content_hash)
        new_rows = join_lookup(
            hashed_rows,
            existing_hashes,
            ["content"],
            spread_by=CARD_KEY,
            how="left_anti",
        )
        if table.has_batch(batch) and not new_rows.isEmpty():
            raise ValueError(f"the load of {load_time} was made from other pages")
        rows = new_rows if only_new else rows
    return table.append(rows, batch)


def _load_records(
    records: DataFrame,
    folder: str,
    load_time: datetime,
    incremental: bool,
    keep_uncategorised: bool,
) -> tuple[CleaningReport, StagingReport]:
    spark = records.sparkSession
    staging = Staging(spark, folder)
    warehouse = Warehouse(spark, folder)
    with scratch_scope(spark):
        cleaned = clean(records, keep_uncategorised=keep_uncategorised)
        load_staging = partial(staging.load_cleaned, cleaned, load_time)
        cleaning_report, staging_report = run_concurrently(
            spark, [partial(report_cleaning, cleaned), load_staging]
        )
    if incremental:
        merge_load(warehouse, staging.read_load(load_time), load_time)
    else:
        plain_load(warehouse, staging.table.read(), load_time)
    return cleaning_report, staging_report


def _recover_last_load(spark: SparkSession, folder: str) -> datetime | None:
    """Resume the latest load if it stopped after extraction; return the latest load time used."""
    records_table = Table(spark, f"{folder}/{RECORDS}", TABLES["book_records"])
    rejects_table = Table(spark, f"{folder}/{REJECTS}", build_schema())
    if latest_batch := max(records_table.batches(), default=None):
        staging = Staging(spark, folder)
        load_time = load_time_of(latest_batch)
        staging.load_raw(records_table.read_batch(latest_batch), load_time)
        merge_load(Warehouse(spark, folder), staging.read_load(load_time), load_time)
    return max(
        map(load_time_of, records_table.batches() + rejects_table.batches()),
        default=None,
    )


def load_crawl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a crawl into the staging table and star schema in ``output_dir``; return the facts.

    Schedule this job after each crawl and rerun it for late-arriving pages: only records that are
    new to their crawl run are loaded. The load time is the crawl's latest request time, or one
    microsecond after the previous load time if that is later.
    """
    folder = output_dir or new_scratch_path(spark, "catalogue")
    fetches = read_table(spark, data_dir, "crawl_pages")
    previous_load_time = _recover_last_load(spark, folder)
    if load_time := fetches.agg(F.max("fetched_at")).toArrow()[0][0].as_py():
        if previous_load_time:
            load_time = max(load_time, previous_load_time + timedelta(microseconds=1))
        run_catalogue(fetches, folder, load_time)
    return denormalize_merged_facts(Warehouse(spark, folder))


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Extract, clean, stage and load crawled pages non-incrementally, and return the facts.

    Rejected cards and rows are written alongside the tables, and each stage's counts are logged.
    """
    folder = output_dir or new_scratch_path(spark, "catalogue")
    run_catalogue(
        read_table(spark, data_dir, "crawl_pages"), folder, load_time, incremental=False
    )
    return denormalize_facts(Warehouse(spark, folder))

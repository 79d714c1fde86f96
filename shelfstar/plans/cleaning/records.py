"""Cleaning rules for raw records, and the jobs that apply them.

Rule order matters. Deduplication runs while amounts are still strings. Category means exclude rows
with a null title and use unreconciled amounts. Reconciliation runs last, so an imputed gross price
can overwrite a net or list price that was parsed from the page.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import contains_flag, map_ordinal
from shelfstar.operators.cleaning import (
    Currency,
    impute_group_means,
    compute_group_means,
    parse_amounts,
    reconcile,
)
from shelfstar.operators.picking import deduplicate_rows
from shelfstar.schemas import AMOUNT_COLUMNS, CLEANED_RUN_RECORD_SCHEMA, RECORD_FIELDS
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

# Source formats: currencies with their exchange rates to pounds, rating words and in-stock text.
POUNDS = Currency("£", "pounds", 1.0)
DOLLARS = Currency("$", "dollars", 0.75)
RATING_WORDS = ("One", "Two", "Three", "Four", "Five")
IN_STOCK_TEXT = "In stock"
# Default values for null fields, and the tolerance for price reconciliation.
DEFAULTS = {"category": "Others", "product_type": "Books", "available_quantity": 0}
PRICE_TOLERANCE = 0.01


@dataclass(frozen=True)
class CleaningReport:
    """Counts of cleaned records and of violations of each of the two price rules."""

    cleaned: int
    tax_mismatches: int
    price_mismatches: int


def parse_amount_columns(
    records: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Parse raw amount strings and convert them to pounds."""
    return parse_amounts(records, columns, [POUNDS, DOLLARS])


def drop_null_titles(records: DataFrame) -> DataFrame:
    """Drop records with a null title. Empty titles are kept."""
    return records.where(F.isnotnull("title"))


def is_in_stock(availability: Column) -> Column:
    """Return whether the availability text marks the product as in stock."""
    return contains_flag(availability, IN_STOCK_TEXT)


def implied_net_price() -> Column:
    """Return the expected net price: gross price minus tax."""
    return F.col("price_incl_tax") - F.col("tax")


def repair_net_price(records: DataFrame) -> DataFrame:
    """Reconcile the net price with the gross price minus tax."""
    return reconcile(records, "price_excl_tax", implied_net_price(), PRICE_TOLERANCE)


def repair_list_price(records: DataFrame) -> DataFrame:
    """Reconcile the list price with the gross price."""
    return reconcile(records, "price", F.col("price_incl_tax"), PRICE_TOLERANCE)


def category_means(parsed_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute each amount's mean per category, materialized so joins get accurate size stats."""
    return materialize(
        compute_group_means(parsed_df, [*per, "category"], AMOUNT_COLUMNS)
    )


def impute_and_repair(
    parsed_df: DataFrame,
    means_df: DataFrame,
    per: Sequence[str] = (),
    keep_uncategorised: bool = False,
) -> DataFrame:
    """Impute amounts, convert types, apply defaults and reconcile prices, independently per row.

    Amounts must already be parsed. All four are set to null for records with a null category,
    unless ``keep_uncategorised`` is set.
    """
    df = impute_group_means(
        parsed_df, means_df, [*per, "category"], AMOUNT_COLUMNS, row_id="seq"
    )
    if not keep_uncategorised:
        has_category = F.isnotnull("category")
        df = df.withColumns(
            {name: F.when(has_category, F.col(name)) for name in AMOUNT_COLUMNS}
        )
    typed_columns = {
        "rating": map_ordinal(F.col("rating"), RATING_WORDS),
        "availability": is_in_stock(F.col("availability")),
    }
    return repair_list_price(
        repair_net_price(df.withColumns(typed_columns).fillna(DEFAULTS))
    )


def clean(
    records: DataFrame, per: Sequence[str] = (), keep_uncategorised: bool = False
) -> DataFrame:
    """Clean records as a single batch, or separately for each group of the ``per`` columns.

    The records are shuffled once, for deduplication. The result has ``seq``, ``per``, the 15 fields
    and the audit columns from :mod:`shelfstar.operators.cleaning`, and is cheap to rescan.
    """
    deduped_df = deduplicate_rows(
        drop_null_titles(records).select("seq", *per, *RECORD_FIELDS), "seq"
    )
    parsed_df = materialize(parse_amount_columns(deduped_df))
    return impute_and_repair(
        parsed_df, category_means(parsed_df, per), per, keep_uncategorised
    )


def report_cleaning(cleaned: DataFrame) -> CleaningReport:
    """Compute and log the row and repair counts of a :func:`clean` result."""
    counts = cleaned.agg(
        F.count("*"), F.count("price_excl_tax_replaced"), F.count("price_replaced")
    )
    report = CleaningReport(*counts.first())
    log.info("%s", report)
    return report


def cleaned_runs_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    """Return the cleaned records table under ``base_dir``, partitioned by crawl run."""
    return PartitionedTable(
        spark, f"{base_dir}/cleaned_runs", CLEANED_RUN_RECORD_SCHEMA, "run_id"
    )


def clean_runs(
    records: DataFrame, table: PartitionedTable, run_ids: Sequence[int] = ()
) -> None:
    """Clean the given runs (all by default) independently and overwrite their partitions."""
    selected_df = records.where(F.col("run_id").isin(*run_ids)) if run_ids else records
    with scratch_scope(records.sparkSession):
        table.replace_partitions(clean(selected_df, per=["run_id"]), run_ids)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw records as a single batch and log the row and repair counts."""
    cleaned_df = clean(read_table(spark, data_dir, "book_records"))
    report_cleaning(cleaned_df)
    return cleaned_df.select("seq", *RECORD_FIELDS)


def backfill_cleaned_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill all crawl runs in one pass, then reprocess the latest run in place.

    Deduplication and category means are scoped to a run, so runs can be reprocessed independently.
    """
    records = read_table(spark, data_dir, "book_records")
    table = cleaned_runs_table(spark, output_dir or new_scratch_path(spark, "backfill"))
    clean_runs(records, table)
    latest_run_id = records.agg(F.max("run_id")).first()[0]
    if latest_run_id is not None:
        clean_runs(records, table, [latest_run_id])
    return table.read()


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's four amounts to pounds, reporting the reason for any parse failure.

    Only pounds and dollars in plain notation are parsed. A bare number is not assumed to be pounds.
    """
    parsed_df = parse_amount_columns(read_table(spark, data_dir, "book_records"))
    return parsed_df.select(
        "seq", *AMOUNT_COLUMNS, *(f"{name}_outcome" for name in AMOUNT_COLUMNS)
    )


def fill_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts with category means, leaving uncategorised records unchanged.

    Unlike full cleaning, this never drops a row or changes a successfully parsed amount.
    """
    records = read_table(spark, data_dir, "book_records")
    parsed_df = materialize(
        parse_amount_columns(records).select("seq", "category", *AMOUNT_COLUMNS)
    )
    imputed_df = impute_group_means(
        parsed_df, category_means(parsed_df), ["category"], AMOUNT_COLUMNS, row_id="seq"
    )
    imputed_count = sum(F.col(f"{name}_filled").cast("int") for name in AMOUNT_COLUMNS)
    return imputed_df.select(*parsed_df.columns, imputed_count.alias("filled"))

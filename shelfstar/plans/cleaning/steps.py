"""Jobs that apply each cleaning rule in isolation, to inspect its effect on the raw records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.numbers import coerce_count
from shelfstar.functions.text import map_ordinal, strip_mojibake, strip_text
from shelfstar.operators.cleaning import Currency, parse_amounts
from shelfstar.operators.picking import deduplicate_rows
from shelfstar.plans.cleaning import records
from shelfstar.schemas import RECORD_FIELDS
from shelfstar.sources.inputs import read_table


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records with their sequence number and 15 fields."""
    return read_table(spark, data_dir, "book_records").select("seq", *RECORD_FIELDS)


def _select_raw_and_cleaned(
    df: DataFrame, field: str, cleaned_value: Column
) -> DataFrame:
    return df.select("seq", F.col(field).alias("printed"), cleaned_value.alias(field))


def _parse_list_prices(df: DataFrame, currency: Currency) -> DataFrame:
    return parse_amounts(
        _select_raw_and_cleaned(df, "price", F.col("price")), ["price"], [currency]
    )


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records on all 15 fields, keeping the first occurrence."""
    return deduplicate_rows(raw_records(spark, data_dir), "seq")


def titled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a non-null title, including empty titles."""
    return records.drop_null_titles(raw_records(spark, data_dir))


def defaulted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category, product type and quantity with nulls replaced by defaults."""
    return (
        raw_records(spark, data_dir)
        .select("seq", *records.DEFAULTS)
        .fillna(records.DEFAULTS)
    )


def stripped_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title before and after trimming whitespace."""
    return _select_raw_and_cleaned(
        raw_records(spark, data_dir), "title", strip_text(F.col("title"))
    )


def redecoded_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list price before and after removing mojibake (encoding artifacts)."""
    return _select_raw_and_cleaned(
        raw_records(spark, data_dir), "price", strip_mojibake(F.col("price"))
    )


def pound_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse list prices quoted in pounds; all others become null."""
    return _parse_list_prices(raw_records(spark, data_dir), records.POUNDS).drop(
        "price_outcome"
    )


def dollar_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert list prices quoted in dollars to pounds; all others become null."""
    return _parse_list_prices(raw_records(spark, data_dir), records.DOLLARS).drop(
        "price_outcome"
    )


def numeric_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating word and its numeric value, or 0 for an unrecognized word."""
    numeric_rating = map_ordinal(F.col("rating"), records.RATING_WORDS)
    return _select_raw_and_cleaned(
        raw_records(spark, data_dir), "rating", numeric_rating
    )


def stock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each availability string and its in-stock flag."""
    in_stock = records.is_in_stock(F.col("availability"))
    return _select_raw_and_cleaned(
        raw_records(spark, data_dir), "availability", in_stock
    )


def whole_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw quantity and its integer value, or 0 if missing."""
    quantity = coerce_count(F.col("available_quantity"))
    return _select_raw_and_cleaned(
        raw_records(spark, data_dir), "available_quantity", quantity
    )


def reconciled_net_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net prices with gross price minus tax, without imputing nulls first."""
    repaired_df = records.repair_net_price(
        records.parse_amount_columns(raw_records(spark, data_dir))
    )
    return repaired_df.select("seq", "price_excl_tax", "price_excl_tax_replaced")


def reconciled_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile list prices with the gross price, without imputing nulls first."""
    repaired_df = records.repair_list_price(
        records.parse_amount_columns(raw_records(spark, data_dir))
    )
    return repaired_df.select("seq", "price", "price_replaced")

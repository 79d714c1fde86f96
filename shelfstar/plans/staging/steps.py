"""Individual steps of a staging load, and basic queries on the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import fingerprint
from shelfstar.operators.constraints import union_all
from shelfstar.operators.dimensions import next_id
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.operators.profiling import count_equal
from shelfstar.plans.catalogue import DEFAULT_LOAD_TIME
from shelfstar.plans.cleaning.records import clean, drop_null_titles
from shelfstar.plans.staging.load import (
    Staging,
    filter_valid_rows,
    refused_rows,
    with_load_timestamp,
)
from shelfstar.plans.staging.profile import PRICE_PAIRS
from shelfstar.schemas import RECORD_FIELDS
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import new_scratch_path


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the staging table."""
    return read_table(spark, data_dir, "raw_books")


def price_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staging rows and, for each pair of price columns, the rows where they are equal."""
    return count_equal(staged_rows(spark, data_dir), PRICE_PAIRS)


def stage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records, the records that cleaning would keep, and the rows already staged."""
    records = read_table(spark, data_dir, "book_records")
    stages = {
        "extracted": records,
        "cleaned": drop_null_titles(records)
        .select(fingerprint(*RECORD_FIELDS))
        .distinct(),
        "staged": staged_rows(spark, data_dir),
    }
    return union_all(
        df.agg(F.lit(stage).alias("stage"), F.count("*").alias("row_count"))
        for stage, df in stages.items()
    )


def conformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records that staging would accept, cast to the staging column types."""
    return filter_valid_rows(clean(read_table(spark, data_dir, "book_records")))


def refused_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records that staging would reject, each with its first violated limit."""
    return refused_rows(clean(read_table(spark, data_dir, "book_records")))


def stamped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's scrape timestamp alongside the shared load timestamp."""
    records = read_table(spark, data_dir, "book_records")
    return with_load_timestamp(records.select("seq", "scraped_at"), DEFAULT_LOAD_TIME)


def continued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to all raw records in arrival order, starting after the maximum staging id."""
    sequence_numbers = read_table(spark, data_dir, "book_records").select("seq")
    return add_row_numbers(
        sequence_numbers, ["seq"], "id", next_id(staged_rows(spark, data_dir))
    )


def first_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a staging table, clean and append the raw records, and read the table back."""
    staging = Staging(spark, output_dir or new_scratch_path(spark, "staging"))
    staging.load_raw(read_table(spark, data_dir, "book_records"), DEFAULT_LOAD_TIME)
    return staging.table.read()

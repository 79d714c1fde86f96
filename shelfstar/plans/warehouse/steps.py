"""Dry runs of the warehouse load steps, showing what each would add to the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators.constraints import union_all
from shelfstar.operators.dimensions import build_new_members, find_new_members
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.operators.profiling import list_distinct, unpivot_columns
from shelfstar.plans.catalogue import DEFAULT_LOAD_TIME
from shelfstar.plans.staging.load import with_load_timestamp
from shelfstar.plans.warehouse import load, star
from shelfstar.plans.warehouse.members import Members, plan_members
from shelfstar.plans.warehouse.star import (
    AVAILABILITY,
    CATEGORY,
    DETAILS,
    PRODUCT_TYPE,
    RATING,
)
from shelfstar.schemas import TABLES
from shelfstar.sources.inputs import read_table, read_tables


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.map_to_star_columns(read_table(spark, data_dir, "raw_books"))


def _extend_lookup(
    spark: SparkSession, data_dir: str, lookup: star.Dimension
) -> DataFrame:
    existing_df = read_table(spark, data_dir, lookup.table)
    return existing_df.union(
        build_new_members(existing_df, _rows(spark, data_dir), lookup.value)
    )


def _union_new_members(
    tables: dict[str, DataFrame], members: Members
) -> dict[str, DataFrame]:
    return tables | {
        name: tables[name].union(new_df) for name, new_df in members.additions.items()
    }


def _resolve_foreign_keys(
    spark: SparkSession, data_dir: str, *lookups: star.Dimension
) -> DataFrame:
    tables = star.read_star(spark, data_dir, *lookups)
    resolved_df = load.with_lookup_ids(_rows(spark, data_dir), tables, lookups)
    return resolved_df.select("staging_id", *(lookup.reference for lookup in lookups))


def star_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all six tables to one row per cell, with timestamps in epoch microseconds."""
    tables = read_tables(spark, data_dir, *star.STAR_TABLES)
    tables[star.FACT_TABLE] = tables[star.FACT_TABLE].withColumn(
        "created_at", F.unix_micros("created_at")
    )
    cells = union_all(
        unpivot_columns(df, df.columns[1:], by=["id"]).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    )
    return cells.select("table_name", "id", "column_name", "value")


def stock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging row's availability status; null availability counts as out of stock."""
    return _rows(spark, data_dir).select("staging_id", AVAILABILITY.value)


def candidate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null staging values for the four lookup dimensions."""
    return list_distinct(_rows(spark, data_dir), star.LOOKUP_VALUE_COLUMNS).dropna()


def missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging values that are missing from the four lookup dimensions."""
    staging_df = _rows(spark, data_dir)
    tables = star.read_star(spark, data_dir, *star.LOOKUPS)
    return union_all(
        unpivot_columns(
            find_new_members(tables[lookup.table], staging_df, lookup.value),
            [lookup.value],
        )
        for lookup in star.LOOKUPS
    )


def ratings_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct staging ratings in ascending order, as an initial load would."""
    ratings = _rows(spark, data_dir).select(RATING.value).dropna().distinct()
    return add_row_numbers(ratings, [RATING.value], "position")


def extended_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category dimension as it would be after loading staging."""
    return _extend_lookup(spark, data_dir, CATEGORY)


def extended_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating dimension as it would be after loading staging."""
    return _extend_lookup(spark, data_dir, RATING)


def extended_stock_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability dimension as it would be after loading staging."""
    return _extend_lookup(spark, data_dir, AVAILABILITY)


def extended_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product type dimension as it would be after loading staging."""
    return _extend_lookup(spark, data_dir, PRODUCT_TYPE)


def extended_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension as it would be after merging staging."""
    tables = read_tables(spark, data_dir, DETAILS.table)
    members = plan_members(_rows(spark, data_dir), tables, [DETAILS])
    return _union_new_members(tables, members)[DETAILS.table]


def detail_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each staging row to all stored detail rows with the same title and UPC."""
    details = read_table(spark, data_dir, DETAILS.table)
    joined_df = load.join_all_details(_rows(spark, data_dir), details)
    return joined_df.select("staging_id", DETAILS.reference)


def lookup_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's category, rating and product type ids in the stored dimensions."""
    return _resolve_foreign_keys(spark, data_dir, CATEGORY, RATING, PRODUCT_TYPE)


def stock_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each staging row's availability id by its availability status."""
    return _resolve_foreign_keys(spark, data_dir, AVAILABILITY)


def planned_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts that merging staging would insert, with their ids and foreign keys."""
    staging_df = _rows(spark, data_dir)
    tables = star.read_star(spark, data_dir, *star.DIMENSIONS)
    members = plan_members(staging_df, tables, star.DIMENSIONS)
    numbered_df = load.with_next_ids(staging_df, tables[star.FACT_TABLE])
    facts = load.with_foreign_keys(
        numbered_df, members, _union_new_members(tables, members)
    )
    return with_load_timestamp(facts, DEFAULT_LOAD_TIME).select(
        *TABLES[star.FACT_TABLE].names
    )

"""Expose the star schema to SQL users and reporting tools."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shelfstar.plans.warehouse import star
from shelfstar.schemas import DESCRIPTIVE_COLUMNS, MEASURE_COLUMNS, PRODUCT_KEY
from shelfstar.sources.inputs import read_tables
from shelfstar.sources.scratch import new_scratch_path
from shelfstar.sources.sql_script import (
    read_script,
    register_views,
    run_script,
    union_results_as_json,
)
from shelfstar.sources.tables import save_table


def warehouse_flat_view(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the six star schema tables as views and save a denormalized fact table.

    Intended for tools that cannot join. Facts with orphaned foreign keys are kept, with nulls.
    """
    tables = star.read_star(spark, data_dir, *star.DIMENSIONS)
    register_views(tables)
    denormalized = star.join_dimensions(
        tables[star.FACT_TABLE], tables, star.DIMENSIONS
    ).select(
        "id",
        *PRODUCT_KEY,
        *DESCRIPTIVE_COLUMNS,
        *MEASURE_COLUMNS,
        *star.LOOKUP_VALUE_COLUMNS,
        "created_at",
    )
    return save_table(
        denormalized, f"{output_dir or new_scratch_path(spark, 'flat')}/flat_view"
    )


def adhoc_warehouse_sql(
    spark: SparkSession, data_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run a SQL script against staging and the star schema, defaulting to the bundled overview.

    Returns every result row of every statement as JSON, along with the statement number.
    """
    register_views(read_tables(spark, data_dir, "raw_books", *star.STAR_TABLES))
    if sql_file:
        script = read_script(spark, sql_file)
    else:
        script = (
            resources.files(__package__).joinpath("overview.sql").read_text("utf-8")
        )
    return union_results_as_json(run_script(spark, script))

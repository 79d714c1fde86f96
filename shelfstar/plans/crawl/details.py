"""Extract the category, description and attribute table from product detail pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.maps import map_from_arrays_keep_last, map_to_columns
from shelfstar.functions.numbers import first_integer, int_or_default
from shelfstar.functions.text import first_matching_label
from shelfstar.plans.crawl import template
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    is_listing,
    get_latest_pages,
    parse_responses,
)
from shelfstar.sources.inputs import read_table

DETAIL_FIELDS = ["category", "product_description", *template.ATTRIBUTE_HEADERS]


def with_attributes(parsed_df: DataFrame) -> DataFrame:
    """Add the attribute table as an ``attributes`` map, skipping rows with a missing cell."""
    table_rows = F.coalesce("detail.table_rows", F.array())
    complete_rows = F.filter(
        table_rows, lambda row: row["header"].isNotNull() & row["value"].isNotNull()
    )
    return parsed_df.withColumn("_whole", complete_rows).select(
        *parsed_df.columns,
        map_from_arrays_keep_last(F.col("_whole.header"), F.col("_whole.value")).alias(
            "attributes"
        ),
        (F.size(table_rows) - F.size("_whole")).alias("skipped_rows"),
    )


def extract_detail_responses(parsed_df: DataFrame) -> DataFrame:
    """Extract the nine record fields from each detail response, setting ``defect`` if malformed."""
    attribute_columns = map_to_columns(F.col("attributes"), template.ATTRIBUTE_HEADERS)
    defect_conditions = {
        "no_breadcrumb": F.isnull("detail.breadcrumb"),
        "bad_table_row": F.col("skipped_rows") > 0,
    }
    fields = {
        "category": F.try_element_at(
            "detail.breadcrumb", F.lit(template.CATEGORY_CRUMB)
        ),
        "product_description": F.col("detail.description"),
        **attribute_columns,
        "available_quantity": first_integer(attribute_columns["available_quantity"]),
        "no_of_reviews": int_or_default(attribute_columns["no_of_reviews"]),
        "defect": first_matching_label(defect_conditions),
    }
    responses = with_attributes(parsed_df.where(~is_listing())).withColumns(fields)
    return responses.drop("listing", "detail", "attributes", "skipped_rows")


def detail_pages(parsed_df: DataFrame) -> DataFrame:
    """Return the latest :func:`extract_detail_responses` row for each run and URL."""
    return get_latest_pages(extract_detail_responses(parsed_df))


def extract_page_attributes(fetches: DataFrame) -> DataFrame:
    """Return the ``attributes`` map of every detail page, including malformed pages."""
    responses = with_attributes(parse_responses(fetches, detail=template.DETAIL))
    return get_latest_pages(responses.select(*PAGE_KEY, "fetch_id", "attributes"))


def detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the record fields of every valid detail page, whether or not a listing links to it.

    A page is malformed if it has no breadcrumb or has a table row with a missing cell.
    """
    parsed_df = parse_responses(
        read_table(spark, data_dir, "crawl_pages"), detail=template.DETAIL
    )
    return (
        detail_pages(parsed_df)
        .where(F.isnull("defect"))
        .select(*PAGE_KEY, *DETAIL_FIELDS)
    )


def detail_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each detail page's headers and values, including those not in the record schema.

    Useful for discovering other attributes that shops publish. Duplicate headers keep the last value.
    """
    pages = extract_page_attributes(read_table(spark, data_dir, "crawl_pages"))
    return pages.select(*PAGE_KEY, F.explode("attributes").alias("header", "value"))

"""Crawl monitoring: error reporting and detail page change detection between runs.

Window partitions hold one row per run for a URL or shop, regardless of the number of responses.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.functions.maps import map_to_columns
from shelfstar.functions.numbers import first_integer, parse_integer
from shelfstar.functions.text import all_matching_labels, first_matching_label
from shelfstar.plans.catalogue import extract_shop
from shelfstar.plans.crawl import template
from shelfstar.plans.crawl.details import (
    DETAIL_FIELDS,
    detail_pages,
    extract_page_attributes,
)
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    is_listing,
    page_html,
    parse_responses,
    is_successful_response,
)
from shelfstar.sources.inputs import read_table


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which detail pages changed since their previous crawl, and in which fields.

    Downstream stages can skip pages marked ``identical`` or ``markup_only``. A changed page is
    marked ``broken`` if either version is malformed.
    """
    digest = F.unhex(F.sha2(page_html(), 256)).alias("digest")
    fetches = read_table(spark, data_dir, "crawl_pages")
    pages = detail_pages(parse_responses(fetches, digest, detail=template.DETAIL))

    snapshot = F.struct("run_id", "digest", "defect", *DETAIL_FIELDS)
    previous = F.col("previous")
    differing_fields = all_matching_labels(
        {
            name: ~F.col(name).eqNullSafe(previous[name])
            for name in sorted(DETAIL_FIELDS)
        }
    )
    change_type = first_matching_label(
        {
            "new": previous.isNull(),
            "identical": F.col("digest") == previous["digest"],
            "broken": F.isnotnull("defect") | previous["defect"].isNotNull(),
            "markup_only": F.size("differing") == 0,
            "fields": F.lit(True),
        }
    )
    changed_fields = F.when(change_type == "fields", F.col("differing")).otherwise(
        F.array()
    )
    window = Window.partitionBy("url").orderBy("run_id")
    return (
        pages.withColumn("previous", F.lag(snapshot).over(window))
        .withColumn("differing", differing_fields)
        .select(
            *PAGE_KEY,
            previous["run_id"].alias("previous_run_id"),
            change_type.alias("change"),
            changed_fields.alias("changed_fields"),
        )
    )


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attributes whose share of a shop's pages drops by more than half between runs.

    This catches renamed headers, which silently turn their field null instead of raising an error.
    """
    pages = extract_page_attributes(read_table(spark, data_dir, "crawl_pages"))
    header_aggs = [
        F.struct(
            F.lit(header).alias("header"),
            F.count("*").alias("pages"),
            F.count_if(F.map_contains_key("attributes", header)).alias("found"),
        )
        for header in template.ATTRIBUTE_HEADERS.values()
    ]
    header_counts = (
        pages.groupBy(extract_shop(F.col("url")).alias("shop"), "run_id")
        .agg(F.array(*header_aggs).alias("tallies"))
        .select("shop", "run_id", F.inline("tallies"))
    )
    window = Window.partitionBy("shop", "header").orderBy("run_id")
    found, total = F.col("found"), F.col("pages")
    prev_found = F.lag(found).over(window)
    prev_total = F.lag(total).over(window)
    # Cross-multiply as decimals to avoid rounding errors and overflow.
    has_drifted = (
        2 * found.cast("decimal(18)") * prev_total
        < prev_found.cast("decimal(18)") * total
    )
    return header_counts.withColumns(
        {
            "share": found / total,
            "previous_share": prev_found / prev_total,
            "drifted": F.coalesce(has_drifted, F.lit(False)),
        }
    )


def crawl_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page load failures and unparsable quantities and review counts per run and shop."""
    fetches = read_table(spark, data_dir, "crawl_pages")
    url_statuses = fetches.groupBy(*PAGE_KEY).agg(
        F.bool_or(is_successful_response()).alias("loaded"),
        F.bool_or(~is_successful_response()).alias("failed"),
    )
    raw_attributes = map_to_columns(F.col("attributes"), template.ATTRIBUTE_HEADERS)
    quantity = raw_attributes["available_quantity"]
    reviews = raw_attributes["no_of_reviews"]
    is_loaded = F.col("loaded")
    metric_conditions = {
        "urls": F.lit(True),
        "lost_listings": ~is_loaded & is_listing(),
        "lost_detail_pages": ~is_loaded & ~is_listing(),
        "loaded_despite_failures": is_loaded & F.col("failed"),
        "unreadable_quantities": quantity.isNotNull()
        & first_integer(quantity).isNull(),
        "unreadable_review_counts": reviews.isNotNull()
        & parse_integer(reviews).isNull(),
    }
    return (
        url_statuses.join(extract_page_attributes(fetches), PAGE_KEY, "left")
        .groupBy("run_id", extract_shop(F.col("url")).alias("shop"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )

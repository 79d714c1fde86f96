"""Extract content from non-catalogue pages using custom selectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.urls import resolve_url
from shelfstar.operators.markup import (
    Tag,
    find_all,
    fields,
    first,
    next_sibling,
    parse_markup,
)
from shelfstar.plans.crawl.template import ALL_LINKS
from shelfstar.sources.inputs import read_table


def extract_article_outlines(
    pages: DataFrame, *, heading: Tag, lead: Tag, advert: Tag, menu: Tag, menu_item: Tag
) -> DataFrame:
    """Extract each page's heading, ad, lead paragraph, third menu item and absolute menu links."""
    outline_selector = fields(
        heading=first(heading),
        ad_text=first(advert),
        lead=first(heading, next_sibling(lead)),
        items=first(menu, find_all(menu_item)),
        links=first(menu, ALL_LINKS),
    )
    links = F.array_compact(F.coalesce("html.links", F.array()))
    parsed_df = parse_markup(
        pages.select("page_id", "url", "html"),
        {"html": outline_selector},
        self_closing=True,
    )
    return parsed_df.select(
        "page_id",
        "html.heading",
        "html.ad_text",
        "html.lead",
        F.try_element_at("html.items", F.lit(3)).alias("third_item"),
        F.transform(links, lambda link: resolve_url(F.col("url"), link)).alias("links"),
    )


def extract_custom_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article outlines from a table of arbitrary, often malformed web pages."""
    return extract_article_outlines(
        read_table(spark, data_dir, "pages"),
        heading=Tag("h1"),
        lead=Tag("p"),
        advert=Tag("div", "ad"),
        menu=Tag("nav"),
        menu_item=Tag("li"),
    )

"""Link graph analysis of stored pages: click depth and unreachable pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.urls import resolve_url, strip_fragment
from shelfstar.operators.distances import compute_hop_distances
from shelfstar.operators.joins import join_lookup
from shelfstar.plans.catalogue import extract_shop
from shelfstar.plans.crawl.pages import (
    PAGE_KEY,
    listing_key_columns,
    get_latest_pages,
    parse_responses,
)
from shelfstar.plans.crawl.template import ALL_LINKS
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize

LINKS_PER_BLOCK = 2_000_000


def _node_id(url: Column) -> Column:
    return F.concat_ws(" ", "run_id", url)


def build_link_graph(fetches: DataFrame) -> DataFrame:
    """Build a per-run adjacency list of each ``node``'s distinct ``targets``, without self-links."""
    parsed_df = parse_responses(fetches, listing=ALL_LINKS, detail=ALL_LINKS)
    hrefs = F.array_distinct(F.array_compact(F.coalesce("listing", "detail")))
    pages = get_latest_pages(
        parsed_df.select(*PAGE_KEY, "fetch_id", hrefs.alias("hrefs"))
    )
    url = F.col("url")
    targets = F.transform(
        "hrefs", lambda href: _node_id(strip_fragment(resolve_url(url, href)))
    )
    return pages.select(
        *PAGE_KEY,
        _node_id(url).alias("node"),
        F.array_except(targets, F.array(_node_id(url))).alias("targets"),
    )


def _with_block_ids(graph: DataFrame, links_per_block: int) -> DataFrame:
    """Partition the graph into blocks by run and shop, since links rarely cross shops.

    Large shops are split further: detail pages by URL hash, and listings by page number range to
    keep the long pagination chains together.
    """
    shop_key = ["run_id", "shop"]
    page_no = listing_key_columns()["page_no"]
    pages = graph.withColumn("shop", extract_shop(F.col("url")))
    link_count = F.size("targets") + 1
    shop_sizes = pages.groupBy(*shop_key).agg(
        F.sum(link_count).alias("links"), F.max(link_count).alias("most")
    )
    # Once a shop is split, smaller partitions add no extra passes and increase parallelism.
    num_partitions = F.ceil(10 * F.col("links") / links_per_block)
    large_shops = materialize(
        shop_sizes.withColumn("parts", num_partitions).where("parts > 10")
    )

    listing_partition = -1 - F.floor(page_no / links_per_block * F.col("most"))
    detail_partition = F.pmod(F.xxhash64("url"), "parts")
    partition_id = F.when(
        F.isnotnull("parts"), F.coalesce(listing_partition, detail_partition)
    )
    return join_lookup(pages, large_shops, shop_key, spread_by=["url"]).withColumns(
        {
            "block": F.xxhash64(*shop_key, partition_id),
            "is_start": page_no.eqNullSafe(1),
        }
    )


def click_depths(
    fetches: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Compute each page's ``depth`` from its run's page 1 listings and its ``inbound`` count."""
    graph = materialize(build_link_graph(fetches))
    depths = compute_hop_distances(_with_block_ids(graph, links_per_block))
    in_degrees = (
        graph.select(F.explode("targets").alias("node")).groupBy("node").count()
    )
    return (
        graph.join(depths, "node", "left")
        .join(in_degrees, "node", "left")
        .select(*PAGE_KEY, "depth", F.zeroifnull("count").alias("inbound"))
    )


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from a page 1 listing and the number of pages linking to it.

    Unreachable pages have a null depth. Only links within the same run are counted.
    """
    return click_depths(read_table(spark, data_dir, "crawl_pages"))

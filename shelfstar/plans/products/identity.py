"""Product entity resolution: match offers by UPC, or by title similarity if the UPC is missing."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import trigrams
from shelfstar.operators.components import connected_components
from shelfstar.operators.constraints import union_all
from shelfstar.operators.joins import join_lookup
from shelfstar.operators.similarity import find_best_matches
from shelfstar.plans.catalogue import is_valid_upc
from shelfstar.plans.cleaning.records import DEFAULTS
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table, read_tables
from shelfstar.sources.scratch import materialize

MIN_TITLE_SIMILARITY = 0.7


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most common title and category per UPC, counting each offer once per value.

    Ties go to the value that sorts first. More than one title or category indicates a conflict.
    """
    valid_upc_rows = read_table(spark, data_dir, "raw_books").where(
        is_valid_upc(F.col("upc"))
    )
    offer_attributes = valid_upc_rows.select(
        "upc",
        "book_url",
        "title",
        F.nullif("category", F.lit(DEFAULTS["category"])).alias("category"),
        # A constant field on every offer lets the same aggregation count the offers.
        F.lit("").alias("offer"),
    ).distinct()
    value_counts = (
        offer_attributes.unpivot(
            ["upc", "book_url"], ["title", "category", "offer"], "field", "value"
        )
        .dropna()
        .groupBy("upc", "field", "value")
        .agg(F.count_distinct("book_url").alias("votes"))
    )

    def is_field(field: str) -> Column:
        return F.col("field") == field

    def most_common(field: str) -> Column:
        return F.min(F.when(is_field(field), F.struct(-F.col("votes"), "value")))[
            "value"
        ].alias(field)

    return value_counts.groupBy("upc").agg(
        most_common("title"),
        most_common("category"),
        F.max(F.when(is_field("offer"), F.col("votes"))).alias("offers"),
        F.count_if(is_field("title")).alias("titles"),
        F.count_if(is_field("category")).alias("categories"),
    )


def build_identity_groups(url_upc_pairs: DataFrame) -> DataFrame:
    """Group the URLs in (``book_url``, ``upc``) rows transitively by shared valid UPCs.

    Connected components runs on a much smaller graph of UPCs, linked only by URLs with several UPCs.
    """
    valid_upc = F.when(is_valid_upc(F.col("upc")), F.col("upc")).alias("upc")
    distinct_pairs = materialize(url_upc_pairs.select("book_url", valid_upc).distinct())
    url_nodes = materialize(
        distinct_pairs.groupBy("book_url").agg(F.min("upc").alias("node"))
    )
    edges = join_lookup(
        distinct_pairs.dropna(), url_nodes, ["book_url"], spread_by=["upc"]
    )
    components = connected_components(
        edges.select("upc", "node").toDF("source", "target")
    )

    url_components = join_lookup(
        url_nodes.dropna(), components, ["node"], spread_by=["book_url"]
    ).select("book_url", F.coalesce("component", "node").alias("component"))
    upc_counts = components.groupBy("component").agg(F.count("*").alias("group_upcs"))
    groups = (
        url_components.groupBy("component")
        .agg(F.min("book_url").alias("group_url"), F.count("*").alias("group_urls"))
        .join(upc_counts, "component", "left")
        .fillna({"group_upcs": 1})
    )
    grouped_urls = join_lookup(
        url_components, groups, ["component"], spread_by=["book_url"]
    ).drop("component")
    urls_without_upc = url_nodes.where(F.isnull("node")).select(
        "book_url", "book_url", F.lit(1), F.lit(0)
    )
    return grouped_urls.union(urls_without_upc)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group offers into products across shops, UPC changes and URL changes.

    Two URLs are in the same group if they ever shared a UPC. The URL that sorts first identifies
    the group.
    """
    tables = read_tables(spark, data_dir, "book_records", "raw_books")
    return build_identity_groups(
        union_all(df.select("book_url", "upc") for df in tables.values())
    )


def match_titles(records: DataFrame, details: DataFrame) -> DataFrame:
    """Match each title in ``records`` lacking a valid UPC to the most similar product with one."""
    tokens = F.transform(
        trigrams(F.col("title")), lambda trigram: F.xxhash64(trigram)
    ).alias("tokens")
    has_valid_upc = is_valid_upc(F.col("upc"))
    titles_without_upc = (
        records.where(F.isnotnull("title") & ~has_valid_upc)
        .groupBy("title")
        .agg(F.count("*").alias("records"), F.min("seq").alias("id"))
        .select("*", tokens)
    )
    min_id_aggs = [F.min("id").alias("id"), F.min_by("upc", "id").alias("upc")]
    titles_with_upc = (
        details.where(has_valid_upc)
        .groupBy("title")
        .agg(*min_id_aggs)
        .groupBy(tokens)
        .agg(*min_id_aggs)
    )
    titles, products = run_concurrently(
        records.sparkSession,
        [partial(materialize, df) for df in (titles_without_upc, titles_with_upc)],
    )

    has_tokens = F.size("tokens") > 0
    matches = find_best_matches(
        titles.where(has_tokens), products.where(has_tokens), MIN_TITLE_SIMILARITY
    )
    candidate_upcs = products.select(F.col("id").alias("candidate"), "upc")
    matches_with_upc = join_lookup(
        matches, candidate_upcs, ["candidate"], spread_by=["query"]
    )
    return titles.join(
        matches_with_upc.withColumnRenamed("query", "id"), "id", "left"
    ).select(
        "title", "records", F.col("candidate").alias("details_id"), "upc", "similarity"
    )


def match_missing_upcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known product for records without a valid UPC, using fuzzy title matching.

    Similarity is the fraction of character trigrams that two titles share, and must be at least
    0.7. Unmatched titles are returned with nulls.
    """
    records = read_table(spark, data_dir, "book_records")
    return match_titles(records, read_table(spark, data_dir, "books_details"))

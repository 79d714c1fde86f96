"""Price analytics: shop comparisons, category price indexes and correlations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup
from shelfstar.operators.ordering import add_running_aggregates
from shelfstar.plans.catalogue import (
    get_current_offers,
    is_valid_upc,
    build_load_calendar,
    observations,
    extract_shop,
)
from shelfstar.schemas import MONEY
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize

NEGLIGIBLE_CORRELATION = 1e-6


def shop_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the shops currently selling each product by price, and identify the cheapest.

    Includes only in-stock offers for products sold by at least two shops. ``premium`` is the
    difference between a shop's price and the lowest price.
    """
    staged = read_table(spark, data_dir, "raw_books")
    offers = get_current_offers(staged, "upc", "price", "availability")
    shop_prices = materialize(
        offers.where(
            F.col("availability") & (F.col("price") > 0) & is_valid_upc(F.col("upc"))
        )
        .groupBy("upc", extract_shop(F.col("book_url")).alias("shop"))
        .agg(F.min("price").alias("price"))
    )
    # Shops with the same price share a rank, so rank the distinct prices.
    distinct_prices = shop_prices.groupBy("upc", "price").agg(
        F.count("*").alias("sellers"), F.min("shop").alias("first_shop")
    )
    running_aggregates = add_running_aggregates(
        distinct_prices,
        ["upc"],
        ["price"],
        shops=(F.sum, F.col("sellers")),
        cheapest=(F.min, F.struct("price", "first_shop")),
    )
    price_ranks = running_aggregates.where("shops_overall > 1").select(
        "upc",
        "price",
        F.col("shops_overall").alias("shops"),
        (F.zeroifnull("shops_before") + 1).alias("price_rank"),
        F.col("cheapest_overall.first_shop").alias("cheapest_shop"),
        (F.col("price") - F.col("cheapest_overall.price")).cast(MONEY).alias("premium"),
    )
    ranked_shops = join_lookup(
        shop_prices, price_ranks, ["upc", "price"], spread_by=["shop"], how="inner"
    )
    return ranked_shops.select(
        *shop_prices.columns, "shops", "price_rank", "cheapest_shop", "premium"
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked, like-for-like price index for each category across loads.

    Each link is the geometric mean of the price ratios of offers priced in two consecutive loads.
    Added and removed offers, which would shift an average price, do not affect the index.
    """
    staged = read_table(spark, data_dir, "raw_books")
    priced_observations = observations(staged, "category", "price").where(
        F.col("price") > 0
    )
    with_load_no = join_lookup(
        priced_observations,
        build_load_calendar(staged),
        ["created_at"],
        spread_by=["id"],
    )

    offer_window = Window.partitionBy("book_url").orderBy("created_at")
    price = F.col("price").cast("double")
    is_consecutive = F.lag("load_no").over(offer_window) == F.col("load_no") - 1
    log_ratio = F.when(is_consecutive, F.log(price / F.lag(price).over(offer_window)))
    chain_links = (
        with_load_no.withColumn("step", log_ratio)
        .where(F.isnotnull("step"))
        .groupBy("category", "created_at")
        .agg(F.count("*").alias("pairs"), F.avg("step").alias("step"))
    )
    cumulative_log_ratio = F.sum("step").over(
        Window.partitionBy("category").orderBy("created_at")
    )
    price_index = chain_links.withColumns(
        {"link": F.exp("step"), "price_index": 100 * F.exp(cumulative_log_ratio)}
    )
    return price_index.drop("step")


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate price with rating, available quantity and review count for each category.

    Uses the latest observation of each offer. A rating of 0 means unrated and is excluded.
    """
    measures = ["rating", "available_quantity", "no_of_reviews"]
    staged = read_table(spark, data_dir, "raw_books")
    offers = get_current_offers(staged, "category", "price", *measures)
    unpivoted = offers.withColumn("rating", F.nullifzero("rating")).unpivot(
        ["category", "price"], measures, "measure", "value"
    )
    is_complete_pair = F.isnotnull("price") & F.isnotnull("value")
    price, value = (
        F.when(is_complete_pair, F.col(name).cast("double"))
        for name in ("price", "value")
    )
    return unpivoted.groupBy("category", "measure").agg(
        F.count_if(is_complete_pair).alias("pairs"),
        _safe_corr(price, value).alias("correlation"),
    )


def _safe_corr(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null where ``F.corr`` would divide by zero."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        both_vary,
        F.when(F.abs(correlation) < NEGLIGIBLE_CORRELATION, 0.0).otherwise(correlation),
    )

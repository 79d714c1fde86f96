"""Inventory analytics: stockout periods and stock movements between loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.functions.money import sum_amounts
from shelfstar.plans.catalogue import observations
from shelfstar.sources.inputs import read_table


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's out-of-stock periods and when it was restocked.

    Null availability counts as out of stock. An offer missing from a load does not end a period.
    """
    offer_observations = observations(
        read_table(spark, data_dir, "raw_books"), "availability"
    )
    in_stock = F.coalesce("availability", F.lit(False))
    # Observations with the same next restock time belong to the same stockout period.
    lookahead_window = Window.partitionBy("book_url").orderBy(F.desc("created_at"))
    next_restock = F.min(F.when(in_stock, F.col("created_at"))).over(lookahead_window)
    return (
        offer_observations.withColumn("restocked_at", next_restock)
        .where(~in_stock)
        .groupBy("book_url", "restocked_at")
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("last_seen_at"),
            F.count("*").alias("observations"),
        )
        .select(
            "book_url", "started_at", "last_seen_at", "restocked_at", "observations"
        )
    )


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate units sold, units restocked and revenue per load and category.

    Shops do not publish sales, so a decrease in an offer's quantity is treated as units sold at
    its previous price.
    """
    staged = read_table(spark, data_dir, "raw_books")
    stock_levels = observations(
        staged, "category", "price", "available_quantity"
    ).where(F.isnotnull("available_quantity"))
    offer_window = Window.partitionBy("book_url").orderBy("created_at")
    quantity = F.col("available_quantity").cast("bigint")
    stock_deltas = stock_levels.withColumns(
        {
            "fall": F.lag(quantity).over(offer_window) - quantity,
            "sold_at": F.lag("price").over(offer_window),
        }
    )
    units_sold = F.greatest("fall", F.lit(0))
    units_restocked = F.greatest(-F.col("fall"), F.lit(0))
    return (
        stock_deltas.where(F.isnotnull("fall"))
        .groupBy("created_at", "category")
        .agg(
            F.count("*").alias("pairs"),
            F.sum(units_sold).alias("units_sold"),
            F.sum(units_restocked).alias("units_restocked"),
            sum_amounts(units_sold * F.col("sold_at")).alias("revenue"),
        )
    )

"""Stock level and stock value reports built on the star schema.

Facts are pre-aggregated by lookup id, so only the aggregates are joined to the dimensions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstar.functions.money import sum_amounts
from shelfstar.functions.text import first_matching_label
from shelfstar.operators.ordering import add_running_aggregates
from shelfstar.operators.picking import get_latest_rows, get_top_n_rows
from shelfstar.plans.warehouse import star
from shelfstar.plans.warehouse.star import (
    AVAILABILITY,
    CATEGORY,
    DETAILS,
    FACT_TABLE,
    RATING,
)
from shelfstar.schemas import MONEY_TOTAL, PRODUCT_KEY

MOVING_AVERAGE_LOADS = 4
TOP_N = 10
# A product gets the first class whose threshold exceeds the cumulative % of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}

# Leaves enough precision headroom for differences and percentages of totals to stay exact.
_INTERMEDIATE_TOTAL_TYPE = "decimal(32,2)"


def _stock_value() -> Column:
    return F.col("price") * F.col("available_quantity")


def _aggregate_stock_per_load(
    spark: SparkSession, data_dir: str, lookups: Sequence[star.Dimension]
) -> DataFrame:
    tables = star.read_star(spark, data_dir, *lookups)
    group_keys = ["created_at", *(lookup.reference for lookup in lookups)]
    totals = (
        tables[FACT_TABLE]
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("facts"),
            F.zeroifnull(F.sum("available_quantity")).alias("units"),
            sum_amounts(_stock_value()).alias("stock_value"),
        )
    )
    return star.join_dimensions(totals, tables, lookups, spread_by=group_keys)


def _get_latest_per_detail(facts: DataFrame, *columns: str) -> DataFrame:
    facts_with_detail_id = facts.where(F.isnotnull(DETAILS.reference))
    projected_df = facts_with_detail_id.select(
        DETAILS.reference, "created_at", "id", *columns
    )
    return get_latest_rows(projected_df, [DETAILS.reference], ["created_at", "id"])


def stock_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock per load over a cube of the four lookup dimensions, with all subtotals.

    Stock is semi-additive, so it is never summed across loads. ``rolled_up`` is a bitmask that
    distinguishes subtotals from unknown values: 8, 4, 2 and 1 are set when category, rating,
    availability and product type, respectively, are rolled up.
    """
    grouping_id = sum(
        F.grouping(column) * 2**bit
        for bit, column in enumerate(reversed(star.LOOKUP_VALUE_COLUMNS))
    )
    grouping_sets = [["created_at"]]
    for column in star.LOOKUP_VALUE_COLUMNS:
        grouping_sets += [[*grouping_set, column] for grouping_set in grouping_sets]
    measures = ("facts", "units", "stock_value")
    return (
        _aggregate_stock_per_load(spark, data_dir, star.LOOKUPS)
        .groupingSets(grouping_sets, "created_at", *star.LOOKUP_VALUE_COLUMNS)
        .agg(
            grouping_id.alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures)
        )
        .select("created_at", "rolled_up", *star.LOOKUP_VALUE_COLUMNS, *measures)
    )


def stock_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's stock value per load, with its share, change and moving average.

    A load in which a category has no facts is skipped rather than counted as zero.
    """
    totals = (
        _aggregate_stock_per_load(spark, data_dir, [CATEGORY])
        .groupBy("created_at", CATEGORY.value)
        .agg(F.sum("stock_value").alias("stock_value"))
    )
    value = F.col("stock_value").cast(_INTERMEDIATE_TOTAL_TYPE)
    load_total = F.sum(value).over(Window.partitionBy("created_at"))
    category_window = Window.partitionBy(CATEGORY.value).orderBy("created_at")
    moving_window = category_window.rowsBetween(
        1 - MOVING_AVERAGE_LOADS, Window.currentRow
    )
    return totals.withColumns(
        {
            "share": F.try_divide(value.cast("double"), load_total.cast("double")),
            "change": (value - F.lag(value).over(category_window)).cast(MONEY_TOTAL),
            "moving_mean": F.sum(value).over(moving_window).cast("double")
            / F.count("*").over(moving_window),
        }
    )


def top_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten top-rated products that are in stock as of their latest fact.

    Ties are broken by higher review count, then by lower price.
    """
    lookups = (CATEGORY, RATING, AVAILABILITY)
    tables = star.read_star(spark, data_dir, DETAILS, *lookups)
    details = tables[DETAILS.table].select(
        F.col("id").alias(DETAILS.reference), *PRODUCT_KEY, "no_of_reviews"
    )
    latest_per_detail = _get_latest_per_detail(
        tables[FACT_TABLE], "price", *(lookup.reference for lookup in lookups)
    )
    joined_df = latest_per_detail.join(details, DETAILS.reference)
    latest_per_product = get_latest_rows(joined_df, PRODUCT_KEY, ["created_at", "id"])
    in_stock_df = (
        star.join_dimensions(latest_per_product, tables, lookups)
        .where(F.col(AVAILABILITY.value) == star.IN_STOCK)
        .dropna(subset=[CATEGORY.value, RATING.value])
        .withColumnRenamed("id", "fact_id")
    )
    sort_order = [
        F.desc(RATING.value),
        F.desc_nulls_last("no_of_reviews"),
        F.asc_nulls_last("price"),
        F.asc("fact_id"),
    ]
    return get_top_n_rows(
        in_stock_df, [CATEGORY.value], sort_order, TOP_N, "place"
    ).select(
        CATEGORY.value,
        "place",
        "fact_id",
        *PRODUCT_KEY,
        RATING.value,
        "no_of_reviews",
        "price"
    )


def stock_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis: rank products by stock value and classify them by cumulative share.

    Class A covers the first 80% of the value and B the next 15%, which identifies the few products
    worth monitoring closely. Only each product's latest fact is used.
    """
    facts = star.read_star(spark, data_dir)[FACT_TABLE]
    value = F.col("stock_value")
    stock_values_df = (
        _get_latest_per_detail(facts, "price", "available_quantity")
        .select(DETAILS.reference, _stock_value().alias("stock_value"))
        .where(value > 0)
    )
    ranked_df = add_running_aggregates(
        stock_values_df,
        group=[],
        order=[value.desc(), DETAILS.reference],
        products=(F.sum, F.lit(1)),
        value=(F.sum, value),
    )
    preceding_total = F.zeroifnull("value_before").cast(_INTERMEDIATE_TOTAL_TYPE)
    grand_total = F.col("value_overall").cast(_INTERMEDIATE_TOTAL_TYPE)
    class_conditions = {
        name: preceding_total * 100 < grand_total * percent
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    }
    return ranked_df.select(
        DETAILS.reference,
        (F.zeroifnull("products_before") + 1).alias("place"),
        value.cast(MONEY_TOTAL),
        (preceding_total + value).cast(MONEY_TOTAL).alias("running_value"),
        first_matching_label(class_conditions).alias("value_class"),
    )

"""Price and tax reports built on the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.money import sum_amounts
from shelfstar.functions.numbers import rounded_quotient, integer_divide
from shelfstar.operators.joins import join_null_safe
from shelfstar.operators.ordering import (
    compute_order_statistics,
    add_running_aggregates,
)
from shelfstar.plans.warehouse import star
from shelfstar.plans.warehouse.star import (
    AVAILABILITY,
    CATEGORY,
    DETAILS,
    FACT_TABLE,
    PRODUCT_TYPE,
    RATING,
)

PRICE_BAND_WIDTH_POUNDS = 5
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the counts, prices, ratings and stock status of each category.

    All loads are included. The median is exact, unrated facts are excluded from the mean rating,
    and facts without a known category are grouped under a null category name.
    """
    lookups = (CATEGORY, RATING, AVAILABILITY)
    tables = star.read_star(spark, data_dir, *lookups)
    facts = star.join_dimensions(tables[FACT_TABLE], tables, lookups)
    group_keys = [CATEGORY.value]

    rating = F.col(RATING.value)
    in_stock = F.col(AVAILABILITY.value) == star.IN_STOCK
    price_sum = sum_amounts(F.col("price")).cast("double")
    summary = facts.groupBy(*group_keys).agg(
        F.count("*").alias("facts"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.try_divide(price_sum, F.count("price")).alias("mean_price"),
        F.avg(F.when(rating.between(1, 5), rating)).alias("mean_rating"),
        (F.count_if(in_stock) / F.count("*")).alias("in_stock_share"),
    )
    product_counts = facts.groupBy(*group_keys).agg(
        F.count_distinct(DETAILS.reference).alias("products")
    )
    median_ranks = {
        "lower": lambda size: integer_divide(size + 1, F.lit(2)),
        "upper": lambda size: integer_divide(size, F.lit(2)) + 1,
    }
    for stats_df in (
        product_counts,
        compute_order_statistics(facts, group_keys, "price", median_ranks),
    ):
        summary = join_null_safe(summary, stats_df, group_keys, "left")
    return summary.select(
        *group_keys,
        "facts",
        "products",
        "min_price",
        "max_price",
        "mean_price",
        ((F.col("lower") + F.col("upper")).cast("double") / 2).alias("median_price"),
        "mean_rating",
        "in_stock_share",
    )


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram for each product type using five-pound bands.

    The lower bound of each band is inclusive. Empty bands are omitted.
    """
    tables = star.read_star(spark, data_dir, PRODUCT_TYPE)
    band_start = (
        F.floor(F.col("price").cast("double") / PRICE_BAND_WIDTH_POUNDS)
        * PRICE_BAND_WIDTH_POUNDS
    ).alias("band_start")
    counts_by_type_id = (
        tables[FACT_TABLE]
        .where(F.isnotnull("price"))
        .groupBy(PRODUCT_TYPE.reference, band_start)
        .count()
    )
    bands = (
        star.join_dimensions(
            counts_by_type_id, tables, [PRODUCT_TYPE], spread_by=["band_start"]
        )
        .groupBy(PRODUCT_TYPE.value, "band_start")
        .agg(F.sum("count").alias("facts"))
    )
    band_count = F.col("facts")
    total_count = F.col("priced_overall")
    return add_running_aggregates(
        bands, [PRODUCT_TYPE.value], ["band_start"], priced=(F.sum, band_count)
    ).select(
        *bands.columns,
        (band_count / total_count).alias("share"),
        ((F.zeroifnull("priced_before") + band_count) / total_count).alias(
            "cumulative_share"
        ),
    )


def tax_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum net amounts and tax by product type and tax rate, and count unbalanced facts.

    A fact is unbalanced when net price plus tax differs from the gross price. The rate is tax
    divided by net price, rounded to a whole percent, and is null unless the net price is positive.
    """
    tables = star.read_star(spark, data_dir, PRODUCT_TYPE)
    net, tax = F.col("price_excl_tax"), F.col("tax")
    rate = F.when(net > 0, rounded_quotient(tax * 100, net)).alias("rate_percent")
    aggregates = {
        "facts": F.count("*"),
        "net_sum": sum_amounts(net),
        "tax_sum": sum_amounts(tax),
        "unbalanced": F.count_if(net + tax != F.col("price_incl_tax")),
    }
    totals_by_type_id = (
        tables[FACT_TABLE]
        .groupBy(PRODUCT_TYPE.reference, rate)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return (
        star.join_dimensions(
            totals_by_type_id, tables, [PRODUCT_TYPE], spread_by=["rate_percent"]
        )
        .groupBy(PRODUCT_TYPE.value, "rate_percent")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per category and overall, shuffling only small quantile sketches.

    Each estimate is an actual price from its group, with a rank error of at most 0.1%.
    """
    tables = star.read_star(spark, data_dir, CATEGORY)
    priced_facts = star.join_dimensions(
        tables[FACT_TABLE].where(F.isnotnull("price")), tables, [CATEGORY]
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summaries = priced_facts.rollup(CATEGORY.value).agg(
        F.when(F.grouping(CATEGORY.value) == 0, "category")
        .otherwise("all")
        .alias("scope"),
        F.count("*").alias("priced"),
        F.percentile_approx("price", probabilities, PERCENTILE_ACCURACY).alias(
            "prices"
        ),
    )
    price_by_percentile = F.map_from_arrays(F.lit(list(PERCENTILES)), "prices")
    return summaries.select(
        "*", F.explode(price_by_percentile).alias("percentile", "price")
    ).select("scope", CATEGORY.value, "percentile", "priced", "price")

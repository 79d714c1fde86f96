"""Profile the staging table: column cardinality, drift between loads and price outliers."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.numbers import integer_divide
from shelfstar.functions.text import first_matching_label
from shelfstar.operators import profiling
from shelfstar.operators.joins import join_lookup
from shelfstar.operators.ordering import compute_order_statistics
from shelfstar.plans.catalogue import build_load_calendar
from shelfstar.schemas import LONG, TEXT, build_schema
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import Table

PROFILED_COLUMNS = (
    "upc",
    "price",
    "rating",
    "availability",
    "category",
    "product_type",
    "tax",
    "available_quantity",
    "no_of_reviews",
)
SKETCH_COLUMNS = ("title", "book_url", *PROFILED_COLUMNS)
DRIFT_COLUMNS = ("category", "rating", "availability", "product_type")
PRICE_PAIRS = {
    "net_equals_gross": ("price_excl_tax", "price_incl_tax"),
    "price_equals_gross": ("price", "price_incl_tax"),
    "price_equals_net": ("price", "price_excl_tax"),
}
OUTLIER_IQR_MULTIPLIER = 3


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows, distinct values per profiled column and equal values per price pair.

    Returns one row of exact counts. Null counts as a distinct value, and comparisons are null-safe.
    """
    staged = read_table(spark, data_dir, "raw_books")
    distinct_counts = profiling.count_distinct(staged, PROFILED_COLUMNS)
    equal_counts = profiling.count_equal(staged, PRICE_PAIRS)
    metrics = distinct_counts.unionByName(equal_counts, allowMissingColumns=True)
    return metrics.agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", *distinct_counts.columns, *PRICE_PAIRS)
        )
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the nine profiled staging columns."""
    return profiling.list_distinct(
        read_table(spark, data_dir, "raw_books"), PROFILED_COLUMNS
    )


def update_load_sketches(staged: DataFrame, sketch_dir: str) -> DataFrame:
    """Append sketches for ``staged`` rows not yet in ``sketch_dir`` and return all stored sketches.

    Updates are incremental: pass only new rows, as earlier ones never need to be reread.
    Late-arriving rows of an existing load get a separate sketch that merges with the load's others.
    """
    spark, batch_id = staged.sparkSession, uuid4().hex

    def build_sketches(df: DataFrame) -> DataFrame:
        return profiling.sketch_columns(df, SKETCH_COLUMNS, by=["created_at"])

    sketch_table = Table(
        spark, f"{sketch_dir}/load_sketches", build_sketches(staged).schema
    ).create()
    id_table = Table(
        spark, f"{sketch_dir}/sketched_ids", build_schema(id=LONG, delivery=TEXT)
    ).create()
    # Ids count as processed only once the sketches for their batch are also committed.
    if committed_batches := sketch_table.batches():
        in_id_range = F.col("id").between(*staged.agg(F.min("id"), F.max("id")).first())
        processed_ids = id_table.read().where(
            in_id_range & F.col("delivery").isin(committed_batches)
        )
        staged = staged.join(processed_ids, "id", "left_anti")
    id_table.append(staged.withColumn("delivery", F.lit(batch_id)), batch_id)
    sketch_table.append(build_sketches(staged), batch_id)
    return sketch_table.read()


def approx_distinct_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts per load and overall by merging the stored sketches.

    Estimates exclude nulls and are typically within 1%. Overall rows have a null ``created_at``.
    """
    sketch_dir = output_dir or new_scratch_path(spark, "sketches")
    sketches = update_load_sketches(
        read_table(spark, data_dir, "raw_books"), sketch_dir
    )
    per_load = profiling.merge_sketches(sketches, by=["created_at"])
    return per_load.unionByName(
        profiling.merge_sketches(sketches), allowMissingColumns=True
    )


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in ``DRIFT_COLUMNS`` between consecutive loads as total variation distance.

    The distance is 0 for identical distributions and 1 for disjoint ones. A spike often indicates
    a crawler problem rather than a market change.
    """
    staged = read_table(spark, data_dir, "raw_books")
    loads = build_load_calendar(staged)
    unpivoted = profiling.unpivot_columns(staged, DRIFT_COLUMNS, by=["created_at"])
    value_counts = unpivoted.groupBy("created_at", "column_name", "value").count()
    counts_with_totals = join_lookup(
        value_counts, loads, ["created_at"], spread_by=["value"]
    )

    # Each frequency is used in two comparisons: one for its own load and one for the next.
    load_no = F.col("load_no")
    frequency = F.col("count") / F.col("load_rows")
    is_current = F.col("compared_at") == load_no
    frequency_pairs = (
        counts_with_totals.withColumn(
            "compared_at", F.explode(F.array(load_no, load_no + 1))
        )
        .groupBy("compared_at", "column_name", "value")
        .agg(
            F.max(F.when(is_current, frequency)).alias("now"),
            F.max(F.when(~is_current, frequency)).alias("before"),
        )
    )
    drift = frequency_pairs.groupBy(
        F.col("compared_at").alias("load_no"), "column_name"
    ).agg(
        (F.sum(F.abs(F.zeroifnull("now") - F.zeroifnull("before"))) / 2).alias(
            "distance"
        ),
        F.count_if(F.isnull("before")).alias("new_values"),
        F.count_if(F.isnull("now")).alias("lost_values"),
    )
    return loads.where(load_no > 1).join(drift, "load_no").drop("load_no", "load_rows")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that are non-positive or more than 3 IQRs outside their category's quartiles.

    The repair rules only compare amounts within a record, so they miss records whose amounts are
    all wrong in the same way.
    """
    staged = read_table(spark, data_dir, "raw_books")
    prices = staged.select("id", "category", "price").where(F.isnotnull("price"))
    quartile_ranks = {
        "q1": lambda size: integer_divide(size + 3, F.lit(4)),
        "q3": lambda size: integer_divide(3 * size + 3, F.lit(4)),
    }
    quartiles = materialize(
        compute_order_statistics(prices, ["category"], "price", quartile_ranks)
    )
    price = F.col("price")
    margin = OUTLIER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    reason = first_matching_label(
        {
            "not_positive": price <= 0,
            "low": price < F.col("q1") - margin,
            "high": price > F.col("q3") + margin,
        }
    )
    with_quartiles = join_lookup(
        prices, quartiles, ["category"], spread_by=["id"], nulls_equal=True
    )
    labelled = with_quartiles.select(
        *prices.columns, *quartile_ranks, reason.alias("reason")
    )
    return labelled.where(F.isnotnull("reason"))

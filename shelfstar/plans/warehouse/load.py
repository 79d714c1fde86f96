"""Load staging rows into the star schema.

There are two load strategies. Use :func:`merge_load` for scheduled runs: it stores each product
once, creates one fact per staging row, and is safe to rerun at any point. :func:`plain_load` stores
a detail row per staging row and a fact per matching (staging row, detail row) pair, so duplicate
products fan out; it exists for warehouses that have always been loaded that way.

Both strategies publish dimensions before facts and follow the write-audit-publish pattern for
new rows.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.money import sum_amounts
from shelfstar.functions.text import flag_label
from shelfstar.operators.constraints import union_all
from shelfstar.operators.dimensions import next_id, with_dense_ids
from shelfstar.operators.joins import join_lookup, join_lookups, join_many_to_many
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.plans.catalogue import DEFAULT_LOAD_TIME
from shelfstar.plans.staging.load import with_load_timestamp
from shelfstar.plans.warehouse import star
from shelfstar.plans.warehouse.members import Members, plan_members
from shelfstar.plans.warehouse.star import (
    DETAILS,
    FACT_TABLE,
    LOOKUP_VALUE_COLUMNS,
    LOOKUPS,
    Warehouse,
)
from shelfstar.schemas import (
    DESCRIPTIVE_COLUMNS,
    MEASURE_COLUMNS,
    MONEY_TOTAL,
    PRODUCT_KEY,
)
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope


def map_to_star_columns(staged: DataFrame) -> DataFrame:
    """Map staging rows to star schema columns, including ``staging_id`` and the lookup values."""
    stock_label = flag_label(F.col("availability"), star.IN_STOCK, star.OUT_OF_STOCK)
    return staged.select(
        F.col("id").alias("staging_id"),
        *PRODUCT_KEY,
        *DESCRIPTIVE_COLUMNS,
        *MEASURE_COLUMNS,
        F.col("category").alias(star.CATEGORY.value),
        F.col("rating").alias(star.RATING.value),
        stock_label.alias(star.AVAILABILITY.value),
        F.col("product_type").alias(star.PRODUCT_TYPE.value),
    )


def join_all_details(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Left join each row to all detail rows with the same title and UPC; null UPCs never match."""
    detail_keys = details.select(*PRODUCT_KEY, F.col("id").alias(DETAILS.reference))
    return join_many_to_many(
        rows,
        detail_keys,
        PRODUCT_KEY,
        left_id="staging_id",
        right_id=DETAILS.reference,
        how="left",
    )


def with_lookup_ids(
    rows: DataFrame,
    tables: dict[str, DataFrame],
    lookups: tuple[star.Dimension, ...] = LOOKUPS,
) -> DataFrame:
    """Add the surrogate key of each lookup value, or null if it is not in the lookup table."""
    lookups_by_join_key = {
        (dim.value,): tables[dim.table].withColumnRenamed("id", dim.reference)
        for dim in lookups
    }
    return join_lookups(rows, lookups_by_join_key, spread_by=["staging_id"])


def with_next_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Assign sequential ids in ``staging_id`` order, starting after the maximum ``stored`` id."""
    return with_dense_ids(rows, "staging_id", next_id(stored))


def with_foreign_keys(
    rows: DataFrame, members: Members, lookups: dict[str, DataFrame]
) -> DataFrame:
    """Add foreign keys to the lookups and the oldest matching detail row; null UPCs never match."""
    products = members.products.select(
        *PRODUCT_KEY, F.col("id").alias(DETAILS.reference)
    )
    rows_with_detail_id = join_lookup(
        rows, products, PRODUCT_KEY, spread_by=["staging_id"]
    )
    return with_lookup_ids(rows_with_detail_id, lookups)


def _append_facts(warehouse: Warehouse, facts: DataFrame, load_time: datetime) -> None:
    def validate_facts(new_facts: DataFrame) -> None:
        checks = (star.build_key_check(FACT_TABLE), warehouse.check_references)
        run_concurrently(
            warehouse.spark, [partial(check, new_facts) for check in checks]
        )

    warehouse.tables[FACT_TABLE].append(
        with_load_timestamp(facts, load_time), check=validate_facts
    )


def plain_load(warehouse: Warehouse, staged: DataFrame, load_time: datetime) -> None:
    """Append a detail row per staging row and a fact per matching (staging, detail) row pair."""
    rows = map_to_star_columns(staged)

    def extend_and_join_lookups() -> DataFrame:
        warehouse.extend_dimensions(
            plan_members(rows, warehouse.read_all(), LOOKUPS).additions
        )
        return with_lookup_ids(rows, warehouse.read_all())

    def append_and_read_details() -> DataFrame:
        new_details = with_next_ids(rows, warehouse.read(DETAILS.table))
        warehouse.extend_dimensions({DETAILS.table: new_details})
        return warehouse.read(DETAILS.table)

    with scratch_scope(warehouse.spark):
        tasks = [
            extend_and_join_lookups,
            append_and_read_details,
            partial(next_id, warehouse.read(FACT_TABLE)),
        ]
        rows_with_lookup_ids, details, first_id = run_concurrently(
            warehouse.spark, tasks
        )
        # Lookups are joined before the detail join fans out, while there is one row per staging row.
        joined = join_all_details(rows_with_lookup_ids, details)
        facts = joined.select(
            "staging_id", *MEASURE_COLUMNS, *(dim.reference for dim in star.DIMENSIONS)
        )
        _append_facts(warehouse, add_row_numbers(facts, [], "id", first_id), load_time)


def get_pending_rows(staged: DataFrame, facts: DataFrame) -> DataFrame | None:
    """Return staging rows not yet in ``facts``, with star schema columns, or None if none remain."""
    rows = map_to_star_columns(staged)
    # A literal id range allows predicate pushdown to skip the fact files of earlier loads.
    min_id, max_id = staged.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return None
    loaded_facts = facts.where(F.col("staging_id").between(min_id, max_id))
    if loaded_facts.isEmpty():
        return rows
    pending_ids = materialize(
        rows.select("staging_id").join(loaded_facts, "staging_id", "left_anti")
    )
    return (
        None
        if pending_ids.isEmpty()
        else materialize(rows.join(pending_ids, "staging_id", "left_semi"))
    )


def merge_dimensions(warehouse: Warehouse, pending: DataFrame) -> Members:
    """Insert new products and lookup values, as the first phase of :func:`merge_load`."""
    members = plan_members(pending, warehouse.read_all(), star.DIMENSIONS)
    warehouse.extend_dimensions(members.additions)
    return members


def merge_load(warehouse: Warehouse, staged: DataFrame, load_time: datetime) -> None:
    """Load staging rows not yet in the warehouse. A rerun finishes a partial load or is a no-op."""
    with scratch_scope(warehouse.spark):
        if pending := get_pending_rows(staged, warehouse.read(FACT_TABLE)):
            load_dimensions = partial(merge_dimensions, warehouse, pending)
            assign_ids = partial(with_next_ids, pending, warehouse.read(FACT_TABLE))
            members, rows_with_ids = run_concurrently(
                warehouse.spark, [load_dimensions, assign_ids]
            )
            facts = with_foreign_keys(rows_with_ids, members, warehouse.read_all())
            _append_facts(warehouse, facts, load_time)


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Return all stored facts with their dimension attributes, keyed by fact id."""
    return warehouse.described_facts(
        "id",
        *PRODUCT_KEY,
        "book_url",
        "no_of_reviews",
        *MEASURE_COLUMNS,
        *LOOKUP_VALUE_COLUMNS,
        "created_at",
    )


def denormalize_merged_facts(warehouse: Warehouse) -> DataFrame:
    """Return the facts loaded from staging with their dimension attributes, keyed by staging id."""
    columns = [
        "staging_id",
        *PRODUCT_KEY,
        "book_url",
        *MEASURE_COLUMNS,
        *LOOKUP_VALUE_COLUMNS,
    ]
    loaded_facts = warehouse.described_facts(*columns).where(F.isnotnull("staging_id"))
    return loaded_facts.withColumnRenamed("book_url", "detail_url")


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Build a new warehouse from the full staging table with a plain load and return its facts.

    Staging rows that share a title and UPC produce one fact per pair. A row with a null UPC
    produces one fact with a null product foreign key.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    plain_load(warehouse, read_table(spark, data_dir, "raw_books"), load_time)
    return denormalize_facts(warehouse)


def append_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Run a plain load on a copy of the existing warehouse and report each table's growth."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, *star.STAR_TABLES)
    before = warehouse.read_all()
    plain_load(warehouse, read_table(spark, data_dir, "raw_books"), load_time)
    after = warehouse.read_all()
    return union_all(
        _compute_table_growth(name, before[name], after[name])
        for name in star.STAR_TABLES
    )


def _compute_table_growth(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    price_sum = (
        sum_amounts(F.col("price"))
        if table_name == FACT_TABLE
        else F.lit(None).cast(MONEY_TOTAL)
    )
    metrics = after.agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("id").alias("distinct_ids"),
        price_sum.alias("price_sum"),
    )
    rows_before = before.agg(F.count("*")).scalar()
    return metrics.select(
        F.lit(table_name).alias("table_name"), rows_before.alias("rows_before"), "*"
    )


def merge_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Merge staging into a copy of the warehouse and return the new facts.

    The merge runs twice; it is idempotent, so the second run adds nothing.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, *star.STAR_TABLES)
    staged = read_table(spark, data_dir, "raw_books")
    merge_load(warehouse, staged, load_time)
    merge_load(warehouse, staged, load_time)
    return denormalize_merged_facts(warehouse)

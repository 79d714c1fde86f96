"""Warehouse maintenance: upsert dimensions and remove duplicates left by append-only reloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import first_matching_label
from shelfstar.operators.constraints import require_no_new_orphans, union_all
from shelfstar.operators.dimensions import next_id
from shelfstar.operators.joins import join_lookup, join_null_safe
from shelfstar.operators.ordering import add_row_numbers
from shelfstar.operators.picking import get_latest_rows
from shelfstar.plans.warehouse.load import map_to_star_columns
from shelfstar.plans.warehouse.members import plan_members
from shelfstar.plans.warehouse.star import (
    DETAILS,
    FACT_TABLE,
    LOOKUPS,
    Warehouse,
    build_key_check,
)
from shelfstar.schemas import DESCRIPTIVE_COLUMNS, PRODUCT_KEY, TABLES
from shelfstar.sources.inputs import read_table, read_tables
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import Table


def compute_details_upsert(details: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Return the product dimension after upserting each product's latest staging row.

    Each row also includes its ``old_id`` and an ``action``: inserted, updated or unchanged.
    """
    attributes = F.struct(*DESCRIPTIVE_COLUMNS)
    candidates = staging_df.select(
        *PRODUCT_KEY,
        "created_at",
        F.col("id").alias("staging_id"),
        attributes.alias("newest"),
    )
    latest_df = materialize(
        get_latest_rows(candidates, PRODUCT_KEY, ["created_at", "staging_id"])
    )

    existing_df = join_lookup(
        details, latest_df, PRODUCT_KEY, spread_by=["id"], nulls_equal=True
    )
    existing_keys = details.select(*PRODUCT_KEY).distinct()
    new_df = join_null_safe(latest_df, existing_keys, PRODUCT_KEY, "left_anti")
    new_df = add_row_numbers(new_df, ["staging_id"], "id", next_id(details))
    merged_df = existing_df.withColumn("old_id", F.col("id")).unionByName(
        new_df, allowMissingColumns=True
    )
    new_values = F.coalesce("newest", attributes)
    action = first_matching_label(
        {
            "inserted": F.isnull("old_id"),
            "updated": new_values != attributes,
            "unchanged": F.lit(True),
        }
    )
    return merged_df.select(
        "id",
        "old_id",
        *PRODUCT_KEY,
        *(new_values[name].alias(name) for name in DESCRIPTIVE_COLUMNS),
        action.alias("action"),
    )


def merge_lookup_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new staging values into copies of the four lookup dimensions and return all members.

    Existing ids are preserved because stored facts reference them. New members have a null
    ``old_id``.
    """
    input_tables = read_tables(spark, data_dir, *(lookup.table for lookup in LOOKUPS))
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, *input_tables)
    staging_df = map_to_star_columns(read_table(spark, data_dir, "raw_books"))
    with scratch_scope(spark):
        warehouse.extend_dimensions(
            plan_members(staging_df, warehouse.read_all(), LOOKUPS).additions
        )

    def union_members(tables: dict[str, DataFrame], id_column: str) -> DataFrame:
        return union_all(
            tables[lookup.table].select(
                F.lit(lookup.table).alias("dimension"),
                F.col(lookup.value).cast("string").alias("value"),
                F.col("id").alias(id_column),
            )
            for lookup in LOOKUPS
        )

    current_members = union_members(warehouse.read_all(), "id")
    return union_members(input_tables, "old_id").join(
        current_members, ["dimension", "value"], "right"
    )


def refresh_details(warehouse: Warehouse, staging_df: DataFrame) -> DataFrame:
    """Publish :func:`compute_details_upsert` as a new dimension version and return the stored rows.

    The files retain ``old_id`` and ``action`` as an audit trail; other readers ignore them.
    """
    table = warehouse.tables[DETAILS.table]
    with scratch_scope(warehouse.spark):
        upserted_df = compute_details_upsert(table.read(), staging_df)
        return Table(table.spark, table.path, upserted_df.schema).replace(
            upserted_df, build_key_check(DETAILS.table)
        )


def upsert_book_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert staging into a copy of the product dimension and return each row with its action.

    Ids are preserved, so the facts need no update. Nulls in the latest staging row also overwrite
    existing values.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, DETAILS.table)
    return refresh_details(warehouse, read_table(spark, data_dir, "raw_books"))


def map_details_to_survivors(details: DataFrame) -> DataFrame:
    """Map each detail ``id`` to its ``survivor_id``, the lowest id with the same title and UPC."""
    keys = details.select("id", *PRODUCT_KEY)
    min_ids = keys.groupBy(*PRODUCT_KEY).agg(F.min("id").alias("survivor_id"))
    joined_df = join_lookup(
        keys, min_ids, PRODUCT_KEY, spread_by=["id"], nulls_equal=True
    )
    return joined_df.select("id", "survivor_id")


def deduplicate_facts(facts: DataFrame, survivors: DataFrame) -> DataFrame:
    """Remap facts to surviving detail ids and merge duplicates, counting them in ``merged_facts``.

    Facts with no matching detail row are never merged, because their product is unknown.
    Facts with different ``staging_id`` values are not merged either.
    """
    id_mapping = survivors.withColumnRenamed("id", DETAILS.reference)
    remapped_df = join_lookup(
        facts, id_mapping, [DETAILS.reference], spread_by=["id"]
    ).withColumns(
        {
            DETAILS.reference: F.coalesce("survivor_id", DETAILS.reference),
            "kept_apart": F.when(F.isnull("survivor_id"), F.col("id")),
        }
    )
    dedup_columns = [name for name in facts.columns if name != "id"]
    return (
        remapped_df.groupBy(*dedup_columns, "kept_apart")
        .agg(F.min("id").alias("id"), F.count("*").alias("merged_facts"))
        .select(*facts.columns, "merged_facts")
    )


def compact(warehouse: Warehouse) -> DataFrame:
    """Deduplicate products and the facts they fanned out, and return the stored facts.

    Removed detail ids are logged in ``merged_detail_ids``. The facts are replaced before the
    details, so referential integrity holds even if the job stops between the two writes.
    """
    spark = warehouse.spark
    details = warehouse.read(DETAILS.table)
    facts = warehouse.read(FACT_TABLE)
    with scratch_scope(spark):
        survivors = materialize(map_details_to_survivors(details))
        is_survivor = F.col("id") == F.col("survivor_id")
        survivor_ids = survivors.where(is_survivor).select("id")

        def check_no_new_orphans(stored_facts: DataFrame) -> None:
            require_no_new_orphans(
                DETAILS.reference, (facts, details), (stored_facts, survivor_ids)
            )

        removed_ids = survivors.where(~is_survivor).withColumnRenamed(
            "id", "removed_id"
        )
        Table(
            spark, f"{warehouse.folder}/merged_detail_ids", removed_ids.schema
        ).append(removed_ids)
        deduped_df = deduplicate_facts(facts, survivors)
        stored_facts = Table(
            spark, warehouse.tables[FACT_TABLE].path, deduped_df.schema
        ).replace(deduped_df, check_no_new_orphans)
        warehouse.tables[DETAILS.table].replace(
            details.join(survivor_ids, "id", "left_semi")
        )
    return stored_facts


def compact_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact copies of the product dimension and the fact table, and return the remaining facts.

    This reverses the join fan-out of append-only loads, which inflates every total over the facts.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, DETAILS.table, FACT_TABLE)
    return compact(warehouse).select(*TABLES[FACT_TABLE].names, "merged_facts")

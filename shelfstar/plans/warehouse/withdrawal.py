"""Roll back a bad load by moving its rows from the star schema to archive tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.text import fingerprint
from shelfstar.operators.constraints import require_no_new_orphans, union_all
from shelfstar.plans.warehouse.star import DETAILS, FACT_TABLE, Warehouse
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope
from shelfstar.sources.tables import Table

DEFAULT_PERIOD = (datetime(2024, 4, 8, tzinfo=UTC), datetime(2024, 4, 15, tzinfo=UTC))


def get_archive_table(warehouse: Warehouse, name: str) -> Table:
    """Return the archive table for a warehouse table, creating it if needed."""
    schema = warehouse.tables[name].schema
    return Table(warehouse.spark, f"{warehouse.folder}/archive/{name}", schema).create()


def withdraw_facts(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Archive the facts loaded in ``[start, end)`` and the products that only they reference.

    Rows are archived before deletion, and facts are deleted before products, so an interrupted
    run loses no data and preserves referential integrity. The operation is idempotent: a rerun
    completes any remaining work.
    """
    facts = warehouse.read(FACT_TABLE)
    details = warehouse.read(DETAILS.table)
    loaded_at = F.col("created_at")
    in_period = F.coalesce((loaded_at >= start) & (loaded_at < end), F.lit(False))
    expunged = facts.where(in_period)
    retained = facts.where(~in_period)
    fact_archive = get_archive_table(warehouse, FACT_TABLE)

    def get_product_ids(df: DataFrame) -> DataFrame:
        return df.select(F.col(DETAILS.reference).alias("id")).dropna().distinct()

    def validate(df: DataFrame) -> None:
        require_no_new_orphans(
            DETAILS.reference, before=(retained, details), after=(retained, df)
        )

    with scratch_scope(warehouse.spark):
        _append_to_archive(fact_archive, expunged)
        # Read the ids from the archive: after an interrupted run, the fact table may lack them.
        archived_ids = get_product_ids(fact_archive.read().where(in_period))
        unused_ids = materialize(
            archived_ids.join(get_product_ids(retained), "id", "left_anti")
        )
        unused_details = details.join(unused_ids, "id", "left_semi")
        _append_to_archive(get_archive_table(warehouse, DETAILS.table), unused_details)
        if not expunged.isEmpty():
            warehouse.tables[FACT_TABLE].replace(retained)
        if not unused_details.isEmpty():
            warehouse.tables[DETAILS.table].replace(
                details.join(unused_ids, "id", "left_anti"), validate
            )


def _append_to_archive(archive: Table, df: DataFrame) -> None:
    """Append rows not yet archived. Whole rows are compared because deleted ids may be reused."""
    row_hash = fingerprint(*df.columns).alias("content")
    new_df = df.select("*", row_hash).join(
        archive.read().select(row_hash), "content", "left_anti"
    )
    if not new_df.isEmpty():
        archive.append(new_df)


def withdraw_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: tuple[datetime, datetime] = DEFAULT_PERIOD,
) -> DataFrame:
    """Withdraw a period's facts from a copy of the warehouse and return each row's location."""
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    warehouse.start_from(data_dir, FACT_TABLE, DETAILS.table)
    withdraw_facts(warehouse, *period)
    withdraw_facts(warehouse, *period)

    def get_tables_by_location(name: str) -> dict[str, Table]:
        return {
            "star": warehouse.tables[name],
            "archive": get_archive_table(warehouse, name),
        }

    return union_all(
        table.read().select(
            F.lit(name).alias("table_name"), "id", F.lit(location).alias("place")
        )
        for name in (FACT_TABLE, DETAILS.table)
        for location, table in get_tables_by_location(name).items()
    )

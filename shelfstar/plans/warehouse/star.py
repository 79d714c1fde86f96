"""The star schema: its six tables, their foreign keys and their constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfstar.operators import constraints
from shelfstar.operators.constraints import Constraint
from shelfstar.operators.joins import join_lookups
from shelfstar.schemas import DESCRIPTIVE_COLUMNS, LONG, TABLES
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table, read_tables
from shelfstar.sources.tables import Check, Table


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, foreign key column in the fact table and non-null value column."""

    table: str
    reference: str
    value: str


DETAILS = Dimension("books_details", "books_details_id", "title")
CATEGORY = Dimension("category_info", "category_id", "category_name")
RATING = Dimension("rating_info", "rating_id", "rating_value")
AVAILABILITY = Dimension("availability_info", "availability_id", "availability_status")
PRODUCT_TYPE = Dimension("product_type", "product_type_id", "product_type_name")

LOOKUPS = (CATEGORY, RATING, AVAILABILITY, PRODUCT_TYPE)
DIMENSIONS = (DETAILS, *LOOKUPS)
FACT_TABLE = "books_fact"
STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), FACT_TABLE)
LOOKUP_VALUE_COLUMNS = tuple(lookup.value for lookup in LOOKUPS)

# The two members of the availability dimension.
IN_STOCK = "In Stock"
OUT_OF_STOCK = "Out of Stock"

# Each fact stores its source staging_id, so a single write inserts it and marks that row as loaded.
_STORED_FACT_SCHEMA = StructType(
    [*TABLES[FACT_TABLE].fields, StructField("staging_id", LONG)]
)
STORED_SCHEMAS = {name: TABLES[name] for name in STAR_TABLES} | {
    FACT_TABLE: _STORED_FACT_SCHEMA
}


def key_constraints(table: str) -> list[Constraint]:
    """Return the primary key, not-null and unique constraints of a star schema table."""
    rules = [constraints.primary_key("id")]
    rules += [
        constraints.not_null(dim.value) for dim in DIMENSIONS if dim.table == table
    ]
    rules += [
        constraints.unique(lookup.value) for lookup in LOOKUPS if lookup.table == table
    ]
    return rules


def build_key_check(table: str) -> Check:
    """Build a check that raises if any row violates the table's :func:`key_constraints`."""
    return partial(
        constraints.require_constraints, table=table, constraints=key_constraints(table)
    )


def _validate_keys(tables: Mapping[str, DataFrame]) -> None:
    constraints.require_all_constraints(
        tables, {name: key_constraints(name) for name in tables}
    )


def read_star(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> dict[str, DataFrame]:
    """Read the fact table and the given dimensions from ``data_dir``, keyed by table name."""
    return read_tables(
        spark, data_dir, FACT_TABLE, *(dimension.table for dimension in dimensions)
    )


def join_dimensions(
    facts: DataFrame,
    tables: Mapping[str, DataFrame],
    dimensions: Sequence[Dimension],
    spread_by: Sequence[str] = ("id",),
) -> DataFrame:
    """Left join the dimensions to the facts; null or orphaned foreign keys yield nulls."""
    lookups_by_key = {
        (dim.reference,): tables[dim.table].withColumnRenamed("id", dim.reference)
        for dim in dimensions
    }
    return join_lookups(facts, lookups_by_key, spread_by=spread_by)


class Warehouse:
    """A star schema stored in one directory. Any of its six tables is created on init if missing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.tables = {
            name: Table(spark, f"{folder}/{name}", schema).create()
            for name, schema in STORED_SCHEMAS.items()
        }

    def start_from(self, data_dir: str, *table_names: str) -> None:
        """Seed the named tables from ``data_dir``, skipping any that have already been written to."""

        def seed_table(name: str) -> None:
            table = self.tables[name]
            table.seed(read_table(self.spark, data_dir, name, table.schema))

        run_concurrently(
            self.spark, [partial(seed_table, name) for name in table_names]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of one table."""
        return self.tables[name].read()

    def read_all(self) -> dict[str, DataFrame]:
        """Read all six tables, keyed by table name."""
        return {name: self.read(name) for name in self.tables}

    def check_references(self, facts: DataFrame) -> None:
        """Raise if any non-null foreign key in ``facts`` has no matching stored dimension row."""
        dimensions = {dim.reference: self.read(dim.table) for dim in DIMENSIONS}
        constraints.require_referential_integrity(facts, dimensions)

    def extend_dimensions(self, additions: Mapping[str, DataFrame]) -> None:
        """Append rows to dimensions, writing and auditing all drafts before publishing any."""
        if not additions:
            return
        write_tasks = [
            partial(self.tables[name].write_draft, df) for name, df in additions.items()
        ]
        drafts = dict(
            zip(additions, run_concurrently(self.spark, write_tasks), strict=True)
        )
        tables_to_audit = {
            name: self.tables[name].read_draft(draft) for name, draft in drafts.items()
        }
        for name in tables_to_audit.keys() - {DETAILS.table}:
            tables_to_audit[name] = tables_to_audit[name].union(self.read(name))
        _validate_keys(tables_to_audit)
        for name, draft in drafts.items():
            self.tables[name].publish(draft)

    def verify(self) -> None:
        """Raise on any key or foreign key violation in the warehouse. Loads check only new rows."""
        tables = self.read_all()
        checks = [
            partial(_validate_keys, tables),
            partial(self.check_references, tables[FACT_TABLE]),
        ]
        run_concurrently(self.spark, checks)

    def described_facts(self, *columns: str) -> DataFrame:
        """Join the stored facts to all dimensions and select the given columns."""
        tables = self.read_all()
        # Prune unused descriptive columns so the product dimension is more likely to be broadcast.
        unused_columns = [name for name in DESCRIPTIVE_COLUMNS if name not in columns]
        tables[DETAILS.table] = tables[DETAILS.table].drop(*unused_columns)
        return join_dimensions(tables[FACT_TABLE], tables, DIMENSIONS).select(*columns)

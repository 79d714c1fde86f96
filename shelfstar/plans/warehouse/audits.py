"""Audit the stored tables and predict the join fan-out of a plain load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.operators import constraints
from shelfstar.operators.constraints import Constraint
from shelfstar.plans.cleaning.records import parse_amount_columns
from shelfstar.plans.warehouse import star
from shelfstar.schemas import AMOUNT_COLUMNS, MAX_LENGTHS, PRODUCT_KEY, TABLES
from shelfstar.sources.inputs import read_table, read_tables

# The smallest absolute value that overflows the stored decimal type after rounding.
AMOUNT_LIMIT = 99_999_999.995


def declared_constraints() -> dict[str, list[Constraint]]:
    """Return the constraints for staging, the star schema and incoming raw records, by table."""
    amount_constraints = [
        Constraint(name, "max_amount", F.abs(name) >= AMOUNT_LIMIT)
        for name in AMOUNT_COLUMNS
    ]
    constraints_by_table = {
        "book_records": [constraints.not_null("title"), *amount_constraints],
        "raw_books": [constraints.primary_key("id"), constraints.not_null("title")],
        **{table: star.key_constraints(table) for table in star.STAR_TABLES},
    }
    for table, table_constraints in constraints_by_table.items():
        length_limited_columns = (
            name for name in TABLES[table].names if name in MAX_LENGTHS
        )
        table_constraints.extend(
            constraints.max_length(name, MAX_LENGTHS[name])
            for name in length_limited_columns
        )
    return constraints_by_table


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table that violate a key, not-null or size constraint.

    Returns one row per constraint, even if it has no violations. Raw records are checked against
    staging's limits to show what a load would reject.
    """
    constraints_by_table = declared_constraints()
    tables = read_tables(spark, data_dir, *constraints_by_table)
    tables["book_records"] = parse_amount_columns(tables["book_records"])
    return constraints.audit_constraints(tables, constraints_by_table)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null values, orphans and unreferenced dimension rows for each fact foreign key.

    A null foreign key is allowed; an orphan, which has no matching dimension row, is a violation.
    """
    tables = star.read_star(spark, data_dir, *star.DIMENSIONS)
    dimensions = {dim.reference: tables[dim.table] for dim in star.DIMENSIONS}
    return constraints.audit_references(tables[star.FACT_TABLE], dimensions)


def detail_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that would fan out in a plain load, with their excess fact counts.

    Uses only row counts, so it is cheap even when the load itself would be expensive.
    """

    def count_rows_per_product(table: str, count_column: str) -> DataFrame:
        rows_with_upc = read_table(spark, data_dir, table).where(F.isnotnull("upc"))
        return rows_with_upc.groupBy(*PRODUCT_KEY).agg(F.count("*").alias(count_column))

    staging_count = F.col("staging_rows")
    detail_count = F.col("stored_details")
    return (
        count_rows_per_product("raw_books", "staging_rows")
        .join(
            count_rows_per_product(star.DETAILS.table, "stored_details"),
            list(PRODUCT_KEY),
            "left",
        )
        .fillna({"stored_details": 0})
        .withColumn("new_facts", staging_count * (staging_count + detail_count))
        .withColumn("excess_facts", F.col("new_facts") - staging_count)
        .where("excess_facts > 0")
    )

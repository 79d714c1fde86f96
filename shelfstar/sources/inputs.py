"""Read input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfstar.schemas import TABLES
from shelfstar.sources import files
from shelfstar.sources.tables import Table


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an input table, using its declared schema unless ``schema`` is given.

    Reads the table that a job stored as ``NAME`` if it exists, and otherwise the Parquet file or
    directory ``NAME.parquet``.
    """
    schema = schema or TABLES[name]
    table = Table(spark, f"{data_dir}/{name}", schema)
    if table.exists():
        return table.read()
    return spark.read.schema(schema).parquet(
        files.literal(f"{data_dir}/{name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}

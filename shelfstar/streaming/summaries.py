"""Streaming aggregations over raw records.

These jobs set no watermark, so late records are never dropped. State is one row per category, hour
or offer, and each batch is partially aggregated within its tasks before being merged into it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from shelfstar.functions.money import exceeds_tolerance, stable_mean
from shelfstar.plans.cleaning.records import (
    PRICE_TOLERANCE,
    implied_net_price,
    is_in_stock,
    parse_amount_columns,
)
from shelfstar.schemas import (
    AMOUNT_COLUMNS,
    DOUBLE,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import new_scratch_path
from shelfstar.sources.tables import KeyedTable
from shelfstar.streaming.runner import replay, upsert_into


class _AggregationJob:
    """Base class for jobs that upsert a streaming aggregation into a table in ``output_dir``."""

    name: str
    reads: tuple[str, ...]
    keys: tuple[str, ...]
    schema: StructType

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark, f"{output_dir}/{self.name}", self.schema, self.keys
        )

    def aggregate(self, records_df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return upsert_into(self.aggregate(stream_df), self.table)

    def read(self) -> DataFrame:
        return self.table.read()


class CategoryMeansJob(_AggregationJob):
    """Compute the mean of each amount per category, skipping null titles and categories."""

    name = "category_means"
    reads = ("title", "category", *AMOUNT_COLUMNS)
    keys = ("category", "field")
    schema = build_schema(
        category=TEXT, field=TEXT, readable=LONG, missing=LONG, mean=DOUBLE
    )

    def aggregate(self, records_df: DataFrame) -> DataFrame:
        field_stats = [
            F.struct(
                F.lit(name).alias("field"),
                F.count(name).alias("readable"),
                F.count_if(F.isnull(name)).alias("missing"),
                stable_mean(F.col(name)).alias("mean"),
            )
            for name in AMOUNT_COLUMNS
        ]
        parsed_df = parse_amount_columns(
            records_df.dropna(subset=["title", "category"])
        )
        means_df = parsed_df.groupBy("category").agg(
            F.array(*field_stats).alias("fields")
        )
        return means_df.select("category", F.inline("fields"))


class HourlyQualityJob(_AggregationJob):
    """Count records with data quality issues per UTC hour of ``scraped_at``."""

    name = "hourly_quality"
    reads = ("scraped_at", "title", "category", *AMOUNT_COLUMNS)
    keys = ("hour_start",)
    schema = build_schema(
        hour_start=TIMESTAMP,
        records=LONG,
        untitled=LONG,
        uncategorised=LONG,
        unpriced=LONG,
        tax_mismatches=LONG,
        price_mismatches=LONG,
    )

    def aggregate(self, records_df: DataFrame) -> DataFrame:
        metric_conditions = {
            "records": F.lit(True),
            "untitled": F.isnull("title"),
            "uncategorised": F.isnull("category"),
            "unpriced": F.isnull("price"),
            "tax_mismatches": exceeds_tolerance(
                implied_net_price(), F.col("price_excl_tax"), PRICE_TOLERANCE
            ),
            "price_mismatches": exceeds_tolerance(
                F.col("price_incl_tax"), F.col("price"), PRICE_TOLERANCE
            ),
        }
        return (
            parse_amount_columns(records_df)
            .groupBy(F.window("scraped_at", "1 hour"))
            .agg(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in metric_conditions.items()
                )
            )
            .select(F.col("window.start").alias("hour_start"), *metric_conditions)
        )


class LatestOffersJob(_AggregationJob):
    """Track the most recently scraped record for each offer, regardless of arrival order."""

    name = "latest_offers"
    reads = (
        "book_url",
        "seq",
        "scraped_at",
        "title",
        "price",
        "availability",
        "available_quantity",
    )
    keys = ("book_url",)
    schema = build_schema(
        book_url=TEXT,
        seq=LONG,
        scraped_at=TIMESTAMP,
        title=TEXT,
        price=DOUBLE,
        in_stock=BOOLEAN,
        available_quantity=INT,
        first_seen_at=TIMESTAMP,
        records=LONG,
    )

    def aggregate(self, records_df: DataFrame) -> DataFrame:
        observation = F.struct(
            "scraped_at",
            "seq",
            "title",
            "price",
            is_in_stock(F.col("availability")).alias("in_stock"),
            F.zeroifnull("available_quantity").alias("available_quantity"),
        )
        return (
            parse_amount_columns(records_df, ["price"])
            .groupBy("book_url")
            .agg(
                F.max(observation).alias("latest"),
                F.min("scraped_at").alias("first_seen_at"),
                F.count("*").alias("records"),
            )
            .select("book_url", "latest.*", "first_seen_at", "records")
        )


def stream_category_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw records as a stream, maintaining the mean amounts per category."""
    job = CategoryMeansJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "book_records"), "seq")


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw records as a stream, counting data quality issues per hour."""
    job = HourlyQualityJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "book_records"), "seq")


def stream_latest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw records as a stream, tracking each offer's latest title, price and stock."""
    job = LatestOffersJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "book_records"), "seq")

"""Streaming jobs that follow extraction: deduplication, cleaning and the star schema load."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.streaming import DataStreamWriter

from shelfstar.functions.text import fingerprint
from shelfstar.operators.picking import get_earliest_rows
from shelfstar.plans.catalogue import within_runs_of
from shelfstar.plans.cleaning.records import (
    category_means,
    impute_and_repair,
    parse_amount_columns,
    drop_null_titles,
)
from shelfstar.plans.staging.load import filter_valid_rows, refused_rows
from shelfstar.plans.warehouse.load import merge_load
from shelfstar.plans.warehouse.star import DETAILS, LOOKUP_VALUE_COLUMNS, Warehouse
from shelfstar.schemas import (
    LONG,
    MEASURE_COLUMNS,
    PRODUCT_KEY,
    RAW_RECORD_SCHEMA,
    RECORD_FIELDS,
    REJECTED_RECORD_SCHEMA,
    STAGED_RECORD_SCHEMA,
    build_schema,
)
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import Table
from shelfstar.streaming.runner import foreach_batch, replay

_FIRST_SEEN_SCHEMA = StructType(
    [*build_schema(content=BinaryType(), seq=LONG, run_id=LONG), *RAW_RECORD_SCHEMA]
)


class RecordDeduplicationJob:
    """Deduplicate raw records within each crawl run, no matter how late the duplicates arrive.

    The output table doubles as the state: each batch is anti-joined with the stored hashes for its
    runs. Unlike ``dropDuplicates``, this keeps no streaming state for finished runs, and removes
    duplicates within each task before the shuffle.
    """

    reads = ("seq", "run_id", *RECORD_FIELDS)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = Table(
            spark, f"{output_dir}/first_seen_records", _FIRST_SEEN_SCHEMA
        ).create()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return foreach_batch(
            stream_df.select(*self.reads), self._append_unseen, self.table.path
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("content")

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.table.read().where(within_runs_of(batch_df))
        hashed_df = batch_df.withColumn(
            "content", fingerprint("run_id", *RECORD_FIELDS)
        )
        deduplicated_df = get_earliest_rows(hashed_df, ["content"], ["seq"])
        new_df = deduplicated_df.join(existing_df, "content", "left_anti")
        self.table.append(new_df.sortWithinPartitions("run_id"), str(batch_id))


class RecordCleaningJob:
    """Clean each raw record, imputing missing amounts from the category means of ``history_df``."""

    reads = ("seq", *RECORD_FIELDS)

    def __init__(self, spark: SparkSession, output_dir: str, history_df: DataFrame):
        self.table = Table(
            spark, f"{output_dir}/cleaned_records", STAGED_RECORD_SCHEMA
        ).create()
        self.quarantine = Table(
            spark, f"{output_dir}/refused_rows", REJECTED_RECORD_SCHEMA
        ).create()
        self._means = category_means(history_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_amount_columns(drop_null_titles(stream_df)).select(
            *self.reads
        )
        return foreach_batch(parsed_df, self._append_cleaned, self.table.path)

    def read(self) -> DataFrame:
        return self.table.read()

    def _append_cleaned(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = impute_and_repair(batch_df, self._means)
        append_tasks = [
            partial(self.table.append, filter_valid_rows(cleaned_df), str(batch_id)),
            partial(self.quarantine.append, refused_rows(cleaned_df), str(batch_id)),
        ]
        run_concurrently(batch_df.sparkSession, append_tasks)


class WarehouseLoadJob:
    """Merge each micro-batch of staging rows into the star schema."""

    reads = ("id", *RECORD_FIELDS)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.warehouse = Warehouse(spark, output_dir)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return foreach_batch(stream_df, self._merge)

    def read(self) -> DataFrame:
        columns = [
            "staging_id",
            DETAILS.reference,
            *PRODUCT_KEY,
            *MEASURE_COLUMNS,
            *LOOKUP_VALUE_COLUMNS,
        ]
        return self.warehouse.described_facts(*columns).where(F.isnotnull("staging_id"))

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_load(self.warehouse, materialize(batch_df), datetime.now(UTC))


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw records as a stream, deduplicating them within each crawl run."""
    job = RecordDeduplicationJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "book_records"), "seq")


def stream_clean_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw records as a stream, cleaning them with category means from staging."""
    job = RecordCleaningJob(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "raw_books"),
    )
    return replay(job, read_table(spark, data_dir, "book_records"), "seq")


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging as a stream into a new star schema, inserting new dimension members."""
    job = WarehouseLoadJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "raw_books"), "id")

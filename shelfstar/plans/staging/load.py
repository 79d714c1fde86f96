"""Append cleaned loads to the staging table atomically and exactly once."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.functions.money import to_money
from shelfstar.functions.text import first_matching_label
from shelfstar.operators.dimensions import next_id, with_dense_ids
from shelfstar.plans.catalogue import DEFAULT_LOAD_TIME
from shelfstar.plans.cleaning.records import clean
from shelfstar.schemas import (
    AMOUNT_COLUMNS,
    MAX_LENGTHS,
    RECORD_FIELDS,
    QUARANTINE_SCHEMA,
    TABLES,
)
from shelfstar.session import run_concurrently
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import new_scratch_path, scratch_scope
from shelfstar.sources.tables import Table

log = logging.getLogger(__name__)

_BATCH_NAME_FORMAT = "%Y%m%dT%H%M%S.%fZ"


@dataclass(frozen=True)
class StagingReport:
    """Counts of staged and quarantined rows for one load."""

    staged: int
    refused: int


def _rejection_reason() -> Column:
    length_violations = {
        f"{name}_too_long": F.length(name) > limit
        for name, limit in MAX_LENGTHS.items()
        if name in RECORD_FIELDS
    }
    # The magnitude check short-circuits the slower decimal conversion for nearly all amounts.
    amount_violations = {
        f"{name}_too_large": (F.abs(name) > 1e7) & to_money(F.col(name)).isNull()
        for name in AMOUNT_COLUMNS
    }
    return first_matching_label(length_violations | amount_violations)


def filter_valid_rows(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned records within staging's limits, with amounts rounded to two decimals."""
    valid_rows = cleaned.where(_rejection_reason().isNull()).select(
        "seq", *RECORD_FIELDS
    )
    return valid_rows.withColumns(
        {name: to_money(F.col(name)) for name in AMOUNT_COLUMNS}
    )


def refused_rows(cleaned: DataFrame) -> DataFrame:
    """Return the rejected records, untruncated, with the first violated limit as ``reason``."""
    validated = cleaned.select(
        "seq", *RECORD_FIELDS, _rejection_reason().alias("reason")
    )
    return validated.where(F.isnotnull("reason"))


def with_load_timestamp(df: DataFrame, load_time: datetime) -> DataFrame:
    """Set ``created_at`` to the load time on every row."""
    return df.withColumn("created_at", F.lit(load_time))


def next_rows(cleaned: DataFrame, staged: DataFrame, load_time: datetime) -> DataFrame:
    """Return the rows a load would append, with ids continuing from ``staged`` in ``seq`` order."""
    return with_load_timestamp(
        with_dense_ids(filter_valid_rows(cleaned), "seq", next_id(staged)), load_time
    )


def batch_name(load_time: datetime) -> str:
    """Format a load time as the batch name under which the load is stored."""
    return load_time.astimezone(UTC).strftime(_BATCH_NAME_FORMAT)


def load_time_of(batch: str) -> datetime:
    """Parse the load time from a batch name; the inverse of :func:`batch_name`."""
    return datetime.strptime(batch, _BATCH_NAME_FORMAT).replace(tzinfo=UTC)


class Staging:
    """The staging table ``raw_books`` and its quarantine table ``refused_rows`` in one directory.

    The constructor creates the tables if they do not exist. A load is identified by its load time.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.table = Table(spark, f"{base_dir}/raw_books", TABLES["raw_books"]).create()
        self.quarantine = Table(
            spark, f"{base_dir}/refused_rows", QUARANTINE_SCHEMA
        ).create()

    def holds(self, load_time: datetime) -> bool:
        """Return whether the load for ``load_time`` has been committed."""
        return self.table.has_batch(batch_name(load_time))

    def read_load(self, load_time: datetime) -> DataFrame:
        """Read the staged rows of one committed load."""
        return self.table.read_batch(batch_name(load_time))

    def load_cleaned(self, cleaned: DataFrame, load_time: datetime) -> StagingReport:
        """Append cleaned records as one load. Idempotent, including when retried after a failure.

        The quarantine table is written first, so a committed load always has its rejected rows.
        """
        batch = batch_name(load_time)
        if not self.holds(load_time):
            with scratch_scope(self._spark):
                rejected = with_load_timestamp(refused_rows(cleaned), load_time)
                write_quarantine = partial(self.quarantine.append, rejected, batch)
                build_new_rows = partial(
                    next_rows, cleaned, self.table.read(), load_time
                )
                _, new_rows = run_concurrently(
                    self._spark, [write_quarantine, build_new_rows]
                )
                self.table.append(new_rows, batch)
        count_tasks = [
            table.read_batch(batch).count for table in (self.table, self.quarantine)
        ]
        report = StagingReport(*run_concurrently(self._spark, count_tasks))
        log.info("load of %s: %s", load_time, report)
        return report

    def load_raw(self, records: DataFrame, load_time: datetime) -> StagingReport | None:
        """Clean raw records and append them as one load, unless that load is already committed."""
        if self.holds(load_time):
            log.info("load of %s is already staged", load_time)
            return None
        with scratch_scope(self._spark):
            return self.load_cleaned(clean(records), load_time)


def load_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_time: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Clean the raw records and append them as one load to a copy of the staging table.

    Returns the full table after the load. Rows that exceed its limits go to ``refused_rows``.
    """
    staging = Staging(spark, output_dir or new_scratch_path(spark, "staging"))
    staging.table.seed(read_table(spark, data_dir, "raw_books"))
    staging.load_raw(read_table(spark, data_dir, "book_records"), load_time)
    return staging.table.read()

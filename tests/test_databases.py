"""Tests for JDBC reads and writes against an embedded, in-process database."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfstar.operators.constraints import ConstraintViolation
from shelfstar.plans.warehouse.star import STAR_TABLES
from shelfstar.sources.jdbc import SETTINGS_PREFIX, Database, TableDefinition
from tests.support.rows import make_timestamp, create_df, table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_partitions_are_balanced_despite_key_gaps(spark):
    database = replace(Database.in_process(spark), connections=4)
    keys = [
        start + offset
        for start in (0, 10**9, 2 * 10**9, 10**12)
        for offset in range(50)
    ]
    database.append(
        create_df(spark, "id bigint", [(key,) for key in keys[:70]]), "things"
    )
    database.append(
        create_df(spark, "id bigint", [(key,) for key in keys[70:]]), "things"
    )
    stored_df = database.read("things", key="id")
    assert ids(stored_df) == keys
    partition_counts = stored_df.groupBy(F.spark_partition_id()).count().collect()
    assert [size for _, size in partition_counts] == [50] * 4


def test_append_deduplicates_rows_from_retried_task(spark):
    class RetryOnceDatabase(Database):
        retried = False

        def _send(self, df, table):
            super()._send(df, table)
            if not self.retried and not df.isEmpty():
                self.retried = True
                super()._send(df.where("id < 3"), table)

    database = RetryOnceDatabase.in_process(spark)
    database.append(spark.range(10), "things")
    assert database.retried
    assert ids(database.read("things", key="id")) == list(range(10))


def test_reads_settings_from_session_conf_and_hides_password_in_repr(spark):
    assert Database.from_settings(spark) is None
    # These are dummy credentials for the test.
    settings = {
        "url": "jdbc:none:",
        "connections": "3",
        "user": "someone",
        "password": "made-up",
    }
    for name, value in settings.items():
        spark.conf.set(SETTINGS_PREFIX + name, value)
    database = Database.from_settings(spark)
    for name in settings:
        spark.conf.unset(SETTINGS_PREFIX + name)
    assert (database.url, database.connections) == ("jdbc:none:", 3)
    assert database.options == {"user": "someone", "password": "made-up"}
    assert "made-up" not in repr(database)


def test_insert_missing_resumes_after_partial_commit_and_retry(spark):
    class PartialCommitDatabase(Database):
        def _send(self, df, table):
            if not self._count(table):
                super()._send(df.where("id < 3"), table)
            super()._send(df, table)

    database = PartialCommitDatabase.in_process(spark)
    source_df = spark.range(10, numPartitions=1)
    database.create("things", TableDefinition(source_df.schema))
    assert [database.insert_missing(source_df, "things") for _ in range(2)] == [10, 0]
    with pytest.raises(ConstraintViolation, match="primary_key"):
        database.insert_missing(source_df.union(source_df), "things")

"""Read from and write to a relational database over parallel JDBC connections."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlsplit
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from shelfstar.functions.text import fingerprint
from shelfstar.operators.constraints import primary_key, require_constraints
from shelfstar.session import is_local_mode
from shelfstar.sources.scratch import materialize, new_scratch_path, scratch_scope

SETTINGS_PREFIX = "spark.shelfstar.jdbc."

_BATCH_SIZE_OPTIONS = {"batchsize": "5000", "fetchsize": "5000"}
_HISTOGRAM_BUCKETS = 4096
_MAX_ATTEMPTS = 3
# Unique string columns need a length limit because databases do not index unbounded text.
_MAX_UNIQUE_TEXT_LENGTH = 2000


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and the constraints for the database to enforce.

    ``max_lengths`` are in code points. ``references`` maps each foreign key column to the table
    whose ``id`` it references.
    """

    schema: StructType
    primary_key: Sequence[str] = ("id",)
    required: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    references: Mapping[str, str] = field(default_factory=dict)


def _quote_columns(columns: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, options such as credentials, and a connection count."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.shelfstar.jdbc.url``, or ``None`` if unset.

        ``spark.shelfstar.jdbc.connections`` sets the parallelism. Every other setting with that
        prefix, such as ``user`` and ``password``, is passed through as a JDBC option.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(spark, url, options, connections)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an embedded Derby database in the driver process, for local testing."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url to a database every executor can reach"
            )
        # Stop Derby from writing a log file to the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        db_uri = urlsplit(new_scratch_path(spark, "database"))
        storage = "directory" if db_uri.scheme in ("", "file") else "memory"
        return cls(spark, f"jdbc:derby:{storage}:{db_uri.path};create=true")

    def create(self, table: str, table_def: TableDefinition) -> None:
        """Create a table if it does not exist."""
        if self._exists(table):
            return
        clauses = [self._definition(column, table_def) for column in table_def.schema]
        for name in table_def.unique:
            unique_columns = [name]
            if self._is_derby and table_def.schema[name].dataType == StringType():
                # Derby ignores trailing spaces in comparisons, so add the length to the constraint.
                unique_columns.append(f"{name}_length")
                clauses.append(
                    f'"{name}_length" GENERATED ALWAYS AS (LENGTH("{name}"))'
                )
            clauses.append(f"UNIQUE ({_quote_columns(unique_columns)})")
        clauses.append(f"PRIMARY KEY ({_quote_columns(table_def.primary_key)})")
        for name, parent_table in table_def.references.items():
            clauses.append(f'FOREIGN KEY ("{name}") REFERENCES {parent_table} ("id")')
        self._execute(f"CREATE TABLE {table} ({', '.join(clauses)})")

    def insert_missing(self, df: DataFrame, table: str, key: str = "id") -> int:
        """Insert rows whose primary ``key`` is not in the table and return the number inserted.

        Each row is written once, directly to the target table. A task retried after committing
        violates the primary key, in which case the missing rows are recomputed and written. The
        load is not atomic: a failed call may insert some rows, and a rerun inserts the rest.
        """
        require_constraints(df, table, [primary_key(key)])
        initial_count = row_count = self._count(table)
        while True:
            existing_keys = self.read(table, key).select(key)
            try:
                self._send(
                    df.join(existing_keys, key, "left_anti") if row_count else df, table
                )
                return self._count(table) - initial_count
            except (Py4JJavaError, PySparkException):
                previous_count, row_count = row_count, self._count(table)
                if row_count == previous_count:
                    raise

    def update_changed(self, df: DataFrame, table: str, key: str = "id") -> int:
        """Update rows that match ``df`` on ``key`` but differ, and return the number updated."""
        if not self._count(table):
            return 0
        row_hash = fingerprint(*df.columns)
        stored_hashes = self.read(table, key).select(key, row_hash.alias("stored"))
        hashes = df.select(key, row_hash.alias("wanted")).join(stored_hashes, key)
        changed_df = df.join(
            hashes.where(F.col("wanted") != F.col("stored")), key, "left_semi"
        )
        assignments = ", ".join(
            f'"{name}" = l."{name}"' for name in df.columns if name != key
        )
        with self._landed(changed_df) as landing_table:
            self._execute(
                f'MERGE INTO {table} t USING {landing_table} l ON t."{key}" = l."{key}" '
                f"WHEN MATCHED THEN UPDATE SET {assignments}"
            )
            return self._count(landing_table)

    def append(self, df: DataFrame, table: str, key: str = "id") -> None:
        """Append rows atomically, creating the table if it does not exist.

        Connections commit independently, so rows are first written to a landing table. A single
        transaction then copies them to the target, one ``key`` range at a time. This writes every
        row twice; use :meth:`insert_missing` if readers can tolerate a partial load.
        """
        self.create(table, TableDefinition(df.schema, [key]))
        with self._landed(df) as landing_table:
            sql = f"INSERT INTO {table} ({_quote_columns(df.columns)}) SELECT * FROM {landing_table}"
            self._execute(
                *(
                    f"{sql} WHERE {predicate}"
                    for predicate in self._ranges(landing_table, key)
                )
            )

    def read(self, table: str, key: str = "id") -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``key``."""
        return self.spark.read.jdbc(
            self.url,
            table,
            predicates=self._ranges(table, key),
            properties=self._properties(),
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _definition(self, column: StructField, table_def: TableDefinition) -> str:
        name = column.name
        is_unique = column.name in table_def.unique
        max_length = table_def.max_lengths.get(
            name, _MAX_UNIQUE_TEXT_LENGTH if is_unique else None
        )
        if column.dataType != StringType() or max_length is None:
            sql_type = self._default_type(column.dataType)
        elif self._is_derby:
            # Derby measures length in UTF-16 code units (up to two per code point) and only
            # accepts Spark's null strings in CLOB columns.
            sql_type = f"{'VARCHAR' if is_unique else 'CLOB'}({2 * max_length})"
        else:
            sql_type = f"VARCHAR({max_length})"
        is_required = name in (*table_def.primary_key, *table_def.required)
        return f'"{name}" {sql_type}{" NOT NULL" if is_required else ""}'

    def _default_type(self, data_type: DataType) -> str:
        """Return the SQL type that Spark's JDBC writer would use for this database."""
        sql = self.spark._jvm.org.apache.spark.sql
        get_jdbc_type = sql.execution.datasources.jdbc.JdbcUtils.getJdbcType
        jvm_type = sql.types.DataType.fromJson(data_type.json())
        return get_jdbc_type(
            jvm_type, sql.jdbc.JdbcDialects.get(self.url)
        ).databaseTypeDefinition()

    def _ranges(self, table: str, key: str) -> list[str]:
        column = f'"{key}"'
        bounds = self._balanced_cuts(table, column) or [0]
        return [
            f"{column} < {bounds[0]}",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            ),
            f"{column} >= {bounds[-1]}",
            f"{column} IS NULL",
        ]

    def _balanced_cuts(self, table: str, column: str) -> list[int]:
        """Return balanced partition bounds; equal-width ranges are skewed when keys have gaps."""
        low, high = (
            self._value(f"SELECT {agg}({column}) FROM {table}")
            for agg in ("MIN", "MAX")
        )
        if low is None:
            return []
        bucket_width = (high - low) // _HISTOGRAM_BUCKETS + 1
        subquery = f"SELECT {column} AS k, FLOOR({column} / {bucket_width}) AS bucket FROM {table}"
        histogram = self._query(
            f"SELECT MIN(k) AS a, COUNT(*) AS b FROM ({subquery}) t "
            "WHERE k IS NOT NULL GROUP BY bucket"
        )
        rows_per_partition = (
            sum(row_count for _, row_count in histogram) / self.connections
        )
        bounds, cumulative_count = [], 0
        for min_key, row_count in sorted(histogram):
            if cumulative_count >= rows_per_partition * (len(bounds) + 1):
                bounds.append(min_key)
            cumulative_count += row_count
        return bounds

    @contextmanager
    def _landed(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a temporary landing table and yield the table's name.

        A retried task may write duplicates, so the load is repeated if the row counts differ.
        """
        with scratch_scope(self.spark):
            df = materialize(df)
            for _ in range(_MAX_ATTEMPTS):
                landing_table = f"landing_{uuid4().hex}"
                self._send(df.limit(0), landing_table)
                try:
                    self._send(df, landing_table)
                    if self._count(landing_table) == df.count():
                        yield landing_table
                        return
                finally:
                    self._execute(f"DROP TABLE {landing_table}")
        raise RuntimeError("the rows never arrived in the database exactly once")

    def _send(self, df: DataFrame, table: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, "append", self._properties())

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _value(self, statement: str) -> int | None:
        with self._connect() as connection:
            with closing(
                connection.createStatement().executeQuery(statement)
            ) as result:
                result.next()
                value = result.getLong(1)
                return None if result.wasNull() else value

    def _exists(self, table: str) -> bool:
        try:
            return self._value(f"SELECT COUNT(*) FROM {table} WHERE 1 = 0") == 0
        except Py4JJavaError:
            return False

    def _count(self, table: str) -> int:
        return self._value(f"SELECT COUNT(*) FROM {table}")

    def _query(self, statement: str) -> list:
        result = self.spark.read.jdbc(
            self.url, f"({statement}) q", properties=self._properties()
        )
        return result.collect()

    def _properties(self) -> dict[str, str]:
        return {**_BATCH_SIZE_OPTIONS, **self.options}

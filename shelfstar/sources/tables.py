"""Parquet tables with atomic writes.

Every write goes to a draft directory that is then renamed into place, so a failed job leaves the
table unchanged. Published files are immutable and never deleted. Each table supports one writer at
a time and requires a file system with atomic directory renames.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstar.sources import files

Check = Callable[[DataFrame], None]

_NUM_BUCKETS = 4096


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name.partition("=")[2])
        for name in files.list_names(spark, path, "version=")
    )


def _new_draft_path(path: str) -> str:
    return f"{path}/drafts/{uuid4().hex}"


def publish_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Write a draft with ``write_fn``, publish it as the next ``version=N`` and return its path."""
    draft_path = _new_draft_path(path)
    write_fn(draft_path)
    version_path = f"{path}/version={max(_versions(spark, path), default=0) + 1}"
    files.publish(spark, draft_path, version_path)
    return version_path


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*schema.names).to(schema.toNullable())


@dataclass(frozen=True)
class Table:
    """A versioned table whose current data is in ``path/version=N/batch=*`` for the highest N.

    An optional ``check`` validates the written draft and aborts the commit by raising.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(_versions(self.spark, self.path))

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        files.make_folder(self.spark, self._folder())
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the published rows, unaffected by later writes."""
        return self._scan(self._folder())

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows appended in the given batch."""
        return self._scan(self._batch_folder(batch))

    def batches(self) -> list[str]:
        """Return the batch names in the current version."""
        names = files.list_names(self.spark, self._folder(), "batch=")
        return [name.removeprefix("batch=") for name in names]

    def has_batch(self, batch: str) -> bool:
        """Return whether the given batch has been committed."""
        return files.exists(self.spark, self._batch_folder(batch))

    def write_draft(self, df: DataFrame, check: Check | None = None) -> str:
        """Write ``df`` to a draft directory that is hidden from readers and return its path."""
        draft_path = _new_draft_path(self.path)
        conform_to_schema(df, self.schema).write.parquet(draft_path)
        if check:
            check(self._scan(draft_path))
        return draft_path

    def append(
        self, df: DataFrame, batch: str | None = None, check: Check | None = None
    ) -> DataFrame:
        """Append ``df`` and return the stored rows. Idempotent for a named batch."""
        batch_path = self._batch_folder(batch or uuid4().hex)
        if not files.exists(self.spark, batch_path):
            files.publish(self.spark, self.write_draft(df, check), batch_path)
        return self._scan(batch_path)

    def read_draft(self, draft_path: str) -> DataFrame:
        """Read a draft written by :meth:`write_draft`."""
        return self._scan(draft_path)

    def publish(self, draft_path: str) -> None:
        """Commit a draft to the table as a new batch."""
        files.publish(self.spark, draft_path, self._batch_folder(uuid4().hex))

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows, unless the table has already been written to."""
        if not self.batches():
            self.append(df, "seed")

    def replace(
        self, df: DataFrame, check: Check | None = None, batch: str = "all"
    ) -> DataFrame:
        """Overwrite the table with a new version. ``df`` may be derived from this table."""
        draft_path = _new_draft_path(self.path)
        files.publish(
            self.spark, self.write_draft(df, check), f"{draft_path}/batch={batch}"
        )
        files.publish(self.spark, draft_path, self._folder(ahead=1))
        return self.read()

    def _folder(self, ahead: int = 0) -> str:
        return f"{self.path}/version={max(_versions(self.spark, self.path), default=0) + ahead}"

    def _batch_folder(self, batch: str) -> str:
        """Return the batch's existing path in any version, or else its path in the current one."""
        matches = files.glob_paths(self.spark, self.path, f"version=*/batch={batch}")
        return matches[-1] if matches else f"{self._folder()}/batch={batch}"

    def _scan(self, directory: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(files.literal(directory), recursiveFileLookup=True)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    return Table(df.sparkSession, path, df.schema).replace(df)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by an integer ``column``, with per-partition overwrites."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions in ``df``, plus those in ``partition_values`` even if empty."""

        def write_partitions(draft_path: str) -> None:
            conform_to_schema(df, self.schema).write.partitionBy(self.column).parquet(
                draft_path
            )
            for value in partition_values:
                files.make_folder(self.spark, f"{draft_path}/{self.column}={value}")

        publish_version(self.spark, self.path, write_partitions)

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        latest_paths = {}
        for version in _versions(self.spark, self.path):
            version_path = f"{self.path}/version={version}"
            for partition in files.list_names(
                self.spark, version_path, f"{self.column}="
            ):
                latest_paths[partition] = f"{version_path}/{partition}"
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(files.literal, latest_paths.values())).select(
            *self.schema.names
        )


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each write appends only the changed rows, and reads keep the highest revision of each key.
    The change log is compacted once it exceeds ``compact_after`` batches. Files are sorted by a
    hash bucket of the first key column, so a lookup of a few keys skips nearly all of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        metadata_schema = StructType.fromDDL(
            "revision long, deleted boolean, bucket int"
        )
        self._changes = Table(
            spark, path, StructType([*schema.fields, *metadata_schema])
        ).create()
        self.path, self._keys = path, keys
        first_key = F.col(keys[0]).cast(schema[keys[0]].dataType)
        self._bucket = F.pmod(F.hash(first_key), F.lit(_NUM_BUCKETS))
        self._compact_after = compact_after

    def upsert(
        self, df: DataFrame, revision: int, deleted: Column | None = None
    ) -> None:
        """Replace all stored rows for the keys in ``df``, or delete them where ``deleted`` is true.

        Retrying the last revision is idempotent. An older revision, e.g. from a stream that has
        lost its checkpoint, raises a ValueError instead of being silently ignored.
        """
        last_revision = self.last_revision()
        if last_revision is not None and revision < last_revision:
            raise ValueError(
                f"revision {revision} is older than the table's revision {last_revision}"
            )
        metadata_columns = {
            "revision": F.lit(revision),
            "deleted": F.lit(False) if deleted is None else deleted,
            "bucket": self._bucket,
        }
        self._changes.append(
            df.withColumns(metadata_columns).sortWithinPartitions("bucket"),
            str(revision),
        )
        if len(self._changes.batches()) > self._compact_after:
            compacted_df = self._current(self._changes.read()).orderBy(
                "bucket", *self._keys
            )
            self._changes.replace(compacted_df, batch=str(revision))

    def last_revision(self) -> int | None:
        """Return the highest committed revision, or None if there is none."""
        return max(map(int, self._changes.batches()), default=None)

    def next_revision(self) -> int:
        """Return the next revision number, for writers that do not track their own."""
        return max(map(int, self._changes.batches()), default=-1) + 1

    def read(
        self, among: DataFrame | None = None, recent: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally only those whose first key column is in ``among``.

        ``recent`` is a predicate pushed down to the file scan. If it matches a row, it must also
        match every later revision of that row.
        """
        changes_df = self._changes.read()
        if recent is not None:
            changes_df = changes_df.where(recent)
        if among is not None:
            keys_df = among.select(self._keys[0])
            buckets = [
                -1,
                *(row[0] for row in keys_df.select(self._bucket).distinct().collect()),
            ]
            pruned_df = changes_df.where(f"bucket IN ({', '.join(map(str, buckets))})")
            changes_df = pruned_df.join(
                keys_df.distinct(), keys_df.columns, "left_semi"
            )
        return self._current(changes_df).drop("revision", "deleted", "bucket")

    def _current(self, changes_df: DataFrame) -> DataFrame:
        revision_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("revision"))
        )
        return (
            changes_df.withColumn("_age", revision_rank)
            .where("_age = 1 AND NOT deleted")
            .drop("_age")
        )

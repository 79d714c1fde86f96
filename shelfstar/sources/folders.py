"""Distributed listing and reading of directories with many small files.

Spark's built-in file source keeps an entry for every file on the driver and skips empty files.
This module keeps the listing in a DataFrame instead. It supports any storage PyArrow can open:
local and mounted disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfstar.operators.constraints import union_all
from shelfstar.schemas import BOOLEAN, TIMESTAMP, TEXT, build_schema
from shelfstar.session import shuffle_partitions
from shelfstar.sources import files
from shelfstar.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = build_schema(path=TEXT, is_folder=BOOLEAN, modified_at=TIMESTAMP)


def get_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and the path within it."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``modified_at`` of each file under ``folder``.

    Paths are relative to ``folder`` and have a leading slash. Names that start with a dot or an
    underscore are skipped, as in Spark's readers.
    """
    uri = files.qualify_path(spark, folder)
    entry_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_arrow_filesystem(uri)
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (f"{parent}/{entry.base_name}", not entry.is_file, entry.mtime)
                for entry in filesystem.get_file_info(fs.FileSelector(root + parent))
                if not entry.base_name.startswith((".", "_"))
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(entry_schema))
            )

    listings = []
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        listings.append(
            materialize(pending_dirs.mapInArrow(list_entries, _ENTRY_SCHEMA))
        )
        pending_dirs = listings[-1].where("is_folder").select("path")
        if pending_dirs.isEmpty():
            return union_all(listings).where("NOT is_folder").drop("is_folder")
        pending_dirs = pending_dirs.repartition(shuffle_partitions(spark), "path")


def file_content(spark: SparkSession, folder: str, path: Column) -> Column:
    """Read the file at each ``path`` returned by :func:`list_files` into a binary column."""
    uri = files.qualify_path(spark, folder)

    def read_files(paths: pa.Array) -> pa.Array:
        filesystem, root = get_arrow_filesystem(uri)
        contents = []
        for relative_path in paths.to_pylist():
            with filesystem.open_input_file(root + relative_path) as file:
                contents.append(file.read())
        return pa.array(contents, pa.binary())

    return F.arrow_udf(read_files, "binary")(path)

"""Scratch directories and intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfstar.session import is_local_mode
from shelfstar.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary one if unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstar-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active :func:`scratch_scope` or else the checkpoint directory."""
    return f"{_active_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths under a new directory and delete it on exit.

    DataFrames that depend on data materialized inside the block cannot be used after it exits.
    """
    scope_dir = new_scratch_path(spark, "scratch")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        filesystem, hadoop_path = files.get_filesystem_and_path(spark, scope_dir)
        filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and return a DataFrame reading it.

    This truncates the lineage and survives executor loss. Later scans benefit from column pruning,
    and joins are planned using the table's actual size. The files are deleted when the active
    :func:`scratch_scope` exits, or when the application does if there is no scope.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if not _active_scope.get():
        filesystem, hadoop_path = files.get_filesystem_and_path(spark, path)
        filesystem.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)

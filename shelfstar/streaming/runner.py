"""Shared streaming utilities: micro-batch sinks and replay of a stored table as a stream."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfstar.sources import files
from shelfstar.sources.scratch import new_scratch_path, scratch_scope
from shelfstar.sources.tables import KeyedTable

REPLAY_BATCHES = 3
# Small row groups allow parallel reads even when a batch has only a few files.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


class StreamJob(Protocol):
    """A job that incrementally updates a stored result from a stream with the ``reads`` columns."""

    reads: Sequence[str]

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the stream writer without starting the query."""

    def read(self) -> DataFrame:
        """Return the current result."""


def foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_path: str | None = None,
) -> DataStreamWriter:
    """Call ``batch_fn`` with each micro-batch and its ID, then clean up its intermediate tables.

    Pass ``output_path`` if ``batch_fn`` relies on batch IDs for idempotency. IDs restart at zero
    with a new checkpoint, so the table rejects any checkpoint but the one that first wrote to it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if output_path:
            _claim_output(batch_df.sparkSession, output_path)
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def _claim_output(spark: SparkSession, output_path: str) -> None:
    query_marker = (
        f"stream={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
    )
    if files.list_names(spark, output_path, "stream=") not in ([], [query_marker]):
        raise ValueError(
            f"{output_path} was written under another checkpoint; restore that one"
        )
    files.make_folder(spark, f"{output_path}/{query_marker}")


def upsert_into(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert a streaming aggregation into ``table``, writing only the groups that changed."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_revision() == batch_id:
            # The rows are already stored, but the batch must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return foreach_batch(aggregated_df, upsert_batch, table.path).outputMode("update")


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from ``checkpoint_dir``, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    job: StreamJob, df: DataFrame, order_col: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream ``df`` through a new job in ranges of the numeric ``order_col``; return its result.

    The ranges are moved into the job's input directory one at a time. The query stops after each
    and resumes from its checkpoint for the next, as it would when run by a scheduler.
    """
    spark = df.sparkSession
    df = df.select(*dict.fromkeys([order_col, *job.reads]))
    boundaries = df.approxQuantile(
        order_col, [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((F.col(order_col) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    with scratch_scope(spark):
        replay_dir = new_scratch_path(spark, "replay")
        pending_dir = f"{replay_dir}/waiting"
        input_dir = f"{replay_dir}/inbox"
        batch_writer = df.withColumn("delivery", batch_index).write.partitionBy(
            "delivery"
        )
        batch_writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(pending_dir)
        for partition in (f"delivery={i}" for i in range(num_batches)):
            if files.exists(spark, f"{pending_dir}/{partition}"):
                files.publish(
                    spark, f"{pending_dir}/{partition}", f"{input_dir}/{partition}"
                )
                run_available_now(
                    job.writer(reader.parquet(input_dir)), f"{replay_dir}/progress"
                )
    return job.read()

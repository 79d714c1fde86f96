"""Streaming alerts for sharp price drops and outages of crawled hosts."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfstar.functions.urls import host_of
from shelfstar.operators.ordering import add_running_aggregates
from shelfstar.operators.picking import get_latest_rows
from shelfstar.plans.cleaning.records import parse_amount_columns
from shelfstar.plans.crawl.pages import is_successful_response
from shelfstar.schemas import DOUBLE, TIMESTAMP, INT, LONG, TEXT, build_schema
from shelfstar.sources.inputs import read_table
from shelfstar.sources.scratch import materialize, new_scratch_path
from shelfstar.sources.tables import KeyedTable, Table
from shelfstar.streaming.runner import foreach_batch, replay

ALERT_RATIO = 0.8
OUTAGE_GAP = timedelta(minutes=5)
THROTTLED_STATUS = 429

_ALERT_SCHEMA = build_schema(
    seq=LONG, book_url=TEXT, scraped_at=TIMESTAMP, price=DOUBLE, previous_price=DOUBLE
)
_LAST_PRICE_SCHEMA = build_schema(book_url=TEXT, scraped_at=TIMESTAMP, price=DOUBLE)
_FAILURE_SCHEMA = build_schema(
    fetch_id=LONG, host=TEXT, status=INT, fetched_at=TIMESTAMP
)
_OUTAGE_SCHEMA = build_schema(
    host=TEXT, started_at=TIMESTAMP, ended_at=TIMESTAMP, failures=LONG, throttled=LONG
)


class PriceDropAlertJob:
    """Emit an alert when an offer's price drops by 20% or more, processing in ``seq`` order.

    A record is accepted only if it was scraped later than all of the offer's earlier records, so
    late and duplicate records are ignored. It is compared with the most recently scraped of those
    records, found with a running maximum that avoids moving all of an offer's records to one task.
    """

    reads = ("seq", "book_url", "scraped_at", "price")

    def __init__(self, spark: SparkSession, output_dir: str):
        self.alerts = Table(
            spark, f"{output_dir}/price_drop_alerts", _ALERT_SCHEMA
        ).create()
        self.last_prices = KeyedTable(
            spark, f"{output_dir}/last_prices", _LAST_PRICE_SCHEMA, ["book_url"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = parse_amount_columns(stream_df, ["price"]).select(*self.reads)
        return foreach_batch(parsed_df, self._compare, self.alerts.path)

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _compare(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = materialize(batch_df.where(F.col("price") > 0))
        last_prices_df = self.last_prices.read(among=records_df.select("book_url"))
        # Break scraped_at ties so that the first arrival is the maximum: the stored price, which
        # has a null seq, or else the record with the lowest seq.
        observation = F.struct(
            "scraped_at", F.isnull("seq"), F.bitwise_not("seq"), "price"
        )
        history_df = add_running_aggregates(
            records_df.unionByName(last_prices_df, allowMissingColumns=True),
            ["book_url"],
            [F.asc_nulls_first("seq")],
            latest=(F.max, observation),
        )
        previous = F.col("latest_before")
        is_newer = previous.isNull() | (F.col("scraped_at") > previous["scraped_at"])
        newer_df = history_df.where(F.isnotnull("seq") & is_newer)
        accepted_df = materialize(
            newer_df.select(*self.reads, previous["price"].alias("previous_price"))
        )
        # Write alerts first, so a retried batch never derives them from prices it stored itself.
        price_drops_df = accepted_df.where(
            F.col("price") <= ALERT_RATIO * F.col("previous_price")
        )
        self.alerts.append(price_drops_df, str(batch_id))
        self.last_prices.upsert(
            get_latest_rows(accepted_df, ["book_url"], ["scraped_at"]), batch_id
        )


class FetchOutageJob:
    """Sessionize each host's failed requests into outages, using a five-minute inactivity gap.

    Past failures are kept in a time-sorted table instead of the state store, so late data is never
    dropped and each batch reads only the time ranges it covers. New failures are pre-aggregated
    into five-minute buckets, which caps each host at 288 rows per day regardless of failure volume,
    and are then merged with only the stored outages that they could extend or connect.
    """

    reads = ("fetch_id", "url", "status", "fetched_at")

    def __init__(self, spark: SparkSession, output_dir: str):
        self.failures = Table(spark, f"{output_dir}/failures", _FAILURE_SCHEMA).create()
        self.outages = KeyedTable(
            spark, f"{output_dir}/outages", _OUTAGE_SCHEMA, ["host", "started_at"]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        failures_df = stream_df.where(~is_successful_response()).withColumn(
            "host", host_of(F.col("url"))
        )
        return foreach_batch(
            failures_df.select(*_FAILURE_SCHEMA.names),
            self._add_failures,
            self.outages.path,
        )

    def read(self) -> DataFrame:
        return self.outages.read()

    def _add_failures(self, batch_df: DataFrame, batch_id: int) -> None:
        failures_df = materialize(batch_df.distinct())
        if not (time_ranges := _get_daily_failure_ranges(failures_df)):
            return
        fetched_at = F.col("fetched_at")
        existing_df = self.failures.read().where(
            reduce(or_, (fetched_at.between(*bounds) for bounds in time_ranges))
        )
        new_df = failures_df.join(
            existing_df, "fetch_id", "left_anti"
        ).sortWithinPartitions(fetched_at)
        intervals_df = self.failures.append(new_df, str(batch_id)).select(
            "host",
            fetched_at,
            fetched_at,
            F.lit(1),
            (F.col("status") == THROTTLED_STATUS).cast("int"),
        )
        time_bucket = F.floor(F.unix_seconds("started_at") / OUTAGE_GAP.total_seconds())
        buckets_df = _aggregate_outages(
            intervals_df.toDF(*_OUTAGE_SCHEMA.names), time_bucket
        ).withColumn("is_new", F.lit(True))

        stored_df = self.outages.read(
            buckets_df, recent=F.col("ended_at") >= time_ranges[0][0] - OUTAGE_GAP
        )
        sessions_df = materialize(
            _sessionize_failures(
                buckets_df.union(stored_df.withColumn("is_new", F.lit(False)))
            )
        )
        outage_window = Window.partitionBy("host", "outage")
        # An outage merged into an earlier one gets a tombstone with the merged outage's end time.
        is_superseded = ~F.col("is_new") & (
            F.col("started_at") > F.min("started_at").over(outage_window)
        )
        flagged_df = sessions_df.withColumns(
            {"gone": is_superseded, "ended_at": F.max("ended_at").over(outage_window)}
        )
        merged_df = _aggregate_outages(sessions_df, F.col("outage")).withColumn(
            "gone", F.lit(False)
        )
        changes_df = merged_df.union(
            flagged_df.where("gone").select(*merged_df.columns)
        )
        self.outages.upsert(changes_df, batch_id, deleted=F.col("gone"))


def _get_daily_failure_ranges(
    failures_df: DataFrame,
) -> list[tuple[datetime, datetime]]:
    """Return the first and last failure time of each day with failures, in chronological order."""
    daily_df = failures_df.groupBy(F.to_date("fetched_at")).agg(
        F.min("fetched_at"), F.max("fetched_at")
    )
    _, start_times, end_times = daily_df.toArrow().to_pydict().values()
    return sorted(zip(start_times, end_times, strict=True))


def _sessionize_failures(intervals_df: DataFrame) -> DataFrame:
    """Assign each interval a per-host ``outage`` ID and keep the outages with a new interval."""
    host_window = Window.partitionBy("host").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    flagged_df = intervals_df.withColumn(
        "opens", gap_micros > OUTAGE_GAP // timedelta(microseconds=1)
    )
    sessions_df = flagged_df.withColumn("outage", F.count_if("opens").over(host_window))
    has_new_interval = F.bool_or("is_new").over(Window.partitionBy("host", "outage"))
    return sessions_df.withColumn("changed", has_new_interval).where("changed")


def _aggregate_outages(intervals_df: DataFrame, group_key: Column) -> DataFrame:
    totals_df = intervals_df.groupBy("host", group_key).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
        F.sum("throttled").alias("throttled"),
    )
    return totals_df.select(*_OUTAGE_SCHEMA.names)


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw records as a stream, emitting an alert for each sharp price drop."""
    job = PriceDropAlertJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "book_records"), "seq")


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetch log as a stream, grouping failed requests into outages per host."""
    job = FetchOutageJob(spark, new_scratch_path(spark, "stream"))
    return replay(job, read_table(spark, data_dir, "crawl_pages"), "fetch_id")

"""Tests that streaming jobs handle out-of-order rows and replayed micro-batches correctly."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from shelfstar.schemas import TABLES
from shelfstar.sources.inputs import read_table
from shelfstar.streaming import alerts, loads, sql, summaries
from shelfstar.streaming.extraction import RecordExtractionJob
from shelfstar.streaming.runner import run_available_now
from tests.support.compare import assert_same_rows, query
from tests.support.plain_crawl import ReferenceCrawl
from tests.support.rows import (
    make_timestamp,
    card,
    detail,
    make_fetch,
    listing,
    read_rows,
    make_raw_record,
    write_tables,
)


class MicroBatchFeeder:
    """Feeds one table's rows to a streaming job in micro-batches, restarting the job for each."""

    def __init__(self, spark, base_dir, name, job_factory):
        self.spark = spark
        self.folder = base_dir
        self.name = name
        self.make_job = job_factory
        self.batches = 0

    def deliver(self, rows):
        batch_dir = self.folder / "inbox" / str(self.batches)
        batch_dir.mkdir(parents=True)
        write_tables(batch_dir, **{self.name: rows})
        self.batches += 1
        return self._run()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a failure between its write and checkpoint commit."""
        for name in (f"{self.batches - 1}", f".{self.batches - 1}.crc"):
            (self.folder / "progress" / "commits" / name).unlink()
        return self._run()

    def deliver_in_thirds(self, rows):
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.deliver(rows[batch_size:-batch_size])
        self.repeat_last_batch()
        return self.deliver(rows[-batch_size:])

    def start_afresh(self):
        """Restart the job with a new checkpoint directory, simulating checkpoint loss."""
        return self._run("new progress")

    def _run(self, checkpoint="progress"):
        job = self.make_job(self.spark, f"{self.folder}/output")
        reader = self.spark.readStream.schema(TABLES[self.name])
        stream_df = reader.parquet(f"{self.folder}/inbox/*/{self.name}.parquet")
        run_available_now(job.writer(stream_df), f"{self.folder}/{checkpoint}")
        return job.read()


def read_shuffled_rows(data_dir, name):
    rows = read_rows(data_dir, name)
    return Random(1).sample(rows, len(rows))


@pytest.mark.parametrize(
    ("job", "name", "statement", "open_columns"),
    [
        (summaries.CategoryMeansJob, "book_records", sql.STREAM_CATEGORY_MEANS, []),
        (summaries.HourlyQualityJob, "book_records", sql.STREAM_HOURLY_QUALITY, []),
        (summaries.LatestOffersJob, "book_records", sql.STREAM_LATEST_OFFERS, []),
        (
            loads.RecordDeduplicationJob,
            "book_records",
            sql.STREAM_DEDUP_RECORDS,
            ["seq"],
        ),
        (
            loads.WarehouseLoadJob,
            "raw_books",
            sql.STREAM_WAREHOUSE_LOAD,
            ["books_details_id"],
        ),
        (alerts.FetchOutageJob, "crawl_pages", sql.STREAM_FETCH_OUTAGES, []),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, job, name, statement, open_columns
):
    result_df = MicroBatchFeeder(spark, tmp_path, name, job).deliver_in_thirds(
        read_shuffled_rows(awkward_dir, name)
    )
    expected = [
        {column: value for column, value in row.items() if column not in open_columns}
        for row in query(awkward_dir, statement)
    ]
    assert_same_rows(result_df.drop(*open_columns), expected)


def test_records_with_title_are_staged_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    job = loads.RecordCleaningJob(
        spark, f"{tmp_path}/output", read_table(spark, awkward_dir, "raw_books")
    )
    records = read_shuffled_rows(awkward_dir, "book_records")
    result_df = MicroBatchFeeder(
        spark, tmp_path, "book_records", lambda *_: job
    ).deliver_in_thirds(records)
    assert_same_rows(result_df, query(awkward_dir, sql.STREAM_CLEAN_TO_STAGING))
    processed_df = result_df.select("seq").union(job.quarantine.read().select("seq"))
    assert_same_rows(
        processed_df,
        [{"seq": row["seq"]} for row in records if row["title"] is not None],
    )


def test_replayed_batch_does_not_duplicate_alerts(spark, awkward_dir, tmp_path):
    records = sorted(read_rows(awkward_dir, "book_records"), key=lambda row: row["seq"])
    feeder = MicroBatchFeeder(spark, tmp_path, "book_records", alerts.PriceDropAlertJob)
    result_df = feeder.deliver_in_thirds(records)
    assert_same_rows(result_df, query(awkward_dir, sql.STREAM_PRICE_DROP_ALERTS))


def test_listing_and_detail_pages_join_in_any_arrival_order(
    spark, awkward_dir, tmp_path
):
    fetches = read_shuffled_rows(awkward_dir, "crawl_pages")
    result_df = MicroBatchFeeder(
        spark, tmp_path, "crawl_pages", RecordExtractionJob
    ).deliver_in_thirds(fetches)
    columns = result_df.columns
    expected = ReferenceCrawl(fetches).unpaginated_records()
    assert_same_rows(
        result_df, [{name: row[name] for name in columns} for row in expected]
    )


def test_newer_responses_update_and_delete_records(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, "crawl_pages", RecordExtractionJob)

    def feed_and_get_upcs(*fetches):
        return [row.upc for row in feeder.deliver(list(fetches)).collect()]

    two_card_listing = make_fetch(6, "page-1.html", listing(card("a"), card("a")))
    assert (
        feed_and_get_upcs(make_fetch(5, "a", detail("old")), two_card_listing)
        == ["old"] * 2
    )
    assert feed_and_get_upcs(make_fetch(7, "a", None, status=500)) == ["old"] * 2
    assert (
        feed_and_get_upcs(
            make_fetch(8, "a", detail("new")), make_fetch(1, "page-1.html", "")
        )
        == ["new"] * 2
    )
    assert feed_and_get_upcs(make_fetch(9, "page-1.html", listing(card("a")))) == [
        "new"
    ]
    assert feed_and_get_upcs(make_fetch(10, "a", detail(crumbs=""))) == []


def test_late_arriving_failure_merges_two_outages(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, "crawl_pages", alerts.FetchOutageJob)

    def feed_and_get_failure_counts(*minutes):
        failures = [
            make_fetch(m, "a", None, status=429, fetched_at=make_timestamp(minutes=m))
            for m in minutes
        ]
        return [row.failures for row in feeder.deliver(failures).collect()]

    assert feed_and_get_failure_counts(0, 10) == [1, 1]
    assert feed_and_get_failure_counts(5, 10) == [3]
    assert sorted(feed_and_get_failure_counts(5000, 14)) == [1, 4]
    assert sorted(feed_and_get_failure_counts(-5, 5000)) == [1, 5]


def test_restart_fails_after_checkpoint_loss(spark, tmp_path):
    feeder = MicroBatchFeeder(
        spark, tmp_path, "book_records", loads.RecordDeduplicationJob
    )
    feeder.deliver([make_raw_record(1)])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feeder.start_afresh()

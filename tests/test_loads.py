"""Tests for the stored table state after loads, including failed loads and reruns."""

from contextlib import contextmanager
from decimal import Decimal

import pytest

from shelfstar.operators.constraints import ConstraintViolation
from shelfstar.plans.cleaning.records import CleaningReport
from shelfstar.plans.end_to_end import RunReport, load_crawl, run_catalogue
from shelfstar.plans.offers.history import OfferHistory
from shelfstar.plans.staging.load import Staging, StagingReport
from shelfstar.plans.warehouse import load, maintenance
from shelfstar.plans.warehouse.star import DETAILS, FACT_TABLE, Warehouse
from shelfstar.plans.warehouse.withdrawal import get_archive_table, withdraw_facts
from shelfstar.sources import files
from tests.support.rows import (
    make_timestamp,
    card,
    detail,
    make_fetch,
    listing,
    make_raw_record,
    staged,
    table,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def sizes(warehouse):
    return warehouse.read(DETAILS.table).count(), warehouse.read(FACT_TABLE).count()


@contextmanager
def stopping_at(path_part):
    """Fail any publish to a path containing ``path_part`` and assert that the block raises."""
    original_publish = files.publish

    def publish_or_fail(session, temp_path, target_path):
        if path_part in target_path:
            raise OSError("stopped")
        original_publish(session, temp_path, target_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish", publish_or_fail)
        yield


def test_staging_load_is_atomic_and_idempotent(spark, tmp_path):
    rows = [
        make_raw_record(1),
        make_raw_record(2, title="x" * 256),
        make_raw_record(3, tax="£1e8", price_incl_tax="£1e8"),
    ]
    records_df = table(spark, "book_records", rows)
    with stopping_at("/raw_books/"):
        Staging(spark, str(tmp_path)).load_raw(records_df, make_timestamp())

    staging = Staging(spark, str(tmp_path))
    assert staging.table.read().isEmpty()
    assert staging.load_raw(records_df, make_timestamp()) == StagingReport(
        staged=1, refused=2
    )
    assert staging.load_raw(records_df, make_timestamp()) is None
    assert staging.table.read().select("id", "title").collect() == [(1, "Title 1")]
    reasons = staging.quarantine.read().select("seq", "reason").collect()
    assert sorted(reasons) == [(2, "title_too_long"), (3, "price_too_large")]


def test_compaction_deduplicates_facts_from_repeated_plain_loads(spark, warehouse):
    row_counts = []
    for num_loads in (1, 2, 3):
        rows = [staged(row_id, title="Same", upc="same") for row_id in range(num_loads)]
        load.plain_load(warehouse, table(spark, "raw_books", rows), make_timestamp())
        row_counts.append(sizes(warehouse))
    assert row_counts == [(1, 1), (3, 7), (6, 25)]

    assert (
        sum(row.merged_facts for row in maintenance.compact(warehouse).collect()) == 25
    )
    assert sizes(warehouse) == (1, 3)


def test_merge_inserts_only_new_rows_and_rerun_writes_nothing(
    spark, warehouse, tmp_path
):
    first_batch = [staged(10, rating=5), staged(11, rating=2), staged(12, upc=None)]
    second_batch = [staged(1, title="Title 12", upc=None), staged(2, rating=0)]
    load.merge_load(warehouse, table(spark, "raw_books", first_batch), make_timestamp())
    existing_details = set(warehouse.read(DETAILS.table).collect())

    load.merge_load(
        warehouse,
        table(spark, "raw_books", first_batch + second_batch),
        make_timestamp(days=7),
    )
    assert sizes(warehouse) == (4, 5)
    assert existing_details < set(warehouse.read(DETAILS.table).collect())
    assert sorted(warehouse.read("rating_info").collect()) == [
        (1, 2),
        (2, 3),
        (3, 5),
        (4, 0),
    ]
    fact_ids = dict(warehouse.read(FACT_TABLE).select("staging_id", "id").collect())
    assert fact_ids == {10: 1, 11: 2, 12: 3, 1: 4, 2: 5}

    stored_files = set(tmp_path.rglob("*"))
    load.merge_load(
        warehouse,
        table(spark, "raw_books", first_batch + second_batch),
        make_timestamp(days=14),
    )
    assert set(tmp_path.rglob("*")) == stored_files


def test_merge_into_large_warehouse_matches_rows_via_prefilter(
    spark, warehouse, as_if_large
):
    for rows in (
        [staged(1), staged(2, upc=None)],
        [staged(3, title="Title 2", upc=None)],
    ):
        load.merge_load(warehouse, table(spark, "raw_books", rows), make_timestamp())
    assert sizes(warehouse) == (2, 3)


def test_warehouse_copy_skips_already_loaded_rows(spark, warehouse):
    staging_df = table(spark, "raw_books", [staged(1), staged(2)])
    Staging(spark, warehouse.folder).table.seed(staging_df)
    load.merge_load(warehouse, staging_df.where("id = 1"), make_timestamp())
    warehouse_copy = Warehouse(spark, f"{warehouse.folder}/copy")
    load.merge_warehouse(spark, warehouse.folder, warehouse_copy.folder)
    assert sizes(warehouse_copy) == (2, 2)


def test_constraint_violation_writes_no_details_or_facts(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="not_null"):
        load.merge_load(
            warehouse,
            table(spark, "raw_books", [staged(1, title=None)]),
            make_timestamp(),
        )
    assert sizes(warehouse) == (0, 0)


def test_refresh_details_is_idempotent(spark, warehouse):
    load.merge_load(
        warehouse, table(spark, "raw_books", [staged(1), staged(2)]), make_timestamp()
    )
    updates_df = table(spark, "raw_books", [staged(1, no_of_reviews=9), staged(3)])
    for expected in (["updated", "unchanged", "inserted"], ["unchanged"] * 3):
        refreshed_df = maintenance.refresh_details(warehouse, updates_df)
        assert [row.action for row in refreshed_df.orderBy("id").collect()] == expected


@pytest.mark.parametrize("run", [load.merge_load, load.plain_load])
def test_surrogate_keys_stay_contiguous_despite_staging_id_gaps(spark, warehouse, run):
    for ids in ([1, 2**62 + 5], [2, 2**62 + 9]):
        run(
            warehouse,
            table(spark, "raw_books", list(map(staged, ids))),
            make_timestamp(),
        )
    for name in (DETAILS.table, FACT_TABLE):
        assert sorted(row.id for row in warehouse.read(name).collect()) == [1, 2, 3, 4]


def test_failed_withdrawal_resumes_without_data_loss(spark, warehouse, tmp_path):
    load.merge_load(warehouse, table(spark, "raw_books", [staged(1)]), make_timestamp())
    bad_batch = [staged(2), staged(3, title="Title 1", upc="code1")]
    load.merge_load(
        warehouse, table(spark, "raw_books", bad_batch), make_timestamp(days=7)
    )
    with stopping_at(f"{tmp_path}/books_details/"):
        withdraw_facts(warehouse, make_timestamp(days=7), make_timestamp(days=8))
    assert sizes(warehouse) == (2, 1)

    withdraw_facts(warehouse, make_timestamp(days=7), make_timestamp(days=8))
    archived_counts = [
        get_archive_table(warehouse, name).read().count()
        for name in (DETAILS.table, FACT_TABLE)
    ]
    assert (sizes(warehouse), archived_counts) == ((1, 1), [1, 2])
    stored_files = set(tmp_path.rglob("*"))
    withdraw_facts(warehouse, make_timestamp(days=7), make_timestamp(days=8))
    assert set(tmp_path.rglob("*")) == stored_files


def test_history_handles_duplicate_and_late_arriving_rows(spark, tmp_path):
    history = OfferHistory(spark, str(tmp_path))
    for offer, day, price in [(1, 1, 5), (1, 15, 6), (1, 15, 6), (2, 15, 9), (1, 8, 6)]:
        row = staged(offer, created_at=make_timestamp(days=day), price=Decimal(price))
        history.extend(table(spark, "raw_books", [row]))
    versions_df = history.read().orderBy("book_url", "version")
    expected = [(5, 1, False), (6, 2, True), (9, 1, True)]
    assert (
        versions_df.select("price", "observations", "is_current").collect() == expected
    )


def test_incremental_run_is_idempotent(spark, warehouse):
    cards = [card("a"), card("a"), card("b"), card("missing")]
    pages = [
        make_fetch(1, "page-1.html", listing(*cards)),
        make_fetch(2, "a", detail()),
        make_fetch(3, "b", detail()),
    ]
    expected = RunReport(3, 1, CleaningReport(2, 0, 0), StagingReport(2, 0))
    for _ in range(2):
        assert (
            run_catalogue(
                table(spark, "crawl_pages", pages), warehouse.folder, make_timestamp()
            )
            == expected
        )
        assert sizes(warehouse) == (1, 2)
    pages.append(make_fetch(4, "missing", detail("late")))
    with pytest.raises(ValueError, match="other pages"):
        run_catalogue(
            table(spark, "crawl_pages", pages), warehouse.folder, make_timestamp()
        )


def test_incremental_crawl_loads_one_fact_per_product(spark, tmp_path):
    pages = [
        make_fetch(1, "page-1.html", listing(card("a"), card("b"))),
        make_fetch(5, "a", detail("A")),
    ]

    def load_and_get_upcs(*new_pages):
        pages.extend(new_pages)
        facts_df = load_crawl(
            spark, write_tables(tmp_path, crawl_pages=pages), f"{tmp_path}/out"
        )
        return sorted(row.upc for row in facts_df.collect())

    with stopping_at("/raw_books/"):
        load_and_get_upcs()
    assert load_and_get_upcs(make_fetch(3, "b", detail("B"))) == ["A", "B"]
    assert load_and_get_upcs(make_fetch(9, "c", None, status=404)) == ["A", "B"]
    rejects_df = spark.read.parquet(f"{tmp_path}/out/rejected_cards/version=0")
    assert rejects_df.select("position", "reason").collect() == [(2, "no_detail_page")]

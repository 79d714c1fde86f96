"""Tests that every job with an exact result matches a non-Spark reference implementation.

The reference is the job's SQL run in DuckDB, or plain Python for jobs that parse HTML. On tables
this small, Spark planning and scheduling dominate the runtime, so jobs are checked concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from shelfstar.cli import find_jobs
from shelfstar.plans.cleaning import sql as cleaning_sql
from shelfstar.plans.crawl import sql as crawl_sql
from shelfstar.plans.offers import sql as offers_sql
from shelfstar.plans.products import sql as products_sql
from shelfstar.plans.staging import sql as staging_sql
from shelfstar.plans.warehouse import load_sql, report_sql
from shelfstar.streaming import sql as streaming_sql
from tests.support.compare import assert_same_rows, query
from tests.support.plain_crawl import ReferenceCrawl
from tests.support.rows import read_rows, write_tables
from tests.support.settings import DATASET_NAMES, large_input_settings

JOBS = find_jobs()
SQL_MODULES = (
    crawl_sql,
    cleaning_sql,
    staging_sql,
    load_sql,
    report_sql,
    offers_sql,
    products_sql,
    streaming_sql,
)
# Each job's reference SQL is the constant with the job's name in upper case.
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in JOBS
    if hasattr(module, name.upper())
}
PYTHON_REFERENCES = {
    "extract_records": ReferenceCrawl.records,
    "extraction_rejects": ReferenceCrawl.rejects,
    "stream_extract_records": ReferenceCrawl.unpaginated_records,
    "listing_cards": ReferenceCrawl.sound_cards,
    "crawl_cutoff": ReferenceCrawl.cutoffs,
    "detail_fields": ReferenceCrawl.sound_detail_pages,
    "detail_attributes": ReferenceCrawl.attributes,
    "recrawl_changes": ReferenceCrawl.recrawl_changes,
    "markup_drift": ReferenceCrawl.drift,
    "crawl_error_report": ReferenceCrawl.errors,
    "page_click_depth": ReferenceCrawl.click_depths,
    "card_inventory": ReferenceCrawl.cards,
    "card_attributes": ReferenceCrawl.cards,
    "card_texts": ReferenceCrawl.cards,
    "card_ratings": ReferenceCrawl.cards,
    "card_links": ReferenceCrawl.cards,
    "walked_listings": ReferenceCrawl.walked_listings,
    "page_categories": ReferenceCrawl.detail_pages,
    "page_descriptions": ReferenceCrawl.detail_pages,
    "attribute_columns": ReferenceCrawl.attribute_columns,
    "page_quantities": ReferenceCrawl.quantities,
    "page_review_counts": ReferenceCrawl.review_counts,
    "cards_with_details": ReferenceCrawl.unpaginated_records,
    "unnumbered_records": ReferenceCrawl.records,
}
FULL_LOAD_JOBS = ("run_end_to_end", "build_warehouse")
CRAWL_TO_WAREHOUSE_JOBS = ("run_end_to_end", "load_crawl")
COMPOSITE_JOB_SQL = dict.fromkeys(
    FULL_LOAD_JOBS, load_sql.FACTS_OF_PLAIN_LOAD_WITHOUT_IDS
) | {"load_crawl": load_sql.MERGE_WAREHOUSE}


def check_job(spark, name, data_dir, staged_crawl_dir):
    result_df = JOBS[name](spark, data_dir)
    if name in PYTHON_REFERENCES:
        rows = PYTHON_REFERENCES[name](
            ReferenceCrawl(read_rows(data_dir, "crawl_pages"))
        )
        columns = result_df.columns
        expected = [{column: row[column] for column in columns} for row in rows]
    else:
        input_dir = staged_crawl_dir if name in CRAWL_TO_WAREHOUSE_JOBS else data_dir
        expected = query(input_dir, (REFERENCE_SQL | COMPOSITE_JOB_SQL)[name])
    if name in FULL_LOAD_JOBS:
        assert result_df.select("id").dropna().distinct().count() == len(expected)
        result_df = result_df.drop("id")
    assert_same_rows(result_df, expected)


def stage_crawl(data_dir, output_dir):
    """Write tables with the crawl loaded into staging, extracted in Python and cleaned in SQL."""
    records = ReferenceCrawl(read_rows(data_dir, "crawl_pages")).records()
    staging_rows = query(
        write_tables(output_dir, book_records=records), staging_sql.FIRST_LOAD
    )
    return write_tables(output_dir, raw_books=staging_rows)


@pytest.fixture(scope="module", params=DATASET_NAMES)
def checks(request, spark, tmp_path_factory):
    """Submit a check for each selected job on one dataset and yield the futures by job name."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    input_dirs = (data_dir, stage_crawl(data_dir, tmp_path_factory.mktemp("staged")))
    test_params = [
        test.callspec.params
        for test in request.session.items
        if test.parent is request.node
    ]
    job_names = [
        params["name"] for params in test_params if params["checks"] == request.param
    ]
    settings = (
        large_input_settings(spark) if request.param == "awkward" else nullcontext()
    )
    with settings, ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(check_job, spark, name, *input_dirs) for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [*COMPOSITE_JOB_SQL, *REFERENCE_SQL, *PYTHON_REFERENCES]
)
def test_job_matches_reference_implementation(checks, name):
    checks[name].result()

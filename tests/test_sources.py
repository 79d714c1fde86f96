"""Tests for stored tables, scratch directories, file imports, SQL scripts and databases."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfstar.plans.cleaning.records import clean_records
from shelfstar.plans.crawl.details import detail_fields
from shelfstar.plans.imports import import_page_files, import_record_files
from shelfstar.plans.warehouse.access import adhoc_warehouse_sql
from shelfstar.schemas import LONG, TEXT, build_schema
from shelfstar.sources import scratch
from shelfstar.sources.inputs import read_table
from shelfstar.sources.jdbc import Database
from shelfstar.sources.page_files import page_file_name
from shelfstar.sources.record_lines import parse_record_lines
from shelfstar.sources.sql_script import split_statements
from shelfstar.sources.tables import KeyedTable, Table
from tests.support.compare import assert_same_rows, query
from tests.support.rows import (
    CATALOGUE_URL,
    SHOP_URL,
    detail,
    make_fetch,
    create_df,
    table,
)


@pytest.fixture
def numbers(spark, tmp_path):
    return Table(
        spark, f"{tmp_path}/some [odd] folder/numbers", build_schema(id=LONG)
    ).create()


def ids(df):
    return sorted(row.id for row in df.collect())


def test_named_batch_append_is_idempotent_even_after_replace(spark, numbers):
    numbers.append(spark.range(2), "first")
    numbers.append(spark.range(9), "first")
    previous_df = numbers.read()
    numbers.replace(previous_df.withColumn("id", F.col("id") + 10))
    numbers.append(spark.range(9), "first")
    assert (ids(previous_df), ids(numbers.read())) == ([0, 1], [10, 11])


@pytest.mark.parametrize("change", [Table.append, Table.replace])
def test_failed_or_rejected_write_leaves_table_unchanged(spark, numbers, change):
    def reject_write(df):
        raise ValueError(f"refused {df.count()} rows")

    numbers.append(spark.range(2))
    fail_on_last_row = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(PySparkException, match="lost"):
        change(
            numbers,
            spark.range(100, numPartitions=20).withColumn("id", fail_on_last_row),
        )
    with pytest.raises(ValueError, match="refused 5 rows"):
        change(numbers, spark.range(5), check=reject_write)
    assert ids(numbers.read()) == [0, 1]


def test_keyed_table_compaction_preserves_rows(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), build_schema(id=LONG, name=TEXT), ["id"], compact_after=2
    )
    changes = [
        {1: "a", 2: "b"},
        {1: "c", 3: "d"},
        {2: None},
        {4: "e", 3: None},
        {2: "f"},
    ]
    expected = {}
    for revision, change in enumerate(changes):
        updates_df = create_df(spark, "id bigint, name string", list(change.items()))
        keyed_table.upsert(updates_df, revision, deleted=F.isnull("name"))
        keyed_table.upsert(updates_df, revision, deleted=F.isnull("name"))
        expected = {key: name for key, name in (expected | change).items() if name}
        assert sorted(keyed_table.read().collect()) == sorted(expected.items())
        assert keyed_table.last_revision() == revision
    with pytest.raises(ValueError, match="older"):
        keyed_table.upsert(updates_df, 0)


def test_keyed_table_lookup_avoids_full_scan(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    keyed_table = KeyedTable(session, str(tmp_path), build_schema(id=LONG), ["id"])
    keyed_table.upsert(session.range(600_000, numPartitions=1), 0)
    matched_df = keyed_table.read(among=session.range(2))
    assert ids(matched_df) == [0, 1]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 60_000


def test_scratch_scope_removes_only_its_own_directories(spark):
    checkpoint_dir = Path(scratch.get_checkpoint_dir(spark))
    outer_df = scratch.materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch.scratch_scope(spark):
        assert scratch.materialize(outer_df).count() == 3
        assert set(checkpoint_dir.iterdir()) > existing_paths
    assert set(checkpoint_dir.iterdir()) == existing_paths
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "/mounted/everywhere"
    assert scratch.new_scratch_path(cluster_session, "step").startswith(
        "/mounted/everywhere/"
    )
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.in_process(cluster_session)


def test_record_lines_reject_malformed_json_and_non_string_text_fields(spark):
    cases = {
        ' {"title": "a", "Title": 1, "extra": [1], "_seal": "x"} ': "ok",
        '{"title": 1, "title": "a"}': "ok",
        '{"title": 5}': "wrong_type",
        '{"tax": ["a"]}': "wrong_type",
        '{"upc": false}': "wrong_type",
        '{"title": "a"} more': "malformed",
        '{"title": "a"}{"title": "b"}': "malformed",
        '{"title": "a"}, {"title": "b"}': "malformed",
        '{"title": "a"}]': "malformed",
        '{"title": "a",}': "malformed",
        '{"title": "a': "malformed",
        "{'title': 'a'}": "malformed",
        '{"extra": NaN}': "malformed",
        '[{"title": "a"}]': "malformed",
        "null": "malformed",
    }
    lines_df = create_df(
        spark, "line string", [(line,) for line in [*cases, None, "", "  "]]
    )
    expected = [
        (
            {"outcome": outcome, "bad_line": None, "title": "a"}
            if outcome == "ok"
            else {"outcome": outcome, "bad_line": line, "title": None}
        )
        for line, outcome in cases.items()
    ]
    assert_same_rows(
        parse_record_lines(lines_df).select("outcome", "bad_line", "title"), expected
    )


def test_record_import_coerces_counts_to_integers(spark, tmp_path):
    cases = {
        "7": (7, 7),
        '" -7 "': (-7, -7),
        "3.0": (3, 0),
        '"-2.9"': (-2, 0),
        "1e2": (100, 0),
        "2147483647.5": (2147483647, 0),
        "2147483648": (0, 0),
        '"9 left"': (0, 0),
        "true": (0, 0),
        "[1]": (0, 0),
        "null": (0, 0),
    }
    lines = [
        f'{{"title": {json.dumps(count)}, "available_quantity": {count}, "no_of_reviews": {count}}}'
        for count in cases
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.jsonl").write_text("\r\n".join(lines))
    records = import_record_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert {
        row.title: (row.available_quantity, row.no_of_reviews) for row in records
    } == cases
    assert clean_records(spark, f"{tmp_path}/out").count() == len(cases)


def test_page_files_round_trip_for_any_url(spark, tmp_path):
    paths = [
        "a/index.html",
        "é ?q=1+2%20*#",
        "." * 700,
        "_" * 400,
        "/run-9/1-2-3-x.html",
    ]
    pages = [
        make_fetch(number, path, f"<p>£{number}\r\n")
        for number, path in enumerate(paths, -1)
    ]
    pages += [make_fetch(20, "empty", ""), make_fetch(21, "failed", None, status=503)]
    page_files = (
        table(spark, "crawl_pages", pages).select(page_file_name(), "html").collect()
    )
    for name, html in [*page_files, ("stray.html", "<p>"), ("notes.txt", "not a page")]:
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes((html or "").encode())
    assert_same_rows(
        import_page_files(spark, f"{tmp_path}/in", f"{tmp_path}/out"), pages
    )
    misnamed_df = Table(
        spark, f"{tmp_path}/out/misnamed_files", build_schema(path=TEXT)
    ).read()
    assert [Path(row.path).name for row in misnamed_df.collect()] == ["stray.html"]


def test_extracts_fields_from_imported_site_mirror(spark, tmp_path):
    page_path = tmp_path / "my site" / "catalogue" / "a b%20é" / "index.html"
    page_path.parent.mkdir(parents=True)
    page_path.write_bytes(detail().encode())
    import_page_files(
        spark, f"{tmp_path}/my site/", f"{tmp_path}/out", base_url=SHOP_URL, run_id=7
    )
    fields_df = detail_fields(spark, f"{tmp_path}/out").select("run_id", "url", "upc")
    assert fields_df.collect() == [(7, f"{CATALOGUE_URL}a b%20é/index.html", "U17")]


def test_page_imports_are_incremental_and_idempotent(spark, tmp_path):
    def import_and_get_urls(name):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / f"{name}.html").open("a").close()
        pages_df = import_page_files(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out", base_url=SHOP_URL
        )
        return sorted(row.url.removeprefix(SHOP_URL) for row in pages_df.collect())

    assert import_and_get_urls("a") == ["a.html"]
    assert import_and_get_urls("b") == import_and_get_urls("a") == ["a.html", "b.html"]


def test_record_imports_are_incremental_and_reject_modified_files(spark, tmp_path):
    def import_and_get_titles(name, title, **options):
        (tmp_path / name).mkdir(exist_ok=True)
        (tmp_path / name / "export.jsonl").write_text(
            f'{{"title": "{title}"}}\nbad line'
        )
        lines_df = import_record_files(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out", **options
        )
        records_df = read_table(spark, f"{tmp_path}/out", "book_records").select(
            "seq", "title"
        )
        assert lines_df.count() == 2 * records_df.count()
        return dict(records_df.collect())

    assert import_and_get_titles("a", "A") == {1: "A"}
    assert (
        import_and_get_titles("b", "B")
        == import_and_get_titles("a", "A")
        == {1: "A", 2: "B"}
    )
    with pytest.raises(ValueError, match="has changed"):
        import_and_get_titles("a", "C")
    assert import_and_get_titles("a", "C", run_id=1) == {1: "A", 2: "B", 3: "C"}


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';', 'it\\'s;' AS `a;b`; -- it's; over\n;; /* ; */ SELECT 2 -- end"
    assert split_statements(script) == [
        "SELECT ';', 'it\\'s;' AS `a;b`",
        "/* ; */ SELECT 2 -- end",
    ]


def test_custom_sql_script_runs_statements_in_order(spark, awkward_dir, tmp_path):
    script_path = tmp_path / "mine.sql"
    script_path.write_text(
        "CREATE OR REPLACE TEMP VIEW best AS SELECT max(rating_value) AS stars FROM rating_info;"
        "SELECT stars, NULL AS note FROM best; SELECT count(*) AS n FROM raw_books;"
    )
    results = adhoc_warehouse_sql(spark, awkward_dir, str(script_path)).collect()
    assert sorted(results) == [(2, '{"stars":5,"note":null}'), (3, '{"n":400}')]


def test_bundled_overview_totals_match_table_row_counts(spark, sample_dir):
    rows = [
        json.loads(row.row_json)
        for row in adhoc_warehouse_sql(spark, sample_dir).collect()
    ]
    for field, table_name in (("staged_rows", "raw_books"), ("facts", "books_fact")):
        total = sum(row.get(field, 0) for row in rows)
        assert query(sample_dir, f"SELECT count(*) AS n FROM {table_name}") == [
            {"n": total}
        ]

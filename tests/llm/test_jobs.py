"""Tests for the corpus jobs on empty tables, on edge-case tables and against reference SQL."""

import math
from collections import Counter

import duckdb
import pytest

from shelfstar.cli import get_module_jobs, parse_arguments, run_job
from shelfstar.llm import jobs, sql
from tests.llm.support import make_edge_case_rows, prose, with_colliding_columns
from tests.support.compare import assert_same_rows

JOBS = get_module_jobs(jobs)
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
STATEMENTS = {
    "benchmark_leaks": sql.BENCHMARK_LEAKS,
    "embedding_neighbours": sql.EMBEDDING_NEIGHBOURS,
}
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [None, 1.0],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0],
]
EDGE_CASE_TABLES = {
    "documents": make_edge_case_rows(),
    "labels": [(None, 1), (4, None), (6, 1), (6, 0), (7, 0), (9, 1), (999, 0)],
    "benchmark": [
        (2, prose(9, 15)),
        (10, prose(9, 12)),
        (3, "ONE"),
        (None, "café"),
        (4, None),
    ],
    "embeddings": [
        *((10 * n, [1.0 + n % 4, float(n % 3)]) for n in (*range(25), 3)),
        *((1000 + 100 * n, vector) for n, vector in enumerate(EDGE_CASE_VECTORS)),
        (None, [1.0, 0.0]),
    ],
    "pages": [
        (1, None, None),
        (None, "a", ""),
        *[(2, "b", f"<p>{prose(1, 20_000)}")] * 2,
    ],
}


@pytest.fixture(scope="module")
def awkward_corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward corpus")
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(EDGE_CASE_TABLES[name], schema).coalesce(2)
        output_df = df if name == "labels" else with_colliding_columns(df)
        output_df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_produce_empty_result(spark, empty_corpus_dir, tmp_path, name):
    run_job(
        spark,
        parse_arguments([name, empty_corpus_dir, "--save", f"{tmp_path}/out"], JOBS),
    )
    assert spark.read.parquet(f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STATEMENTS.keys()))
def test_edge_case_tables_produce_one_row_per_input_row(
    spark, awkward_corpus_dir, name
):
    output_rows = JOBS[name](spark, awkward_corpus_dir).collect()
    input_rows = EDGE_CASE_TABLES["pages" if name == "page_main_texts" else "documents"]
    assert Counter(row[0] for row in output_rows) == Counter(
        row[0] for row in input_rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_corpus_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table, schema in TABLE_SCHEMAS.items():
            df = spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
            connection.register(table, df.toArrow())
        expected = connection.sql(STATEMENTS[name]).to_arrow_table().to_pylist()
    assert expected
    assert_same_rows(JOBS[name](spark, data_dir), expected)

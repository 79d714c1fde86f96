"""End-to-end pipeline tests on a synthetic corpus with test cases for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfstar.sources.scratch import materialize
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    preserves_colliding_columns,
    prose,
    with_colliding_columns,
)

CLEAN = range(100, 400)
TOXIC = range(400, 460)
COPIES = range(460, 480)
LEAKS = range(480, 490)
BENCHMARK_TEXT = prose(9999, 12)


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    labels = [(n, int(n in TOXIC)) for n in (*CLEAN, *TOXIC) if n % 3 and rows]
    tables = {
        "documents": with_colliding_columns(documents(spark, rows)),
        "labels": spark.createDataFrame(
            [*labels, (None, 1), (4, None)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    texts = {n: prose(n, 20 + n % 200) for n in CLEAN}
    texts |= {n: f"{prose(n, n % 200)} you stupid idiot {prose(-n, 20)}" for n in TOXIC}
    texts |= {n: texts[n - 300].replace("a", "A").replace(" ", "\n") for n in COPIES}
    texts |= {n: f"{prose(n, 50)} {BENCHMARK_TEXT}." for n in LEAKS}
    rows = [(n, text, "en", "abc"[n % 3]) for n, text in texts.items()]
    return write_corpus(spark, tmp_path, make_edge_case_rows() + rows)


def test_each_stage_removes_only_expected_documents(spark, corpus_dir):
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert raw - non_toxic == Counter(TOXIC)
    assert non_toxic - deduplicated == Counter([*COPIES, 2, 3, 9, None])
    assert deduplicated - decontaminated == Counter(LEAKS)
    assert set(mixed) < set(decontaminated) and max(mixed[n] for n in CLEAN) in (2, 3)
    assert sharded == mixed
    assert stage_dfs[-1].select("shard").distinct().count() == 40
    assert preserves_colliding_columns(stage_dfs[-1], ("shard", "slot"))


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []

"""Tests for the DataFrame and text helpers used by the corpus operators."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfstar.llm.frames import bounded_sample, replace_spans
from shelfstar.llm.texts import Texts
from tests.llm.support import sort_rows


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("ab é\n", max_size=12)),
    st.integers(1, 30),
    st.integers(0, 2),
)
def test_batches_contain_each_text_and_word_exactly_once(values, batch_bytes, offset):
    expected = [(value or "").encode() for value in values[offset:]]
    batches = list(Texts.batches(pa.array(values, pa.string())[offset:], batch_bytes))
    assert [text for batch in batches for text in batch] == expected

    actual_words, word_counts = [], []
    for batch in batches:
        words = batch.words(b"ab")
        actual_words += batch.slices(words.starts, words.ends).to_pylist()
        word_counts += words.counts.tolist()
    assert actual_words == [
        word for text in expected for word in re.findall(b"[ab]+", text)
    ]
    assert word_counts == [len(re.findall(b"[ab]+", text)) for text in expected]


def test_replace_spans_merges_overlapping_spans(spark):
    rows = [("a😀cdefgh", [(1, 3), (2, 5), (5, 6)]), ("plain", []), (None, [])]
    texts_df = spark.createDataFrame(
        rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced_df = texts_df.select(
        replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit("#"))
    )
    assert [row[0] for row in replaced_df.collect()] == ["a##gh", "plain", None]


def test_replace_spans_handles_long_text_with_many_spans(spark):
    count = 200_000
    starts = F.sequence(F.lit(2), F.lit(4 * count), F.lit(4))
    spans = F.transform(
        starts, lambda start: F.struct(start.alias("start"), (start + 2).alias("end"))
    )
    texts_df = spark.range(1).select(
        F.repeat(F.lit("é😀ab"), count).alias("text"), spans.alias("spans")
    )
    replaced_df = texts_df.select(
        replace_spans(F.col("text"), F.col("spans"), lambda _: F.lit("#"))
    )
    assert replaced_df.first()[0] == "é😀#" * count


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    kind = (
        F.when(F.col("id") < 5, "rare").when(F.col("id") < 3000, "common").alias("kind")
    )
    df = spark.range(4000).select("id", kind)
    sample_df = bounded_sample(df, 50, by="kind")
    assert dict(sample_df.groupBy("kind").count().collect()) == {
        "rare": 5,
        "common": 50,
        None: 50,
    }
    assert sort_rows(sample_df) == sort_rows(
        bounded_sample(df.repartition(7), 50, by="kind")
    )
    assert bounded_sample(df, 100).count() == 100

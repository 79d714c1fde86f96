"""Pipeline that turns raw documents into a sharded training corpus.

Every stage takes a Spark session, the output of the previous stage, and the input table directory.
All but the last preserve the input schema. Null and empty texts get no special handling in the
toxicity and decontamination stages, form a single duplicate group, and are dropped during mixing,
which only samples documents that contain words. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.decontamination import drop_contaminated_documents
from shelfstar.llm.jobs import (
    SHARDS,
    read,
    build_default_mix,
    document_size_bytes,
    train_toxicity_model,
)
from shelfstar.llm.sharding import assign_shards
from shelfstar.llm.simhash import drop_near_duplicates
from shelfstar.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return train_toxicity_model(docs, read(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return drop_contaminated_documents(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times to match the target source weights."""
    return build_default_mix(docs).documents()


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, co-locating identical texts, including repeats."""
    text, doc_id = F.col("text"), F.col("doc_id")
    return assign_shards(
        docs, SHARDS, size=document_size_bytes(), group=text, order=doc_id
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result."""
    docs = read(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs

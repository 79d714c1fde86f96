"""Jobs that run the corpus operators on a directory of tables, using production settings.

The directory contains ``NAME.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). Each job reads its input tables in full.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstar.llm.decontamination import find_leaks
from shelfstar.llm.frames import bounded_sample, text_or_empty
from shelfstar.llm.identifiers import PII_TYPES
from shelfstar.llm.language import fit_language_identifier
from shelfstar.llm.main_text import fit_extractor, build_weak_labels
from shelfstar.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from shelfstar.llm.neighbours import find_nearest_neighbours
from shelfstar.llm.personal_data import fit_tagger
from shelfstar.llm.planting import generate_synthetic_examples
from shelfstar.llm.sharding import assign_shards
from shelfstar.llm.simhash import group_near_duplicates
from shelfstar.llm.tokens import count_tokens
from shelfstar.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from shelfstar.sources import files
from shelfstar.sources.scratch import materialize

HELD_OUT_ONE_IN = 5
TOXICITY_EXAMPLES = 20_000
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
NEIGHBOURS = 10
QUERY_ID_STEP = 100


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Flag the documents held out from training: one in five by id hash, and any with a null id."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % HELD_OUT_ONE_IN == 0, F.lit(True))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a sample of the labels that are not held out; conflicting labels count as toxic."""
    train_labels = (
        labels.where(~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = bounded_sample(train_labels.dropna(), TOXICITY_EXAMPLES).drop(
        "draw"
    )
    train_df = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels)), "doc_id"
    )
    return fit_toxicity(train_df, max_examples=TOXICITY_EXAMPLES)


def document_size_bytes() -> Column:
    """Return a document's size in a shard, in bytes, including the row overhead."""
    return F.octet_length(text_or_empty("text")).cast("long") + ROW_OVERHEAD_BYTES


def build_default_mix(docs: DataFrame) -> Mix:
    """Build a mix with the corpus's word count, weighting sources 5, 2, 1, 5, ... in name order."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a hash of the verified spans."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    tagged_df = fit_tagger(generate_synthetic_examples(docs)).find(docs)
    verified_spans = F.filter("spans", lambda span: span.verified)

    def count_verified(kind: str) -> Column:
        return F.size(F.filter(verified_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return tagged_df.select(
        "doc_id",
        *(count_verified(kind).alias(f"n_{kind}") for kind in PII_TYPES),
        F.sha2(format_spans(verified_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, and flag the held-out documents."""
    docs = read(spark, data_dir, "documents")
    scored_df = train_toxicity_model(docs, read(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document the training mix uses, with its source's target."""
    usage_df = build_default_mix(read(spark, data_dir, "documents")).usage()
    doc_id = F.col("key").alias("doc_id")
    return usage_df.select(doc_id, "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, using 10-gram matching."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating identical texts."""
    manifest = read(spark, data_dir, "documents").select(
        "doc_id",
        document_size_bytes().alias("size"),
        F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
        F.xxhash64("text").alias("digest"),
    )
    sharded_df = assign_shards(
        materialize(manifest),
        SHARDS,
        size=F.col("size"),
        group=F.col("digest"),
        order=F.col("doc_id"),
    )
    law = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, and flag the held-out documents."""
    docs = read(spark, data_dir, "documents")
    predictions_df = fit_language_identifier(docs.where(~is_held_out())).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0)
    neighbours_df = find_nearest_neighbours(queries, vectors, NEIGHBOURS)
    return neighbours_df.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens, and flag documents that exceed a 512-token context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups_df = group_near_duplicates(read(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, training on weak labels from the pages' own markup."""
    pages = read(spark, data_dir, "pages")
    extracted_df = fit_extractor(build_weak_labels(pages)).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)

"""Find the best match for each token set by Jaccard similarity, using MinHash LSH.

Each query is matched to the best candidate that shares a band of its MinHash signature (Broder,
"On the resemblance and containment of documents", 1997). Identical sets always share a band, a pair
at similarity 0.7 does with probability 0.998, and the outcome is independent of all other sets.

Two exact pruning rules avoid pairwise comparison within a large cluster of near-duplicates. The
first is prefix filtering: with each set's tokens sorted rarest first, a similar pair must share a
token in both prefixes (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in
data cleaning", 2006). Second, only the suffixes from the first shared token affect the overlap, so
candidates with the same size and suffix are deduplicated.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup, join_many_to_many
from shelfstar.operators.picking import get_latest_rows
from shelfstar.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_BANDS = 24
HASHES_PER_BAND = 4

_SIDES = ("query", "candidate")


def find_best_matches(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return each ``query`` with its best ``candidate``, if ``similarity`` reaches ``threshold``.

    Both inputs should be materialized, with a unique ``id`` and a non-empty array of distinct
    ``tokens`` that are 64-bit hashes. The bands are tuned for thresholds of 0.7 and above.
    """
    pairs = materialize(generate_candidate_pairs(queries, candidates, threshold))
    for side, token_sets in zip(_SIDES, (queries, candidates), strict=True):
        tokens_df = token_sets.select("id", "tokens").toDF(side, f"{side}_tokens")
        pairs = join_lookup(pairs, tokens_df, [side], spread_by=_SIDES)
    pairs = pairs.withColumn(
        "shared", F.array_intersect("query_tokens", "candidate_tokens")
    )
    similarity = _jaccard(
        F.size("shared"), F.size("query_tokens"), F.size("candidate_tokens")
    )
    scored_pairs = pairs.select(*_SIDES, similarity.alias("similarity"))
    best_matches = get_latest_rows(scored_pairs, ["query"], ["similarity", "candidate"])
    return best_matches.where(F.col("similarity") >= threshold)


def generate_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``query`` and ``candidate`` pairs that pass LSH banding and prefix filtering."""
    token_sets = materialize(_sort_tokens_by_frequency(queries, candidates))
    size, position = F.size("tokens"), F.col("place")
    prefix = F.slice("tokens", 1, F.floor(size * (1 - threshold) + 1e-9) + 1)
    prefixes = token_sets.select(
        "*", F.posexplode(prefix).alias("place", "token")
    ).select(
        "side",
        "id",
        "token",
        "bands",
        size.alias("size"),
        (size - position).alias("left"),
        F.xxhash64(F.slice("tokens", position + 1, size)).alias("rest"),
    )
    query_prefixes = prefixes.where("side = 'query'")
    query_tokens = materialize(query_prefixes.select("token").distinct())
    candidate_prefixes = prefixes.where("side = 'candidate'")
    candidate_prefixes = join_lookup(
        candidate_prefixes, query_tokens, ["token"], spread_by=["id"], how="left_semi"
    )

    def add_signatures(df: DataFrame) -> DataFrame:
        banded_df = df.withColumn("band", F.explode("bands"))
        return banded_df.withColumn("signature", F.xxhash64("token", "band"))

    def select_join_columns(df: DataFrame, side: str) -> DataFrame:
        selected_df = df.select("signature", "id", "size", "left")
        return selected_df.toDF("signature", side, f"{side}_size", f"{side}_left")

    suffix_groups = add_signatures(candidate_prefixes).groupBy(
        "signature", "rest", "size", "left"
    )
    pairs = join_many_to_many(
        select_join_columns(add_signatures(query_prefixes), "query"),
        materialize(
            select_join_columns(suffix_groups.agg(F.max("id").alias("id")), "candidate")
        ),
        ["signature"],
        left_id="query",
        right_id="candidate",
    )
    max_overlap = F.least("query_left", "candidate_left")
    max_similarity = _jaccard(max_overlap, F.col("query_size"), F.col("candidate_size"))
    return pairs.where(max_similarity >= threshold).select(*_SIDES).distinct()


def _jaccard(overlap: Column, size: Column, other_size: Column) -> Column:
    return overlap / (size + other_size - overlap)


def _sort_tokens_by_frequency(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the sets of each ``side`` with their ``bands`` and ``tokens`` sorted rarest first."""
    query_tokens, candidate_tokens = (
        token_sets.select(
            F.lit(side).alias("side"), "id", F.explode("tokens").alias("token")
        )
        for side, token_sets in zip(_SIDES, (queries, candidates), strict=True)
    )
    token_counts = materialize(candidate_tokens.groupBy("token").count())
    with_counts = join_lookup(
        query_tokens.union(candidate_tokens), token_counts, ["token"], spread_by=["id"]
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    token_sets = with_counts.groupBy("side", "id").agg(sorted_tokens.alias("tokens"))
    return token_sets.withColumn(
        "bands", F.arrow_udf(_compute_band_keys, "array<bigint>")("tokens")
    )


def _compute_band_keys(token_hashes: pa.Array) -> pa.Array:
    """Compute one key per LSH band for each non-empty array of 64-bit token hashes."""
    hashes = token_hashes.flatten().to_numpy().view(np.uint64)
    sizes = token_hashes.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    multipliers = np.random.PCG64(0).random_raw(
        (NUM_BANDS, HASHES_PER_BAND)
    ) | np.uint64(1)
    band_keys = np.zeros((len(sizes), NUM_BANDS), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        min_hashes = np.minimum.reduceat(hashes * multiplier, starts)
        band_keys[:, band] = (band_keys[:, band] + min_hashes) * multiplier
    offsets = np.arange(0, band_keys.size + 1, NUM_BANDS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64))

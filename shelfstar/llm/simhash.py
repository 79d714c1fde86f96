"""SimHash near-duplicate detection: group texts whose 64-bit fingerprints differ by a few bits.

The search is exact, with no sampling or caps. Texts are read once; only fingerprints are shuffled:

1. Identical fingerprints are deduplicated first, so any number of exact copies costs one row.
2. Fingerprints within the Hamming radius match on whole blocks of bits (Manku, Jain and Das Sarma,
   "Detecting near-duplicates for web crawling", 2007), so they are hashed into bins by those
   blocks. A skewed bin is split into parts, and each pair of parts is a separate unit of work.
3. Each task sorts its fingerprints by popcount and computes Hamming distances tile by tile, using
   XOR and popcount. It skips tiles whose popcounts differ by more than the radius, and returns a
   spanning forest instead of every matching pair.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfstar.llm.components import UnionFind, label_components
from shelfstar.llm.frames import (
    pack_columns,
    make_text_udf,
    text_or_empty,
    unpack_columns,
)
from shelfstar.llm.texts import Texts
from shelfstar.operators.joins import join_lookup
from shelfstar.session import shuffle_partitions
from shelfstar.sources.scratch import materialize

_MAX_MATCHING_BLOCKS = 3
# Matches about 64 KB of text, extended to the end of the current word.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHash:
    """Similarity and partitioning settings. The ``*_rows`` fields affect only performance."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    bin_rows: int = 2048
    part_rows: int = 8192
    tile_rows: int = 256

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority vote over the XXH64 hashes of the text's shingles.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than
        a shingle counts as one shingle, and a text with no words has fingerprint zero. Bits are
        counted one chunk at a time, so memory use does not grow with text length.
        """
        size, words, bit_counts, num_shingles = self.shingle_words, [], 0, 0
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
            words = words[max(len(words) - size + 1, 0) :] + chunk[0].lower().split()
            shingles = map(
                b" ".join,
                zip(*(words[offset:] for offset in range(size)), strict=False),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), ">u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
            bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
            num_shingles = num_shingles + len(hashes)
        if not num_shingles:
            return xxh64_intdigest(b" ".join(words), self.seed) if words else 0
        return int.from_bytes(np.packbits(bit_counts > num_shingles // 2))

    def fingerprints(self, texts: Texts) -> pa.Array:
        """Fingerprint a batch of texts, returning signed 64-bit integers as Spark stores them."""
        return pa.array(
            np.fromiter(map(self.fingerprint, texts), np.uint64).view(np.int64)
        )


def group_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return ``key``, ``fingerprint`` (a long) and ``component_id`` for each input row.

    ``component_id`` is the smallest non-null key in the row's connected component, including its
    own. Null and empty texts have fingerprint zero and are matched like any other text.
    """
    fingerprints_df = materialize(
        docs.select(F.col(key).alias("key"), _compute_fingerprint(text, settings))
    )
    grouped_df = _with_representative(fingerprints_df, F.col("key"), settings)
    return grouped_df.select("key", "fingerprint", "leader").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep only the row with the smallest key in each group from :func:`group_near_duplicates`.

    Null keys sort last. Ties on the key are broken by a hash of the text; if both are equal, one
    arbitrary row is kept. All texts with no words belong to the same group.
    """
    join_keys = {"key": F.col(key), "digest": F.xxhash64(text_or_empty(text))}
    columns = (value.alias(name) for name, value in join_keys.items())
    fingerprints_df = materialize(
        docs.select(*columns, _compute_fingerprint(text, settings))
    )
    sort_key = F.struct(F.isnull("key").alias("unnamed"), *join_keys)
    is_representative = F.bool_or(sort_key.eqNullSafe(F.col("leader"))).alias("leads")
    grouped_df = _with_representative(fingerprints_df, sort_key, settings)
    counts_df = grouped_df.groupBy(*join_keys).agg(
        is_representative, F.count("*").alias("copies")
    )
    duplicates_df = materialize(
        counts_df.where("copies > 1 OR NOT leads").drop("copies")
    )

    packed_df = pack_columns(docs, **join_keys)
    flagged_df = join_lookup(
        packed_df, duplicates_df, list(join_keys), spread_by=["key"], nulls_equal=True
    )
    deduplicated_df = flagged_df.where(F.isnull("leads"))
    if not duplicates_df.where("leads").isEmpty():
        deduplicated_df = deduplicated_df.union(
            flagged_df.where("leads").dropDuplicates(list(join_keys))
        )
    return unpack_columns(deduplicated_df)


def build_fingerprint_edges(
    fingerprints_df: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connectivity as all pairs in the radius.

    ``fingerprints_df`` must contain distinct ``fingerprint`` values and is scanned several times.
    """
    num_fingerprints = fingerprints_df.count()
    num_bins = math.ceil(num_fingerprints / settings.bin_rows) or 1
    bin_ids = [
        table_index * num_bins
        + F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_bins))
        for table_index, mask in enumerate(
            _build_block_masks(settings.radius, num_bins)
        )
    ]
    binned_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*bin_ids)).alias("bin")
    )
    part_counts_df = binned_df.groupBy("bin").agg(
        F.ceil(F.count("*") / settings.part_rows).alias("parts")
    )
    skewed_bins_df = materialize(part_counts_df.where("parts > 1"))

    num_parts = F.coalesce("parts", F.lit(1))
    paired_df = join_lookup(
        binned_df, skewed_bins_df, ["bin"], spread_by=["fingerprint"]
    ).select(
        *binned_df.columns,
        F.pmod(F.xxhash64("fingerprint"), num_parts).alias("part"),
        F.explode(F.sequence(F.lit(0), num_parts - 1)).alias("other"),
    )
    part_pairs_df = paired_df.select(
        *binned_df.columns,
        F.least("part", "other").alias("low"),
        F.greatest("part", "other").alias("high"),
        (F.col("part") <= F.col("other")).alias("is_left"),
        (F.col("part") >= F.col("other")).alias("is_right"),
    )

    def find_edges(part_pair: pa.Table) -> pa.Table:
        return _build_spanning_forest(part_pair, settings)

    # Fix the partition count so AQE does not coalesce partitions that are small but compute-heavy.
    partitioned_df = part_pairs_df.repartition(
        shuffle_partitions(part_pairs_df.sparkSession), "bin", "low", "high"
    )
    return partitioned_df.groupBy("bin", "low", "high").applyInArrow(
        find_edges, "source long, target long"
    )


def _compute_fingerprint(text_col: str, settings: SimHash) -> Column:
    return make_text_udf(settings.fingerprints, "long")(text_or_empty(text_col)).alias(
        "fingerprint"
    )


def _with_representative(
    fingerprints_df: DataFrame, sort_key: Column, settings: SimHash
) -> DataFrame:
    """Add ``leader``, the minimum ``sort_key`` in each row's near-duplicate group."""
    aggs = [F.min(sort_key).alias("leader"), F.count("*").alias("members")]
    distinct_df = materialize(fingerprints_df.groupBy("fingerprint").agg(*aggs))
    labels_df = label_components(
        build_fingerprint_edges(distinct_df.select("fingerprint"), settings)
    )

    labelled_df = distinct_df.join(
        labels_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates_df = labelled_df.where("members > 1 OR component IS NOT NULL")
    component = F.coalesce("component", "fingerprint").alias("component")
    members_df = materialize(duplicates_df.select("fingerprint", component, "leader"))
    representatives_df = materialize(
        members_df.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    resolved_df = join_lookup(
        members_df.drop("leader"),
        representatives_df,
        ["component"],
        spread_by=["fingerprint"],
    )

    lookup_df = materialize(resolved_df.drop("component"))
    joined_df = join_lookup(
        fingerprints_df, lookup_df, ["fingerprint"], spread_by=["key"]
    )
    return joined_df.withColumn("leader", F.coalesce("leader", sort_key))


def _build_block_masks(radius: int, num_bins: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    By the pigeonhole principle, at least k of ``radius + k`` blocks match exactly. Use the smallest
    k, up to ``_MAX_MATCHING_BLOCKS``, that gives many more distinct masked values than bins.
    """
    matching_blocks = 1
    required_bits = math.log2(4 * num_bins)
    while (
        matching_blocks < _MAX_MATCHING_BLOCKS
        and 64 * matching_blocks // (radius + matching_blocks) < required_bits
    ):
        matching_blocks += 1
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    blocks = [block.sum() for block in np.array_split(bits, radius + matching_blocks)]
    masks = [sum(subset) for subset in combinations(blocks, matching_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_spanning_forest(part_pair: pa.Table, settings: SimHash) -> pa.Table:
    """Return a spanning forest of the matches between a part pair's left and right fingerprints."""
    fingerprints = part_pair["fingerprint"].to_numpy()
    order = np.lexsort([fingerprints, np.bitwise_count(fingerprints.view(np.uint64))])
    fingerprints = fingerprints[order]
    left, right = (
        np.flatnonzero(part_pair[side].to_numpy()[order])
        for side in ("is_left", "is_right")
    )

    forest = UnionFind(len(fingerprints))
    for left_matches, right_matches in _find_close_pairs(
        fingerprints.view(np.uint64), left, right, settings
    ):
        forest.join(left_matches, right_matches)
    has_parent = forest.roots != np.arange(len(fingerprints))
    return pa.table(
        {
            "source": fingerprints[has_parent],
            "target": fingerprints[forest.roots[has_parent]],
        }
    )


def _find_close_pairs(
    fingerprints: np.ndarray, left: np.ndarray, right: np.ndarray, settings: SimHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within the radius per tile. ``fingerprints`` must be sorted by popcount."""
    popcounts = np.bitwise_count(fingerprints).astype(np.int64)
    right_popcounts = popcounts[right]
    tile_size = settings.tile_rows
    is_self_join = np.array_equal(left, right)
    for row_start in range(0, len(left), tile_size):
        rows = left[row_start : row_start + tile_size]
        lower = np.searchsorted(right_popcounts, popcounts[rows[0]] - settings.radius)
        upper = np.searchsorted(
            right_popcounts, popcounts[rows[-1]] + settings.radius, "right"
        )
        for col_start in range(row_start if is_self_join else lower, upper, tile_size):
            columns = right[col_start : min(col_start + tile_size, upper)]
            distances = np.bitwise_count(
                fingerprints[rows, None] ^ fingerprints[columns]
            )
            row_indices, col_indices = np.divmod(
                np.flatnonzero(distances <= settings.radius), len(columns)
            )
            yield rows[row_indices], columns[col_indices]

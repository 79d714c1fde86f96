"""Exact nearest-neighbour search using a block matrix join over int8-quantised vectors.

Queries and candidates are partitioned into blocks of bounded size, and each pair of blocks is
processed in one task; neither side is broadcast. Products of int8 tiles estimate all distances. By
the triangle inequality, an estimate is off by at most the sum of the two quantisation errors, so a
pair whose lower bound exceeds the k-th upper bound can be pruned. The few remaining distances are
computed in double precision and merged into a heap per query. The bounds always hold, so the
results are exact.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstar.operators.joins import join_lookup
from shelfstar.operators.picking import get_top_n_rows
from shelfstar.session import shuffle_partitions
from shelfstar.sources.scratch import materialize

BLOCK_VALUES = 1 << 22

_TILE_QUERIES = 128
_TILE_CANDIDATES = 2048
_NEIGHBOUR_TYPE = pa.struct(
    {"query_id": pa.int64(), "neighbour_id": pa.int64(), "distance": pa.float64()}
)
_CELL_KEYS = ["dimensions", "query_block", "candidate_block"]
# Sums of int8 products are exact in single precision up to this many dimensions.
_MAX_FLOAT32_DIMENSIONS = 2**24 // 127**2
# Margin for floating-point error in a distance estimate, relative to the norms of the two vectors.
_ROUNDING_MARGIN = 1e-6


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, ``neighbour_id``, ``distance``.

    Distance is Euclidean, and ties go to the smaller integer ``key``. A query never matches rows
    with its own key, and gets fewer than ``k`` rows if there are too few candidates. Only vectors
    of the same dimension are compared. Rows with a null key are dropped, as are vectors that are
    null, empty, zero or contain a null or non-finite component. Duplicate candidates are counted
    separately; queries are deduplicated by key, keeping the smallest vector. A block holds up to
    ``block_values`` numbers; larger blocks mean fewer copies of each side are shuffled.
    """
    valid_queries_df = (
        _filter_valid_vectors(queries_df, key, vector)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    valid_queries_df = _with_dimensions(materialize(valid_queries_df))
    valid_candidates_df = _filter_valid_vectors(candidates_df, key, vector)
    valid_candidates_df = _with_dimensions(valid_candidates_df)
    num_partitions = shuffle_partitions(queries_df.sparkSession)
    grids_df = materialize(
        _plan_block_grids(
            valid_queries_df, valid_candidates_df, block_values, num_partitions
        )
    )

    def group_by_cell(df: DataFrame, block_col: str, other_block_col: str):
        joined_df = join_lookup(
            df, grids_df, ["dimensions"], spread_by=["id"], how="inner"
        )
        bucketed_df = joined_df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), block_col)
        )
        replicated_df = bucketed_df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )
        # A fixed partition count stops AQE from coalescing cells that are small but costly to search.
        return replicated_df.repartition(num_partitions, *_CELL_KEYS).groupBy(
            *_CELL_KEYS
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_cell(query_block, candidate_block, k)

    cells = group_by_cell(valid_queries_df, *_CELL_KEYS[1:]).cogroup(
        group_by_cell(valid_candidates_df, *reversed(_CELL_KEYS[1:]))
    )
    neighbours_df = cells.applyInArrow(
        search, "query_id long, neighbour_id long, distance double"
    )
    order_by = [F.col("distance"), F.col("neighbour_id")]
    top_k_df = get_top_n_rows(neighbours_df, ["query_id"], order_by, k, "rank")
    return top_k_df.select("query_id", "rank", "neighbour_id", "distance")


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value.cast("double")) < float("inf"), F.lit(False))

    vectors_df = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_valid = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return vectors_df.where(F.isnotnull("id") & is_valid)


def _with_dimensions(df: DataFrame) -> DataFrame:
    return df.withColumn("dimensions", F.size("vector"))


def _plan_block_grids(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    block_values: int,
    num_partitions: int,
) -> DataFrame:
    """Compute the number of query and candidate blocks for each vector dimension.

    If there are fewer cells than partitions, candidates are split further, down to one tile per block.
    """

    def count_blocks(count_col: str) -> Column:
        return F.ceil(F.col(count_col) * F.col("dimensions") / block_values)

    query_counts_df = queries_df.groupBy("dimensions").agg(
        F.count("*").alias("queries")
    )
    candidate_counts_df = candidates_df.groupBy("dimensions").agg(
        F.count("*").alias("candidates")
    )
    min_blocks = F.ceil(
        F.least(
            num_partitions / count_blocks("queries"),
            F.col("candidates") / _TILE_CANDIDATES,
        )
    )
    return query_counts_df.join(candidate_counts_df, "dimensions").select(
        "dimensions",
        count_blocks("queries").alias("query_block"),
        F.greatest(count_blocks("candidates"), min_blocks).alias("candidate_block"),
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors stored as int8 ``codes`` times ``scales``, with reconstruction error bounds in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    squared_lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise the rows of a matrix, scaling each by its maximum absolute value."""
        scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        norms = np.linalg.norm(dequantised, axis=1)
        errors = (
            np.linalg.norm(vectors - dequantised, axis=1) + _ROUNDING_MARGIN * norms
        )
        return cls(codes, scales, norms**2, errors)

    def distance_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the true pairwise distances to the vectors in ``other``."""
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
        )
        dot_products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        squared_distances = np.add.outer(self.squared_lengths, other.squared_lengths)
        squared_distances -= dot_products * np.outer(2 * self.scales, other.scales)
        estimates = np.sqrt(np.maximum(squared_distances, 0))
        errors = np.add.outer(self.errors, other.errors)
        return estimates - errors, estimates + errors


def _search_cell(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find the k nearest neighbours in a candidate block for each query in a query block."""
    results = [pa.array([], _NEIGHBOUR_TYPE)]
    if len(queries) and len(candidates):
        ids, vectors = _limit_duplicate_vectors(*_as_matrix(candidates), keep=k + 1)
        tiles = [
            (ids[rows], vectors[rows], Quantised.of(vectors[rows]))
            for rows in _make_tile_slices(len(ids), _TILE_CANDIDATES)
        ]
        query_ids, query_vectors = _as_matrix(queries)
        for rows in _make_tile_slices(len(query_ids), _TILE_QUERIES):
            heaps = _search_tiles(query_ids[rows], query_vectors[rows], tiles, k)
            for query_id, heap in zip(query_ids[rows], heaps, strict=True):
                results.append(
                    pa.array(
                        [(query_id, -key, -distance) for distance, key in heap],
                        _NEIGHBOUR_TYPE,
                    )
                )
    return pa.Table.from_struct_array(pa.concat_arrays(results))


def _search_tiles(
    query_ids: np.ndarray, queries: np.ndarray, tiles: list, k: int
) -> list[list]:
    """Return a top-k heap per query. Entries are negated (distance, id), so the root is the farthest."""
    heaps = [[] for _ in query_ids]
    quantised_queries = Quantised.of(queries)
    top_k_upper = np.full((len(queries), k), np.inf)
    for ids, vectors, quantised_tile in tiles:
        lower, upper = quantised_queries.distance_bounds(quantised_tile)
        is_self_match = query_ids[:, None] == ids
        upper[is_self_match] = np.inf
        top_k_upper = np.partition(np.hstack([top_k_upper, upper]), k - 1, axis=1)[
            :, :k
        ]
        keep_mask = ~(is_self_match | (lower > top_k_upper[:, -1:]))
        for row in np.flatnonzero(keep_mask.any(axis=1)):
            diffs = vectors[keep_mask[row]]
            diffs -= queries[row]
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            _merge(heaps[row], distances, ids[keep_mask[row]], k)
    return heaps


def _merge(heap: list, distances: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merge the k nearest of the given candidates into a top-k heap.

    There may be many candidates, since near-duplicates within the quantisation error are not pruned.
    """
    if len(ids) > k:
        within_cutoff = np.flatnonzero(
            distances <= np.partition(distances, k - 1)[k - 1]
        )
        top_k = within_cutoff[
            np.lexsort([ids[within_cutoff], distances[within_cutoff]])[:k]
        ]
        distances, ids = distances[top_k], ids[top_k]
    for distance, key in zip(distances.tolist(), ids.tolist(), strict=True):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(
            heap, (-distance, -key)
        )


def _make_tile_slices(count: int, tile_size: int) -> list[slice]:
    return [slice(start, start + tile_size) for start in range(0, count, tile_size)]


def _as_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = block["vector"].combine_chunks().flatten().cast(pa.float64())
    return block["id"].to_numpy(), values.to_numpy().reshape(len(block), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Limit identical vectors to the ``keep`` smallest ids, since larger ids always lose the tie-break."""
    row_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    groups = np.unique(row_bytes, return_inverse=True)[1]
    order = np.lexsort([ids, groups])
    ids, groups = ids[order], groups[order]
    id_changes = np.cumsum(np.append(False, ids[1:] != ids[:-1]))
    keep_mask = id_changes - id_changes[np.searchsorted(groups, groups)] < keep
    return ids[keep_mask], vectors[order[keep_mask]]

"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstar.llm.jobs import embedding_neighbours
from shelfstar.llm.neighbours import Quantised, find_nearest_neighbours
from tests.llm.support import read_stored_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(rows: list[tuple], query_step: int, k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    ]
    neighbours = []
    for query_id, query_vector in sorted(
        row for row in valid_rows if row[0] % query_step == 0
    ):
        candidates = [
            row
            for row in valid_rows
            if row[0] != query_id and len(row[1]) == len(query_vector)
        ]
        nearest = sorted(
            (math.dist(query_vector, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        for rank, (distance, vec_id) in enumerate(nearest, 1):
            neighbours.append(
                (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
            )
    return neighbours


def test_job_finds_exact_neighbours(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert sorted(
        embedding_neighbours(spark, sample_dir).collect()
    ) == brute_force_neighbours(rows, 100, 10)


@pytest.mark.parametrize("block_values", [300, 1 << 19])
def test_handles_duplicates_ties_and_invalid_vectors_for_any_block_size(
    spark, as_if_large, block_values
):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3600, 8)) * 10 ** rng.uniform(-2, 2, (3600, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    rows += [rows[3], (None, rows[0][1]), (4000, None), (4080, [0.0] * 8), (4160, [])]
    rows += [(4240, [None, *[1.0] * 7]), (4320, [math.nan] * 8), (4400, [math.inf] * 8)]
    rows += [(-80, [1.0, 1.0]), (-1, [1.0, 2.0]), (-2, [2.0, 1.0]), (4480, [5.0])]
    df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": F.lit(0), "vector": F.lit("x")}
    )
    neighbours_df = find_nearest_neighbours(
        df.where("vec_id % 80 = 0"), df, 5, block_values=block_values
    )
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(rows, 80, 5)


def test_distinguishes_near_duplicates_within_quantisation_error(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=16) + 1e-4 * rng.normal(size=(2500, 16))).astype(
        np.float32
    )
    rows = [
        *enumerate(vectors.tolist()),
        *((vec_id, vectors[0].tolist()) for vec_id in (-(2**63), -1)),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    neighbours_df = find_nearest_neighbours(df.where("vec_id % 125 = 0"), df, 5)
    assert sorted(neighbours_df.collect()) == brute_force_neighbours(rows, 125, 5)


@pytest.mark.parametrize("dimensions", [1, 64, 2000])
def test_distance_bounds_are_valid_and_tight(dimensions):
    left, right = np.random.default_rng(dimensions).normal(size=(2, 40, dimensions))
    right[:10] = left[:10]
    lower, upper = Quantised.of(left).distance_bounds(Quantised.of(right))
    distances = np.linalg.norm(left[:, None] - right, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower).max() < 0.04 * distances.mean()


def test_handles_empty_queries_or_candidates(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    for queries_df, candidates_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(queries_df, candidates_df, 3).collect() == []

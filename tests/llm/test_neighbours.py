"""Tests for vantage-point tree search against brute-force nearest neighbours."""

import math

import numpy as np
import pytest

from freshet.llm import neighbours, queries
from freshet.llm.corpus import read_embeddings
from tests.builders import make_df, collect_records

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[float, int]]:
    query_vector = vectors[query_id]
    candidates = (
        item
        for item in vectors.items()
        if item[0] != query_id and len(item[1]) == len(query_vector)
    )
    distances = (
        (math.sqrt(sum((a - b) ** 2 for a, b in zip(query_vector, vector))), vec_id)
        for vec_id, vector in candidates
    )
    return sorted(distances)[:k]


def test_approximation_factor_one_is_exact_across_shards_and_blocks_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.integers(1, 6, (600, 3)).tolist() + [[2, 2, 2]] * 300))
    vectors |= {1000: [1, 1], 1001: [4, 5], 1010: [7]}
    invalid_vectors = [
        None,
        [],
        [0, -0.0, 0],
        [2, None, 2],
        [2, math.nan, 2],
        [2, -math.inf, 2],
    ]
    invalid_rows = [(2000 + 10 * i, vector) for i, vector in enumerate(invalid_vectors)]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*vectors.items(), (0, vectors[0]), (None, [2, 2, 2]), *invalid_rows],
    )
    vectors_df = vectors_df.selectExpr(
        "*", "'x' AS vector", "'x' AS shard", "'x' AS score"
    )

    index = neighbours.build_index(vectors_df, shard_components=700, leaf_size=4)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    neighbours_df = neighbours.find_nearest_neighbours(
        index, queries_df, k=7, block_components=100
    )
    assert index.n_shards > 3
    assert [
        tuple(row.values())
        for row in collect_records(neighbours_df, "query_id", "rank")
    ] == [
        (query_id, rank, vec_id, distance)
        for query_id in vectors
        if query_id % 10 == 0
        for rank, (distance, vec_id) in enumerate(
            brute_force_neighbours(vectors, query_id, 7), 1
        )
    ]


def test_larger_approximation_factor_compares_fewer_vectors_within_error_bound():
    points = np.random.default_rng(2).normal(size=(5000, 6))
    ids = np.arange(len(points))
    tree = neighbours.VantageTree.build(ids, points, leaf_size=8)
    exact, approx = (
        neighbours.TreeSearch(tree, ids[:50], points[:50], 10, factor)
        for factor in (1, 2)
    )
    assert approx.n_compared < exact.n_compared < 0.6 * 50 * len(points)
    assert (exact.scores <= approx.scores).all() and (
        approx.scores <= 2 * exact.scores
    ).all()


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        collect_records(
            neighbours.find_nearest_neighbours(
                neighbours.build_index(empty_df), empty_df
            )
        )
        == []
    )


def test_recall_on_sample_vectors(spark, archive):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in collect_records(read_embeddings(spark, archive))
    }
    expected = {
        (query_id, vec_id): distance
        for query_id in vectors
        if query_id % 100 == 0
        for distance, vec_id in brute_force_neighbours(vectors, query_id, 10)
    }
    rows = collect_records(queries.nearest_embeddings(spark, archive))
    hits = [row for row in rows if (row["query_id"], row["vec_id"]) in expected]
    assert len(rows) == len(expected) and len(hits) >= 0.95 * len(expected)
    for row in hits:
        assert row["score"] == pytest.approx(
            expected[row["query_id"], row["vec_id"]], rel=1e-12
        )

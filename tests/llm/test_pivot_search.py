"""Tests for the pivot index against a brute-force k-nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from pitscore.llm import pivot_search
from pitscore.llm.pivot_search import PivotIndex, search_shard, quantize
from tests.llm.support import make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict, query_ids, k):
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], v))
            for vec_id, v in vectors.items()
        }
        top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(2, 300), (3, 2), (48, 100), (4, 10**9)]
)
def test_search_matches_brute_force_with_ties_and_duplicates(
    spark, cluster_like, dimensions, spread
):
    matrix = np.random.default_rng(dimensions).integers(
        -spread, spread, (3000, dimensions)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -1000))
    vectors_df = make_df(spark, vectors.items(), VECTOR_SCHEMA)
    index = PivotIndex(vectors_df, sample_rows=200, shard_rows=600)
    neighbours_df = index.search(vectors_df.filter("vec_id % 50 = 0"), 5)
    assert sorted(neighbours_df.collect()) == brute_force_knn(
        vectors, range(-1000, 2000, 50), 5
    )


def test_prunes_annuli_that_cannot_reach_score_threshold(monkeypatch):
    angles = np.linspace(0, math.pi, 10_000)
    vectors = np.round(
        10**6 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(int)
    distances = np.linalg.norm(vectors - vectors[0], axis=1)
    members = {
        "distance": distances,
        "vec_id": range(10_000),
        "vector": vectors.tolist(),
    }
    query_batch = pa.array(
        [{"vec_id": -1, "vector": vectors[5000].tolist(), "floor": -(2**63)}]
    )
    original_products = pivot_search._products
    scored_pair_counts = []

    def spy_products(left, right, *dtype):
        scored_pair_counts.append(len(left) * len(right))
        return original_products(left, right, *dtype)

    monkeypatch.setattr(pivot_search, "_products", spy_products)
    top_k = search_shard(
        vectors[:1], query_batch, pa.record_batch(members).to_struct_array(), 1
    )
    assert top_k["vec_id"].to_pylist() == [np.argmax(vectors @ vectors[5000])]
    assert sum(scored_pair_counts) < 1000


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (None, [9.0, 9.0]),
    ]
    raw_df = make_df(
        spark,
        [*rows, *enumerate(invalid_embeddings, 3)],
        "vec_id long, embedding array<double>",
    )
    vectors_df = raw_df.withColumns(
        {"vector": quantize(col("embedding"), 256), "pivot": lit("x")}
    )
    index = PivotIndex(vectors_df)
    empty_df = vectors_df.limit(0)
    expected = brute_force_knn({0: [256, -1], 1: [128], 2: []}, range(3), 5)
    assert sorted(index.search(vectors_df, 5).collect()) == expected
    assert (
        index.search(empty_df, 5).collect()
        == PivotIndex(empty_df).search(vectors_df, 5).collect()
        == []
    )

"""Tests for pivot-based vector search, using brute-force search as the reference."""

import math

import numpy as np

from ledgerhawk.llm import jobs, jobs_sql
from ledgerhawk.llm.tasks.pivots import Block, distances
from ledgerhawk.llm.vector_search import PivotIndex, quantize
from ledgerhawk.plans.materialize import create_local_dataframe
from tests.support import assert_matches_sql, get_physical_plan


def create_embeddings_df(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "score": 1} for vec_id, vector in rows
    ]
    schema = "vec_id long, embedding array<double>, score int, vector int, rank int"
    return create_local_dataframe(spark, records, schema)


def brute_force_search(vectors, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in vectors
    }
    for query_id, query in quantized.items():
        candidates = (
            (vec_id, vector)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_search_matches_brute_force_with_blocks_ties_and_unequal_lengths(spark):
    rng = np.random.default_rng(0)
    scaled_vectors = rng.normal(size=(100, 4)) * rng.choice(
        [0.001, 1, 5_000], size=(100, 1)
    )
    valid_rows = [
        *enumerate(
            [
                *scaled_vectors.tolist(),
                *[[1.0, 2.0, 0.0, -1.0]] * 50,
                [0.0] * 4,
                [3.0],
                [],
            ]
        )
    ]
    valid_rows += [(800, [1e9, 0.5]), (801, [-1e9]), (802, [2e9, -1e12])]
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf, 1.0]]
    rows = [*valid_rows, valid_rows[0], (None, [1.0]), *enumerate(invalid_vectors, 900)]
    vectors_df = quantize(create_embeddings_df(spark, rows))
    result_df = PivotIndex.build(vectors_df, n_pivots=6).search(
        vectors_df, k=7, block_rows=60
    )
    assert not any(
        join in get_physical_plan(result_df)
        for join in ("Cartesian", "NestedLoop", "Broadcast")
    )
    assert sorted(result_df.collect()) == sorted(brute_force_search(valid_rows, 7))


def test_search_returns_all_candidates_when_fewer_than_k(spark):
    for rows in ([], [(0, [1.0])], [(0, [1.0]), (1, [-2.0])]):
        index = PivotIndex.build(quantize(create_embeddings_df(spark, rows)))
        assert sorted(index.search(index.table).collect()) == sorted(
            brute_force_search(rows, 10)
        )


def test_search_prunes_most_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(20, 32))
    centroids *= 1024 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = (
        centroids[np.arange(4_000) % 20] + rng.normal(size=(4_000, 32)) * 8
    ).astype(int)
    pivot_distances = distances(vectors, vectors[:20])
    block = Block(np.arange(4_000), vectors, pivot_distances)
    _, scores, n_scored = block.search(-1, vectors[77], pivot_distances[77], 10)
    assert scores.tolist() == sorted(vectors @ vectors[77], reverse=True)[:10]
    assert n_scored <= 400


def test_search_embeddings_matches_reference_sql(spark, small_tables):
    result_df = jobs.search_embeddings(spark, small_tables)
    assert assert_matches_sql(result_df, small_tables, jobs_sql.SEARCH_EMBEDDINGS)

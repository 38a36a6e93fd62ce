"""Tests for exact maximum inner product search against a brute-force reference."""

import math

import numpy as np

from cabgrid.llm import queries, queries_sql
from cabgrid.llm.inner_products import NormSortedBlock, top_inner_products
from tests.llm.support import (
    embeddings,
    fetch_sql_rows,
    make_invalid_vectors,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


def brute_force_top_k(rows: list[tuple], query_stride: int, k: int) -> list[tuple]:
    vectors = {
        n: [math.floor(256 * float(np.float32(x))) for x in vector]
        for n, vector in rows
    }
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vector))
            for n, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return expected


def make_skewed_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(4)
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    samples = rng.normal(size=(count, dim)) * 0.7 ** np.arange(dim)
    return samples @ rotation * rng.lognormal(0, 0.5, (count, 1))


def test_bounds_prune_most_products_without_losing_results():
    vectors = np.floor(256 * make_skewed_vectors(20_000, 32)).astype(np.int64)
    ids = np.arange(20_000)
    block = NormSortedBlock(ids, vectors)
    _, actual, _ = block.search(ids[:50] - 50, vectors[:50], np.full(50, -np.inf), 5)
    expected = np.argsort(-vectors[:50] @ vectors.T, axis=1, kind="stable")[:, :5]
    assert actual.tolist() == expected.ravel().tolist()
    assert block.full_products < 0.05 * 50 * len(vectors)


def test_search_is_exact_across_blocks_and_batches(spark, many_tasks):
    rows = list(enumerate(make_skewed_vectors(600, 8).tolist()))
    vectors = embeddings(spark, rows)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    actual = top_inner_products(
        vectors, query_vectors, block_rows=50, queries_per_task=25
    )
    assert_same_rows(actual, brute_force_top_k(rows, 10, 5))


def test_handles_ties_zero_vectors_and_edge_cases(spark):
    rows = [(n, [0.5, -0.25, 0.001]) for n in range(1, 30)]
    rows += [
        (0, [0.0, 0.0, 0.0]),
        (-10, [-9.0, 1.0, 0.0]),
        (40, [2.0]),
        (50, []),
        (60, [1e6] * 3),
    ]
    input_rows = [*rows, *rows[:3], *make_invalid_vectors(3), (70, [1e30] * 3)]
    vectors = with_conflicting_columns(
        embeddings(spark, input_rows), "score", "query_id"
    )
    actual = top_inner_products(vectors, vectors.filter("vec_id % 10 = 0"))
    assert_same_rows(actual, brute_force_top_k(rows, 10, 5))


def test_handles_fewer_than_k_candidates(spark):
    for rows in ([], [(0, [1.0])], [(0, [1.0]), (1, [-1.0])]):
        vectors = embeddings(spark, rows)
        assert_same_rows(
            top_inner_products(vectors, vectors), brute_force_top_k(rows, 1, 5)
        )


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = fetch_sql_rows(data_dir, queries_sql.BEST_INNER_PRODUCTS)
    assert_same_rows(queries.best_inner_products(spark, data_dir), expected)

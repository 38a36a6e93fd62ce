"""Tests for the approximate nearest neighbour graph index against a brute-force reference."""

import numpy as np

from cabgrid.llm import queries
from cabgrid.llm.neighbours import build_index, measure_recall, nearest_neighbours
from cabgrid.llm.small_world import NO_NODE, SmallWorld
from tests.llm.support import embeddings, make_invalid_vectors, with_conflicting_columns
from tests.support import assert_same_rows, sample_dir


def brute_force_neighbours(
    rows: list[tuple], query_stride: int, k: int = 10
) -> list[tuple]:
    vectors = {vec_id: np.float32(vector).astype(float) for vec_id, vector in rows}
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        distances = {
            n: float(np.linalg.norm(vector - vectors[query_id]))
            for n, vector in vectors.items()
        }
        nearest_ids = sorted(
            distances.keys() - {query_id}, key=lambda n: (distances[n], n)
        )[:k]
        expected += [
            (query_id, rank, n, distances[n])
            for rank, n in enumerate(nearest_ids, start=1)
        ]
    return expected


def test_graph_is_layered_and_has_high_recall_with_dense_cluster():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    graph = SmallWorld.build(vectors, degree=12, beam=48)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    for node, row in enumerate(graph.layers[0]):
        neighbours = row[row != NO_NODE].tolist()
        assert neighbours and len({node, *neighbours}) == len(neighbours) + 1
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[:10]
        for query in vectors[:100]
    ]
    _, actual = graph.search(vectors[:100], 64)
    assert (
        np.mean(
            [
                np.isin(expected_ids, actual_ids[:10])
                for expected_ids, actual_ids in zip(expected, actual)
            ]
        )
        > 0.95
    )


def test_persisted_index_contains_all_rows_and_reports_recall(
    spark, many_tasks, tmp_path
):
    rows = list(enumerate(np.random.default_rng(6).normal(size=(3000, 32)).tolist()))
    vectors = embeddings(spark, rows)
    build_index(vectors, degree=4, shard_rows=600).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    query_vectors = vectors.filter("vec_id % 100 = 0")
    assert sorted(n for row in index.collect() for n in row.vec_ids) == list(
        range(3000)
    )
    narrow_beam_rows = nearest_neighbours(
        index, query_vectors, beam=1, queries_per_task=8
    ).collect()
    hits = {(row.query_id, row.vec_id) for row in narrow_beam_rows} & {
        r[::2] for r in brute_force_neighbours(rows, 100)
    }
    assert (
        measure_recall(index, query_vectors, beam=1)
        == len(hits) / 300
        < measure_recall(index, query_vectors)
    )


def test_handles_ties_duplicates_and_edge_cases(spark):
    rows = [(n, [1.0, 2.0]) for n in range(100)] + [
        (200, [3e38, 0.0]),
        (250, [1.0, 2.5]),
    ]
    input_rows = [
        *rows,
        *rows[:3],
        *make_invalid_vectors(2),
        (300, [0.0, -0.0]),
        (350, []),
    ]
    vectors = with_conflicting_columns(embeddings(spark, input_rows), "score", "rank")
    actual = nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 50 = 0"))
    assert_same_rows(actual, brute_force_neighbours(rows, 50))


def test_handles_fewer_than_k_candidates_and_mixed_dimensions(spark):
    for rows, expected in (([], []), ([(0, [3.0]), (1, [0.0, 4.0])], [(0, 1, 1, 5.0)])):
        vectors = embeddings(spark, rows)
        actual = nearest_neighbours(build_index(vectors), vectors.filter("vec_id = 0"))
        assert_same_rows(actual, expected)


def test_job_has_high_recall_and_exact_distances(spark):
    data_dir = sample_dir("sf0.1")
    rows = (
        queries.read_embeddings(spark, data_dir).select("vec_id", "embedding").collect()
    )
    expected = {
        (query_id, vec_id): distance
        for query_id, _, vec_id, distance in brute_force_neighbours(rows, 100)
    }
    actual = {
        row[::2]: row.score
        for row in queries.nearest_embeddings(spark, data_dir).collect()
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.98 * len(expected)
    assert all(abs(actual[pair] - expected[pair]) < 1e-12 for pair in hits)

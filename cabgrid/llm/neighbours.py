"""Approximate nearest neighbour search using one small-world graph per shard.

The index is a regular table that can be saved and queried later. It has one row per node, with the
shard id (`block`), the node id within that shard, the `vector`, the `vec_ids` that share the vector,
and the `neighbours` from all of the node's layers flattened into one array.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, explode, lit, pmod, sequence

from cabgrid.llm.arrays import lengths_to_offsets, concat_ranges
from cabgrid.llm.frames import stored_steps
from cabgrid.llm.small_world import BATCH, NO_NODE, SmallWorld
from cabgrid.llm.vectors import (
    QUERIES_PER_TASK,
    QueryBatches,
    top_k_indices,
    build_match_table,
    to_padded_matrices,
    merge_top_k,
    usable_vectors,
)
from cabgrid.session import materialize, working_tables

SHARD_ROWS = 10_000
SEARCH_BEAM = 128
INDEX_SCHEMA = "block int, node int, vector array<double>, vec_ids array<long>, neighbours array<int>"


def _nonzero_vectors(df: DataFrame) -> DataFrame:
    return usable_vectors(df).filter(exists("vector", lambda component: component != 0))


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values.ravel()
    )


def _rescale_for_float32(vectors: np.ndarray) -> np.ndarray:
    """Centre, scale and cast vectors to float32, which is precise enough for selecting edges."""
    centred = vectors - np.median(vectors, axis=0)
    scale = np.median(np.abs(centred).max(axis=1)) or 1
    return np.clip(centred / scale, -1e15, 1e15).astype(np.float32)


def _index_shard(degree: int, beam: int, shard: pa.Table) -> pa.Table:
    # Deduplicate vectors: a large group of identical ones would only link to each other.
    unique_vectors, inverse = np.unique(
        to_padded_matrices(shard)[0], axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = SmallWorld.build(
        _rescale_for_float32(unique_vectors[permutation]), degree, beam
    )
    ids = shard["vec_id"].to_numpy()
    nodes = np.argsort(permutation)[inverse]
    source_nodes = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
    neighbours = np.concatenate(graph.layers)[np.argsort(source_nodes, kind="stable")]
    return pa.table(
        {
            "block": shard["block"][: len(unique_vectors)],
            "node": np.arange(len(unique_vectors), dtype=np.int32),
            "vector": _to_list_array(
                unique_vectors[permutation], np.full(*unique_vectors.shape)
            ),
            "vec_ids": _to_list_array(
                ids[np.lexsort((ids, nodes))], np.bincount(nodes)
            ),
            "neighbours": _to_list_array(
                neighbours, np.bincount(source_nodes) * neighbours.shape[1]
            ),
        }
    )


def build_index(
    vectors: DataFrame, degree: int = 16, beam: int = 64, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Index each `embedding` by `vec_id`, in shards of up to roughly `shard_rows` rows.

    Each vector is linked to `degree` of the `beam` nearest candidates found during insertion. Rows
    are skipped if the id or vector is null, the vector is zero or empty, or a component is null or
    non-finite. Duplicate rows count once. Shorter vectors are zero-padded. Other columns are
    ignored. Empty input returns an empty index.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    with stored_steps(vectors.sparkSession) as persist_result:
        valid_vectors = materialize(_nonzero_vectors(vectors))
        num_shards = max(math.ceil(valid_vectors.count() / shard_rows), 1)
        return persist_result(
            valid_vectors.withColumn(
                "block", pmod(F.hash("vec_id", "vector"), lit(num_shards))
            )
            .repartitionById(num_shards, "block")
            .groupBy("block")
            .applyInArrow(lambda shard: _index_shard(degree, beam, shard), INDEX_SCHEMA)
        )


def _layers(shard: pa.Table) -> list[np.ndarray]:
    """Rebuild the layers of a shard sorted by node. Its last node is only in the base layer."""
    lengths = pc.list_value_length(shard["neighbours"]).to_numpy()
    adjacency = pc.list_flatten(shard["neighbours"]).to_numpy().reshape(-1, lengths[-1])
    levels = concat_ranges(0, lengths // lengths[-1])
    return [adjacency[levels == level] for level in range(levels.max() + 1)]


def _brute_force_search(
    vectors: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    squared_distances = np.array(
        [np.square(vectors - query).sum(axis=1) for query in queries]
    )
    nodes = np.argsort(squared_distances, axis=1)[:, :k]
    return np.take_along_axis(squared_distances, nodes, axis=1), nodes


def _search_shard(
    k: int, beam: int | None, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Find each query's top `k` in a shard by beam search, or by brute force if `beam` is None."""
    shard = shard.sort_by("node")
    vectors, query_vectors = to_padded_matrices(shard, queries)
    graph = SmallWorld(vectors, _layers(shard))
    all_ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    id_counts = pc.list_value_length(shard["vec_ids"]).to_numpy()
    id_offsets = lengths_to_offsets(id_counts)
    query_ids = queries["query_id"].to_numpy()
    matches = []
    for start in range(0, len(query_vectors), BATCH):
        batch = query_vectors[start : start + BATCH]
        if beam is None:
            squared_distances, nodes = _brute_force_search(vectors, batch, k + 1)
        else:
            squared_distances, nodes = graph.search(batch, max(beam, k + 1))
        is_valid = nodes != NO_NODE
        counts = np.minimum(id_counts[nodes[is_valid]], k + 1)
        ids = all_ids[concat_ranges(id_offsets[nodes[is_valid]], counts)]
        query_rows = start + np.repeat(is_valid.nonzero()[0], counts)
        distances = np.repeat(np.sqrt(squared_distances[is_valid]), counts)
        non_self = (ids != query_ids[query_rows]).nonzero()[0]
        top_k = non_self[
            top_k_indices(query_rows[non_self], distances[non_self], ids[non_self], k)
        ]
        matches.append(
            build_match_table(queries, query_rows[top_k], ids[top_k], distances[top_k])
        )
    return pa.concat_tables(matches)


def _search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int | None,
    queries_per_task: int,
) -> DataFrame:
    with stored_steps(index.sparkSession) as persist_result:
        batches = QueryBatches(_nonzero_vectors(queries), queries_per_task)
        last_shard = index.agg(F.max("block")).first()[0] or 0
        shard_queries = batches.rows.withColumn(
            "block", explode(sequence(lit(0), lit(last_shard)))
        )
        matches = batches.meet(
            shard_queries, index, partial(_search_shard, k, beam), "double"
        )
        return persist_result(merge_top_k(matches, col("score"), k))


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = SEARCH_BEAM,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours across all shards.

    Returns `query_id`, `rank`, `vec_id` and `score` (double-precision Euclidean distance). Ties go
    to the smaller id, and a query never matches its own id. A wider `beam` improves recall. Queries
    follow the input rules of `build_index`; distinct vectors that share an id are queried and
    matched separately. The result is empty if the index or query set is empty.
    """
    return _search(index, queries, k, beam, queries_per_task)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int = 10, beam: int = SEARCH_BEAM
) -> float:
    """Compute recall@k against a brute-force search, counting distance ties as hits."""
    with working_tables():
        ground_truth = _search(index, queries, k, None, QUERIES_PER_TASK)
        radii = ground_truth.groupBy("query_id").agg(
            (F.max("score") * (1 + 1e-12)).alias("radius")
        )
        matches = nearest_neighbours(index, queries, k, beam).join(radii, "query_id")
        expected_count = ground_truth.count()
        return (
            matches.filter("score <= radius").count() / expected_count
            if expected_count
            else 1.0
        )

"""Exact maximum inner product search (MIPS) with norm-based and SVD-based pruning.

Implements Li, Chan, Yiu and Mamoulis, "FEXIPRO: fast and exact inner product retrieval in
recommender systems" (2017). Vectors are scanned by descending norm, and a query terminates once the
product of the norms is below its k-th best score. Until then, a singular value decomposition
concentrates most of each inner product in a few leading coordinates. The Cauchy-Schwarz inequality
bounds the residual, and only vectors whose upper bound reaches the k-th score are scored in full.

The same pruning applies across tasks: the block with the largest norms is searched first, and each
query is then routed only to the blocks that could still improve its scores.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    posexplode,
    spark_partition_id,
    sqrt,
    transform,
    when,
)

from cabgrid.llm.arrays import index_in_run
from cabgrid.llm.frames import stored_steps
from cabgrid.llm.vectors import (
    QUERIES_PER_TASK,
    QueryBatches,
    top_k_indices,
    block_count,
    build_match_table,
    to_padded_matrices,
    merge_top_k,
    usable_vectors,
)
from cabgrid.session import materialize

BLOCK_ROWS = 65_536
# Fraction of the total energy (squared singular values) captured by the leading coordinates.
LEADING_ENERGY_RATIO = 0.85
# Pad bounds by this fraction of the product of the norms, well above any rounding error.
MARGIN = 1e-6
# Queries and vectors are compared in STEP x STEP tiles.
STEP = 256
# Inner products of integer vectors with norms below this limit cannot overflow int64.
MAX_NORM = 2.0**31


def _bounding(vectors: np.ndarray, norms: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return low-dimensional vectors whose inner products upper-bound those of the originals."""
    projected = vectors @ basis.T
    residuals = np.sqrt(np.maximum(norms**2 - (projected**2).sum(axis=1), 0))
    return np.column_stack([projected, residuals, norms * MARGIN**0.5])


class NormSortedBlock:
    """Integer vectors sorted by descending norm, with their leading singular vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        _, singular_values, components = np.linalg.svd(
            np.linalg.qr(vectors, "r"), full_matrices=False
        )
        energy = np.cumsum(singular_values**2)
        self._basis = components[
            : energy.searchsorted(LEADING_ENERGY_RATIO * energy[-1]) + 1
        ]
        self._bounding = _bounding(self._vectors, self._lengths, self._basis)
        self.full_products = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top `k` matches that score at or above its threshold.

        The result has three rows: query indices, vector IDs and scores.
        """
        norms = np.linalg.norm(queries, axis=1)
        thresholds = thresholds.copy()
        bound_vectors = _bounding(queries, norms, self._basis)
        top_k = np.empty((3, 0), np.int64)
        for start in range(0, len(self._ids), STEP):
            active = (
                norms * self._lengths[start] * (1 + MARGIN) >= thresholds
            ).nonzero()[0]
            if not len(active):
                break
            upper_bounds = (
                bound_vectors[active] @ self._bounding[start : start + STEP].T
            )
            query_idx, vector_idx = (upper_bounds >= thresholds[active, None]).nonzero()
            query_idx = active[query_idx]
            vector_idx = start + vector_idx
            self.full_products += len(query_idx)
            ids = self._ids[vector_idx]
            scores = np.einsum(
                "ij,ij->i", queries[query_idx], self._vectors[vector_idx]
            )
            is_candidate = (scores >= thresholds[query_idx]) & (
                ids != query_ids[query_idx]
            )
            top_k = np.hstack(
                [top_k, np.stack([query_idx, ids, scores])[:, is_candidate]]
            )
            top_k = top_k[:, top_k_indices(top_k[0], -top_k[2], top_k[1], k)]
            filled_queries, _, kth_scores = top_k[:, index_in_run(top_k[0]) == k - 1]
            thresholds[filled_queries] = kth_scores
        return top_k


def _search(k: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    vectors, query_vectors = to_padded_matrices(block, queries)
    index = NormSortedBlock(block["vec_id"].to_numpy(), vectors)
    ids = queries["query_id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    matches = []
    for start in range(0, len(queries), STEP):
        batch = slice(start, start + STEP)
        matches.append(
            build_match_table(
                queries[batch],
                *index.search(ids[batch], query_vectors[batch], thresholds[batch], k),
            )
        )
    return pa.concat_tables(matches)


def _quantize(df: DataFrame, scale: float) -> DataFrame:
    quantized = transform("vector", lambda component: floor(component * scale))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    vectors_df = usable_vectors(df).withColumn("vector", quantized)
    return vectors_df.withColumn("length", sqrt(squared_norm)).filter(
        col("length") < MAX_NORM
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_rows: int = BLOCK_ROWS,
    queries_per_task: int = QUERIES_PER_TASK,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x),
    so scores are exact integers. Ties go to the smaller ID, and a query never matches its own ID.

    Rows are dropped if their ID or vector is null, a component is null or non-finite, or the norm
    is large enough to overflow scores. Rows are deduplicated, but distinct vectors that share an
    ID are queried and matched separately. Vectors with fewer dimensions, including empty ones, are
    zero-padded. Other columns are ignored. The result is empty if either input is empty.
    """
    search = partial(_search, k)
    with stored_steps(vectors.sparkSession) as keep:
        batches = QueryBatches(_quantize(queries, scale), queries_per_task)
        quantized_df = materialize(_quantize(vectors, scale))
        num_blocks = block_count(quantized_df, block_rows)
        partitioned_df = quantized_df.repartitionByRange(
            num_blocks, desc("length"), "vec_id"
        )
        blocks_df = materialize(
            partitioned_df.withColumn("block", spark_partition_id())
        )
        max_norm_by_block = dict(blocks_df.groupBy("block").max("length").collect())

        initial_probes_df = batches.rows.withColumns(
            {"block": lit(0), "floor": lit(-np.inf)}
        )
        initial_matches_df = materialize(
            batches.meet(
                initial_probes_df, blocks_df.filter("block = 0"), search, "long"
            )
        )
        threshold = when(count("*") == k, F.min("score").cast("double")).alias("floor")
        thresholds_df = batches.rows.join(
            initial_matches_df.groupBy("query").agg(threshold), "query", "left"
        )
        max_norms = lit(
            np.array([max_norm_by_block.get(block, 0.0) for block in range(num_blocks)])
        )
        probes_df = (
            thresholds_df.fillna(-np.inf, "floor")
            .select("*", posexplode(max_norms).alias("block", "longest"))
            .filter(f"block > 0 AND length * longest * {1 + MARGIN} >= floor")
        )
        remaining_matches_df = batches.meet(
            probes_df, blocks_df.filter("block > 0"), search, "long"
        )
        return keep(
            merge_top_k(
                initial_matches_df.union(remaining_matches_df), desc("score"), k
            )
        )

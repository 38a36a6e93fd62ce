"""Shared helpers for exact and approximate vector search: input cleaning, blocking and merging."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, forall, lit, pmod, sequence

from cabgrid.llm.arrays import index_in_run
from cabgrid.llm.frames import materialize_with_row_id
from cabgrid.operators.top import top
from cabgrid.session import parallelism

QUERIES_PER_TASK = 32_768


def usable_vectors(df: DataFrame) -> DataFrame:
    """Return distinct (`vec_id`, `vector`) rows with a non-null id and only finite doubles."""
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(col("vec_id").isNotNull() & is_finite).distinct()


def block_count(df: DataFrame, block_rows: int) -> int:
    """Return a block count that uses all cores, with at most about `block_rows` rows per block."""
    return max(math.ceil(df.count() / block_rows), parallelism(df.sparkSession))


class QueryBatches:
    """Materialized query vectors, each with a unique `query` id, in batches of bounded size."""

    def __init__(self, vectors: DataFrame, batch_size: int = QUERIES_PER_TASK):
        self.rows = materialize_with_row_id(
            vectors.withColumnRenamed("vec_id", "query_id"), "query"
        )
        self._batches = max(math.ceil(self.rows.count() / batch_size), 1)

    def meet(
        self,
        routed_queries: DataFrame,
        blocks: DataFrame,
        search: Callable[[pa.Table, pa.Table], pa.Table],
        score_type: str,
    ) -> DataFrame:
        """Cogroup each `block` with each batch of queries routed to it, and apply `search`."""

        def search_block(block: pa.Table, queries: pa.Table) -> pa.Table:
            return (
                search(block, queries) if len(block) and len(queries) else pa.table({})
            )

        all_batch_ids = explode(sequence(lit(0), lit(self._batches - 1)))
        query_batch_id = pmod(F.hash("query"), lit(self._batches))
        return (
            blocks.withColumn("batch", all_batch_ids)
            .groupBy("block", "batch")
            .cogroup(
                routed_queries.withColumn("batch", query_batch_id).groupBy(
                    "block", "batch"
                )
            )
            .applyInArrow(
                search_block,
                f"query long, query_id long, vec_id long, score {score_type}",
            )
        )


def to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's `vector` column to a matrix, zero-padded to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = []
    for table, vector_lengths in zip(tables, lengths):
        values = pc.list_flatten(table["vector"]).to_numpy()
        matrices.append(np.zeros((len(table), width), values.dtype))
        matrices[-1][np.arange(width) < vector_lengths[:, None]] = values
    return matrices


def top_k_indices(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's `k` lowest costs, ordered by query, cost, then id."""
    order = np.lexsort((ids, costs, queries))
    return order[index_in_run(queries[order]) < k]


def build_match_table(
    queries: pa.Table, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    """Build a search result table of matched ids and scores for the given `rows` of `queries`."""
    query_keys = queries.select(["query", "query_id"]).take(rows)
    return query_keys.append_column("vec_id", pa.array(ids)).append_column(
        "score", pa.array(scores)
    )


def merge_top_k(matches: DataFrame, score_order: Column, k: int) -> DataFrame:
    """Merge per-block matches into the global top `k` for each query."""
    top_matches = top(matches, ["query"], [score_order, col("vec_id")], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")

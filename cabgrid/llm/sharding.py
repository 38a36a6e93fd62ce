"""Balanced sharding that co-locates linked documents, using balanced label propagation.

The method follows Ugander and Backstrom, "Balanced label propagation for partitioning massive
graphs" (2013). Linked documents start in random shards. Each pass proposes moving documents to
their neighbours' shards, and each shard accepts the highest-gain moves up to its quota. Unlinked
documents do not affect the edge cut, so they are assigned last to balance the shards.

Only DataFrame operations are used, and no task holds a whole shard or neighbourhood.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cabgrid.llm.frames import (
    skew_join_aggregate,
    materialize_with_row_id,
    unpack_row,
    stored_steps,
    pack_row,
)
from cabgrid.operators.sequences import scan, sum_before
from cabgrid.session import IterationCheckpointer, materialize

NODE_COLUMNS = ("node", "weight", "lot")


@dataclass(frozen=True)
class ShardingConfig:
    """The number of shards and the maximum number of label propagation passes.

    During propagation a shard may exceed its capacity by the fraction `slack`; otherwise no
    document could move between full shards. The overflow is reassigned at the end.
    """

    shards: int = 40
    passes: int = 10
    slack: float = 0.1


def _lookup_by_shard(values: list[float], shard_col: str) -> Column:
    return lit(values)[col(shard_col)]


def _shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").sum("weight").collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _build_edges(nodes: DataFrame, links: DataFrame | None) -> DataFrame:
    """Build edges in both directions. Each group forms a star around one member, not a clique."""
    members = nodes.filter(col("group").isNotNull())
    hub = F.min(struct("lot", "node"))["node"].alias("neighbour")
    hubs = (
        members.groupBy("group")
        .agg(hub, count("*").alias("members"))
        .filter("members > 1")
    )
    pairs = skew_join_aggregate(members, hubs, "group").select("node", "neighbour")
    if links is not None:
        ids = materialize(nodes.groupBy("doc_id").agg(F.min("node").alias("node")))
        linked = links.select("doc_id", "other_id").join(
            ids.toDF("doc_id", "node"), "doc_id"
        )
        linked = linked.join(ids.toDF("other_id", "neighbour"), "other_id")
        pairs = pairs.union(linked.select("node", "neighbour"))
    reverse_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    symmetric_edges = inline(array(struct("node", "neighbour"), reverse_edge))
    return pairs.filter("node != neighbour").select(symmetric_edges).distinct()


def _with_votes(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's intra-shard edge count (`at_home`) and two candidate shards.

    `most` is the shard with the most neighbours; `senior` has the highest-degree neighbour.
    """
    assignments = materialize(assignments)
    neighbours = assignments.selectExpr(
        "node AS neighbour", "shard AS target", "seniority"
    )
    votes = (
        edges.join(neighbours, "neighbour")
        .groupBy("node", "target")
        .agg(count("*").alias("votes"), F.max("seniority").alias("voter"))
    )
    local_votes = when(col("target") == col("shard"), col("votes")).otherwise(0)
    return (
        assignments.join(votes, "node")
        .groupBy(*NODE_COLUMNS, "seniority", "shard")
        .agg(
            F.sum(local_votes).alias("at_home"),
            F.max(struct("votes", "voter", "target")).alias("most"),
            F.max(struct("voter", "votes", "target")).alias("senior"),
        )
    )


def _propose_moves(node_votes: DataFrame, iteration: int) -> DataFrame:
    """Return the proposed moves for one pass, with the increase in edge cut as each move's `cost`.

    Neighbours moving simultaneously would swap shards indefinitely. To avoid this, the first pass
    moves documents to the shard of their highest-degree neighbour, and later passes alternate
    between moves to higher-numbered and lower-numbered shards.
    """
    candidate = col("most" if iteration else "senior")
    cost = col("at_home") - candidate["votes"]
    if iteration:
        should_move = (cost < 0) & (
            (candidate["target"] > col("shard")) == (iteration % 2 == 1)
        )
    else:
        should_move = (candidate["voter"] > col("seniority")) & (
            candidate["target"] != col("shard")
        )
    return node_votes.filter(should_move).select(
        *NODE_COLUMNS, candidate["target"].alias("target"), cost.alias("cost")
    )


def _limit_to_capacity(
    candidates: DataFrame, shard_col: str, capacities: list[float]
) -> DataFrame:
    """Keep the candidates that fit within each shard's capacity, lowest `cost` first."""
    ranked = scan(
        candidates, [shard_col], ["cost", "lot", "node"], ahead=sum_before("weight")
    )
    return materialize(
        ranked.filter(
            col("ahead") + col("weight") <= _lookup_by_shard(capacities, shard_col)
        )
    )


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, capacities: list[int], config: ShardingConfig
) -> DataFrame:
    """Assign linked documents to shards, iterating until convergence or the pass limit."""
    initial_assignments = nodes.join(edges.groupBy("node").count(), "node").select(
        *NODE_COLUMNS,
        struct("count", "lot", "node").alias("seniority"),
        pmod("lot", lit(config.shards)).cast("int").alias("shard"),
    )
    checkpointer = IterationCheckpointer()
    node_votes = checkpointer.save(_with_votes(initial_assignments, edges))
    last_move_iteration = 0
    for iteration in range(config.passes):
        if iteration > last_move_iteration + 2:
            break
        proposals = _propose_moves(node_votes, iteration)
        if proposals.isEmpty():
            continue
        loads = _shard_loads(node_votes, config.shards)
        quotas = [
            capacity * (1 + config.slack) - load
            for capacity, load in zip(capacities, loads)
        ]
        moves = _limit_to_capacity(proposals, "target", quotas).select("node", "target")
        if not moves.isEmpty():
            shard = coalesce("target", "shard").alias("shard")
            updated = node_votes.join(moves, "node", "left").select(
                *NODE_COLUMNS, "seniority", shard
            )
            node_votes = checkpointer.save(_with_votes(updated, edges))
            last_move_iteration = iteration
    return node_votes


def _fill_remaining_capacity(
    nodes: DataFrame, assigned: DataFrame, capacities: list[int]
) -> DataFrame:
    """Fill each shard's remaining capacity with unassigned documents, by cumulative weight."""
    loads = _shard_loads(assigned, len(capacities))
    bounds = list(
        accumulate(capacity - load for capacity, load in zip(capacities, loads))
    )
    unassigned = nodes.select(*NODE_COLUMNS).join(assigned, "node", "anti")
    with_offsets = scan(unassigned, [], ["lot", "node"], ahead=sum_before("weight"))
    midpoint = col("ahead") + col("weight") / 2
    shard = size(F.filter(lit(bounds), lambda bound: bound < midpoint)).alias("shard")
    return with_offsets.select(*NODE_COLUMNS, shard).union(
        assigned.select(*NODE_COLUMNS, "shard")
    )


def assign_shards(
    docs: DataFrame,
    config: ShardingConfig = ShardingConfig(),
    group: Column | None = None,
    links: DataFrame | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """Add each row's `shard` and `slot`; slots are contiguous from 0, in pseudorandom order.

    Rows are linked if they have the same `group`, or if `links` pairs their ids as `doc_id` and
    `other_id`. Shard row counts differ by at most one. If a `weight` is given, such as a size in
    bytes, each shard's total instead differs from an equal share by at most the largest weight.
    Balance takes priority: a group that is too large for a shard is split.

    Null groups create no links, and links to null or unknown ids are ignored. A duplicate id is
    linked through one of its rows. Duplicate rows each get a slot. Weights that are null or below
    1 count as 1. Ties are broken by a hash of the id. Existing `shard` and `slot` columns are
    overwritten. Empty input produces empty output.
    """
    nodes = materialize_with_row_id(
        docs.select(
            pack_row(docs),
            "doc_id",
            xxhash64("doc_id").alias("lot"),
            (lit(None).cast("int") if group is None else group).alias("group"),
            greatest(lit(weight).cast("long"), lit(1)).alias("weight"),
        ),
        "node",
    )
    base_capacity, remainder = divmod(
        nodes.agg(F.sum("weight")).first()[0] or 0, config.shards
    )
    capacities = [base_capacity + (shard < remainder) for shard in range(config.shards)]
    with stored_steps(docs.sparkSession) as store_result:
        node_votes = _propagate_labels(
            nodes, materialize(_build_edges(nodes, links)), capacities, config
        )
        candidates = node_votes.select(
            *NODE_COLUMNS, "shard", (-col("at_home")).alias("cost")
        )
        assignments = materialize(
            _fill_remaining_capacity(
                nodes, _limit_to_capacity(candidates, "shard", capacities), capacities
            )
        )
        with_sort_key = assignments.select(
            "node", "shard", xxhash64("lot").alias("draw")
        )
        slots = store_result(
            scan(with_sort_key, ["shard"], ["draw", "node"], slot=sum_before(lit(1)))
        )
    return unpack_row(nodes.join(slots, "node"), docs.columns, "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard` and sorted by `slot`."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)

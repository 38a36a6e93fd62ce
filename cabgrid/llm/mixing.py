"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled for each epoch. A document's virtual finish time is
the cumulative size of its queue, including the document, divided by the source's target. Queues
are merged by finish time and truncated at the budget, so the target proportions hold throughout
the mix. Both running totals are range-partitioned, so no task holds an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from cabgrid.llm.frames import (
    materialize_with_row_id,
    unpack_row,
    stored_steps,
    pack_row,
)
from cabgrid.operators.sequences import scan, sum_before
from cabgrid.session import broadcast_if_small, materialize


def _source_sort_key() -> Column:
    """Return a non-null key for `source` that sorts by code point, with null sources last."""
    return coalesce(concat(lit("+"), col("source")), lit("-")).alias("queue")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in sorted order with nulls last."""
    with stored_steps(docs.sparkSession) as persist_result:
        sources = docs.select("source").distinct().select("source", _source_sort_key())
        ranked = scan(sources, [], ["queue"], place=sum_before(lit(1)))
        weights = array(*(lit(float(weight)) for weight in cycle))
        return persist_result(
            ranked.select("source", weights[col("place") % len(cycle)].alias("weight"))
        )


def _fill_level(sources: DataFrame, budget: float, limit: Column) -> float:
    """Compute the target per unit weight by water-filling `budget`, capping sources at `limit`."""
    level = 0.0
    while True:
        is_capped = limit <= col("weight") * level
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, limit)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_source_targets(
    df: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    is_valid = (col("weight") > 0) & (col("weight") < float("inf"))
    source_weights = (
        weights.filter(is_valid)
        .groupBy(_source_sort_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = df.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "queue", "left").fillna({"weight": 0})
    )
    limit = col("source_size").cast("double") * max_epochs
    target = least(limit, col("weight") * _fill_level(sources, budget, limit))
    return broadcast_if_small(
        sources.select("queue", "source_size", target.alias("target"))
    )


def _schedule(df: DataFrame, budget: float, max_epochs: int, seed: int) -> DataFrame:
    """Return each sampled row's `positions` in the mix, keyed by its row id (`number`)."""
    samples = df.filter("size > 0 AND target > 0").select(
        *("number", "queue", "size", "target", "identity"),
        explode(sequence(lit(1), lit(max_epochs))).alias("epoch"),
    )
    samples = samples.withColumn("lot", xxhash64("identity", "epoch", lit(seed)))
    queued = scan(
        samples, ["queue"], ["epoch", "lot", "number"], served=sum_before("size")
    )
    finish_time = (col("served") + col("size")) / col("target")
    merged = scan(
        queued.select("number", "queue", "size", finish_time.alias("finish")),
        [],
        ["finish", "queue", "number"],
        spent=sum_before("size"),
        position=sum_before(lit(1)),
    )
    return (
        merged.filter(col("spent") + col("size") / 2 <= budget)
        .groupBy("number")
        .agg(sort_array(collect_list("position")).alias("positions"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample whole documents for a mix with a budget of `budget_share` times their total `size`.

    `weights` contains a `weight` per `source`. The budget is allocated by weight, with each target
    capped at `max_epochs` times the source size and any excess redistributed to the other sources.
    Adds `size`, `source_size`, `target`, `positions` (numbered consecutively from 0 across the mix;
    empty for unsampled rows) and `taken` (size times the number of positions). The result is
    deterministic for a given `seed`.

    A null source forms its own group. Sources without a positive weight and rows with a null or
    non-positive size are never sampled. Duplicate rows count as separate documents, and `doc_id`
    may be null because it only seeds the shuffle. Ties in finish time are broken by source.
    Existing output columns are overwritten. Empty input returns an empty DataFrame.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    doc_size = greatest(size.cast("long"), lit(0)).alias("size")
    df = materialize_with_row_id(
        docs.select(pack_row(docs), "doc_id", _source_sort_key(), doc_size), "number"
    )
    budget = budget_share * (df.agg(F.sum("size")).first()[0] or 0)
    df = df.join(_compute_source_targets(df, weights, budget, max_epochs), "queue")
    with stored_steps(docs.sparkSession) as persist_result:
        hashed = df.withColumn("identity", xxhash64("doc_id", "size"))
        schedule = persist_result(_schedule(hashed, budget, max_epochs, seed))
    mix_plan = (
        df.join(schedule, "number", "left")
        .withColumn("positions", coalesce("positions", array()))
        .withColumn("taken", col("size") * F.size("positions"))
    )
    return unpack_row(
        mix_plan, docs.columns, "size", "source_size", "target", "taken", "positions"
    )


def expand_mix(mix_plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per sampled `position`."""
    return mix_plan.withColumn("position", explode("positions")).drop("positions")

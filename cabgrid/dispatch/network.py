"""Graph algorithms over the city, with areas as nodes and rides as edges.

The edge table grows with ride volume, so it stays distributed and partitioned by target. The
iteration state has one row per area (at most `geo.MAX_AREAS`) and is broadcast, so an iteration
needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    shiftleft,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from cabgrid.functions import geo, ride
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators import quantiles
from cabgrid.session import IterationCheckpointer, cached, materialize, parallelism

DAMPING = 0.85
JUMP = "jump"
HOP_BITS = geo.MAX_AREAS.bit_length()


def _edge_columns() -> list[Column]:
    return [col("start_cell_id").alias("source"), col("end_cell_id").alias("target")]


def _propagate(
    edges: DataFrame,
    values: DataFrame,
    message_agg: Column,
    has_converged: Callable[[Column, Column], Column],
    steps_per_check: int,
) -> DataFrame:
    """Update each `area` with `message_agg` over its incoming edges and their sources' `value`,
    iterating until the aggregate `has_converged(old, new)` is true.

    Every area must have a self-loop.
    """
    checkpointer = IterationCheckpointer()
    previous_value = F.max(when(col("source") == col("target"), col("value")))
    with cached(edges.repartition(parallelism(edges.sparkSession), "target")) as edges:
        while True:
            for _ in range(steps_per_check):
                sources = values.select(col("area").alias("source"), "value")
                values = (
                    edges.join(broadcast(sources), "source")
                    .groupBy(col("target").alias("area"))
                    .agg(message_agg.alias("value"), previous_value.alias("before"))
                )
            values = checkpointer.save(values)
            if values.agg(has_converged(col("before"), col("value"))).first()[0]:
                return values.drop("before")


def flow_rank(
    rides: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each area's PageRank `score`, treating every ride as an edge.

    Random jumps go through a virtual node, so each iteration is a simple sum over edges. Self-loops
    (rides within an area) are removed from the random walk and modelled as a longer dwell time.
    The scores are the same, but areas dominated by self-loops no longer slow convergence.
    """
    source = col("source")
    target = col("target")
    area = col("area")
    flows = materialize(rides.groupBy(*_edge_columns()).agg(count("*").alias("rides")))
    self_loop_rides = when(source == target, col("rides")).otherwise(0)
    endpoints = explode_structs(
        make_struct(area=source, starts=col("rides"), within=self_loop_rides),
        make_struct(area=target, starts=0, within=0),
    )
    prob_per_ride = zeroifnull(try_divide(lit(damping), F.sum("starts")))
    areas = materialize(
        flows.select(endpoints)
        .groupBy("area")
        .agg(
            prob_per_ride.alias("per_ride"),
            (1 - prob_per_ride * F.sum("starts")).alias("jumps"),
            (1 / (1 - prob_per_ride * F.sum("within"))).alias("stay"),
        )
    )
    uniform_prob = 1 / max(areas.count(), 1)
    transition_prob = col("rides") * col("per_ride") * col("stay")
    ride_edges = (
        flows.filter(source != target)
        .join(broadcast(areas), source == area)
        .select(source, target, transition_prob.alias("chance"))
    )
    # A self-loop on the virtual node makes the walk aperiodic, which prevents oscillation.
    self_loop_prob = 0.25
    jump_edges = areas.select(
        explode_structs(
            make_struct(source=area, target=area, chance=0.0),
            make_struct(source=area, target=JUMP, chance=col("jumps") * col("stay")),
            make_struct(
                source=JUMP, target=area, chance=(1 - self_loop_prob) * uniform_prob
            ),
            make_struct(source=JUMP, target=JUMP, chance=self_loop_prob * uniform_prob),
        )
    )
    visits = _propagate(
        ride_edges.unionByName(jump_edges),
        areas.select("area", lit(uniform_prob).alias("value")),
        F.sum(col("value") * col("chance")),
        lambda old, new: zeroifnull(F.sum(F.abs(new - old))) < tolerance,
        steps_per_check=8,
    )
    raw_score = col("value") * col("stay")
    nodes = visits.join(broadcast(areas), "area")
    return nodes.select(
        "area", (raw_score / nodes.agg(F.sum(raw_score)).scalar()).alias("score")
    )


def fastest_paths(curated: DataFrame, source_area: str | None = None) -> DataFrame:
    """Compute the minimum `travel_secs` to each reachable area, breaking ties by fewest `hops`.

    Edges are weighted by median ride duration. Paths start at `source_area`, which defaults to the
    area with the most pickups.
    """
    source, target = col("source"), col("target")
    routes = materialize(
        quantiles.summarize(
            quantiles.build_histogram(
                curated, _edge_columns(), ride.duration_secs().alias("secs")
            ),
            ["source", "target"],
            "secs",
            F.sum("n").alias("rides"),
            quantiles.lower_median("secs").alias("secs"),
        )
    )
    pickups = routes.groupBy("source").agg(F.sum("rides").alias("rides"))
    if source_area is None:
        busiest = pickups.orderBy(desc("rides"), "source").first()
        source_area = busiest.source if busiest else ""
    # Pack seconds and hops into one integer so that paths sort by seconds, then by hops.
    cost = shiftleft("secs", HOP_BITS) + 1
    nodes = routes.select(explode(array(source, target)).alias("source")).distinct()
    costs = _propagate(
        routes.select(source, target, cost.alias("cost")).union(
            nodes.select(source, source, lit(0))
        ),
        nodes.filter(source == source_area).select(
            source.alias("area"), lit(0).alias("value")
        ),
        F.min(col("value") + col("cost")),
        lambda old, new: count_if(~old.eqNullSafe(new)) == 0,
        steps_per_check=5,
    )
    return costs.select(
        "area",
        lit(source_area).alias("source_area"),
        shiftright("value", HOP_BITS).alias("travel_secs"),
        (col("value") % 2**HOP_BITS).cast("int").alias("hops"),
    )

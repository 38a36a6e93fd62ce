"""Community detection: group areas into districts whose rides are mostly internal.

The search starts from square blocks of cells and increases modularity by moving areas and merging
districts in parallel, until no move gains more than a tolerance. Tables with one row per area or
district are bounded by the grid size, so they are broadcast when joined to the edge list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    every,
    first,
    floor,
    greatest,
    least,
    when,
    zeroifnull,
)

from cabgrid.functions import geo
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators.top import top
from cabgrid.session import IterationCheckpointer, materialize

BLOCK_CELLS = 10
WHOLE_DISTRICT = "*"


def _build_edges(rides: DataFrame) -> DataFrame:
    """Count rides between each pair of distinct areas, emitting each edge in both directions."""
    start = col("start_cell_id")
    end = col("end_cell_id")
    low, high = col("low"), col("high")
    return (
        rides.groupBy(
            least(start, end).alias("low"), greatest(start, end).alias("high")
        )
        .agg(count_if(start != end).alias("rides"))
        .filter(col("rides") > 0)
        .select(
            "rides",
            explode_structs(
                make_struct(area=low, other=high), make_struct(area=high, other=low)
            ),
        )
    )


def _with_district_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.withColumn(
        "home_ends", F.sum("ride_ends").over(Window.partitionBy("home"))
    )


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, total_degree: int
) -> DataFrame:
    """Return the best positive-gain move from `home` to `target` for each `mover`.

    A mover is an area or a whole district. `gain` is the modularity increase times the ride count.
    """
    targets = assignments.select(
        col("area").alias("other"),
        col("home").alias("target"),
        col("home_ends").alias("target_ends"),
    )
    is_internal = col("target") == col("home")
    degree = col("size")
    rides = col("rides")
    candidates = explode_structs(
        make_struct(mover=col("area"), size=col("ride_ends"), ties=rides),
        make_struct(
            mover=WHOLE_DISTRICT, size=col("home_ends"), ties=when(~is_internal, rides)
        ),
    )
    cut_weight = F.sum(when(is_internal, col("ties"))).over(
        Window.partitionBy("home", "mover")
    )
    expected_delta = (
        degree / total_degree * (col("target_ends") - col("home_ends") + degree)
    )
    gains = (
        edges.join(broadcast(assignments), "area")
        .join(broadcast(targets), "other")
        .select("home", "home_ends", "target", "target_ends", candidates)
        .groupBy("home", "mover", "target", "home_ends", "target_ends", "size")
        .agg(F.sum("ties").alias("ties"))
        .withColumn("gain", col("ties") - zeroifnull(cut_weight) - expected_delta)
        .filter(~is_internal & (col("gain") > 0))
    )
    return top(gains, ["home", "mover"], [desc("gain"), asc("target")], 1)


def _select_compatible_moves(proposals: DataFrame, total_degree: int) -> DataFrame:
    """Select proposals that increase modularity when applied together, always including the best.

    A district's best proposal fixes its role: it only loses areas, only gains them or moves whole.
    Moves that share a district then reduce each other's gain by a known penalty, which each
    selected move's gain must exceed.
    """
    is_merge = col("mover") == WHOLE_DISTRICT
    roles = explode_structs(
        make_struct(
            district=col("home"), role=when(is_merge, "moves").otherwise("gives")
        ),
        make_struct(district=col("target"), role="receives"),
    )
    gain_window = Window.partitionBy("district").orderBy(desc("gain"), "home", "mover")
    preceding_window = gain_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        proposals.select("*", roles)
        .withColumn("fits", col("role") == first("role").over(gain_window))
        .withColumn(
            "ahead", F.sum(when(col("fits"), col("size"))).over(preceding_window)
        )
        .groupBy("home", "mover", "target", "size", "gain")
        .agg(every("fits").alias("fits"), zeroifnull(F.sum("ahead")).alias("ahead"))
        .filter(col("fits") & (col("gain") > col("size") / total_degree * col("ahead")))
        .select("home", "mover", "target", "gain")
    )


def _apply_moves(assignments: DataFrame, moves: DataFrame) -> DataFrame:
    is_merge = col("mover") == WHOLE_DISTRICT
    area_moves = moves.select(col("mover").alias("area"), col("target").alias("alone"))
    district_merges = moves.filter(is_merge).select(
        "home", col("target").alias("together")
    )
    return (
        assignments.join(broadcast(area_moves), "area", "left")
        .join(broadcast(district_merges), "home", "left")
        .select(
            "area", "ride_ends", coalesce("alone", "together", "home").alias("home")
        )
    )


def _block_id() -> Column:
    x, y = geo.cell_indices("area")
    return geo.cell_id(floor(x / BLOCK_CELLS), floor(y / BLOCK_CELLS))


def travel_districts(rides: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return each area's `district` and `ride_ends` (weighted degree).

    A district is identified by its lexicographically smallest area ID.
    """
    edges = materialize(_build_edges(rides))
    total_degree = edges.agg(F.sum("rides")).first()[0] or 1
    assignment_checkpointer = IterationCheckpointer()
    move_checkpointer = IterationCheckpointer()
    areas = edges.groupBy("area").agg(F.sum("rides").alias("ride_ends"))
    assignments = assignment_checkpointer.save(
        _with_district_sizes(areas.withColumn("home", _block_id()))
    )
    while True:
        moves = move_checkpointer.save(
            _select_compatible_moves(
                _propose_moves(edges, assignments, total_degree), total_degree
            )
        )
        if moves.filter(col("gain") > tolerance * total_degree / 2).isEmpty():
            district_id = F.min("area").over(Window.partitionBy("home"))
            return assignments.select(
                "area", "ride_ends", district_id.alias("district")
            )
        assignments = assignment_checkpointer.save(
            _with_district_sizes(_apply_moves(assignments, moves))
        )

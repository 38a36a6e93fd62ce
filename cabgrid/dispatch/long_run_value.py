"""Estimate the expected discounted future earnings of a taxi that becomes free in each area.

A *leg* is an idle period in an area plus the ride that follows. Its return is the ride's profit
plus the value of the destination area, both discounted by the leg's duration. An area's value is
the mean return of its legs. The resulting linear system is solved with GMRES (generalized minimal
residual), which, unlike fixed-point iteration, is not slowed by very short rides between areas.

The legs stay distributed. Only vectors with one element per area (at most `geo.MAX_AREAS`) are
broadcast and collected.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct

from cabgrid.functions import ride
from cabgrid.functions.clock import HOUR
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.session import materialize, working_tables

RESTART_STEPS = 80
MAX_RESTARTS = 50


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, error: float
) -> np.ndarray:
    """Solve `matvec(x) = rhs` with restarted GMRES, to the relative residual tolerance `error`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    atol = error * np.linalg.norm(rhs)
    for _ in range(MAX_RESTARTS):
        if (residual_norm := np.linalg.norm(residual)) <= atol:
            return solution
        basis = residual[None] / residual_norm
        hess = np.zeros((RESTART_STEPS + 1, RESTART_STEPS))
        target = np.zeros(RESTART_STEPS + 1)
        target[0] = residual_norm
        for step in range(RESTART_STEPS):
            new_vector = matvec(basis[step])
            for i, basis_vector in enumerate(basis):
                hess[i, step] = basis_vector @ new_vector
                new_vector -= hess[i, step] * basis_vector
            hess[step + 1, step] = np.linalg.norm(new_vector)
            weights = np.linalg.lstsq(hess[:, : step + 1], target)[0]
            if np.linalg.norm(hess[:, : step + 1] @ weights - target) <= atol / 2:
                break
            basis = np.vstack([basis, new_vector / hess[step + 1, step]])
        solution += weights @ basis[: len(weights)]
        residual = rhs - matvec(solution)
    raise ArithmeticError("the values of the areas did not settle")


def _build_edges(
    gaps: DataFrame, curated: DataFrame, half_life_secs: float
) -> DataFrame:
    """Count legs and sum their discount factors and discounted profits per (area, target) pair."""
    next_rides = curated.select(
        col("ride_seq").alias("next_ride_seq"),
        col("end_cell_id").alias("target"),
        ride.duration_secs().alias("ride_secs"),
    )
    discount = F.pow(0.5, (col("idle_secs") + col("ride_secs")) / half_life_secs)
    return (
        gaps.join(next_rides, "next_ride_seq")
        .groupBy(col("from_area").alias("area"), "target")
        .agg(
            count("*").alias("legs"),
            F.sum(discount).alias("discount"),
            F.sum(discount * col("next_profit")).alias("earned"),
        )
    )


@working_tables()
def long_run_values(
    gaps: DataFrame,
    curated: DataFrame,
    half_life_secs: float = HOUR,
    max_wait_secs: int = HOUR,
    error: float = 1e-11,
) -> DataFrame:
    """Return each area's number of outgoing `legs` and its long-run `value`.

    Legs are idle `gaps` of at most `max_wait_secs` that are followed by a `curated` ride. Areas
    with no outgoing legs fall back to the mean return over all legs.
    """
    spark = gaps.sparkSession
    waits = gaps.filter(col("idle_secs").between(0, max_wait_secs))
    edges = materialize(_build_edges(waits, curated, half_life_secs))
    endpoints = explode_structs(
        struct("area", "legs", "earned"),
        make_struct(area=col("target"), legs=0, earned=0.0),
    )
    areas = (
        edges.select(endpoints)
        .groupBy("area")
        .sum()
        .toDF("area", "legs", "earned")
        .toArrow()
    )
    ids = areas["area"].to_pylist()
    legs = areas["legs"].to_numpy()

    def mean_per_leg(sums: np.ndarray) -> np.ndarray:
        return np.where(legs > 0, sums, sums.sum()) / np.where(
            legs > 0, legs, legs.sum()
        )

    def matvec(values: np.ndarray) -> np.ndarray:
        lookup = broadcast(
            spark.createDataFrame(pa.table({"target": ids, "value": values}))
        )
        future = (
            edges.join(lookup, "target")
            .groupBy("area")
            .agg(expr("sum(discount * value)"))
        )
        sums = dict(future.collect())
        return values - mean_per_leg(
            np.array([sums.get(area_id, 0.0) for area_id in ids])
        )

    values = _solve_linear_system(
        matvec, mean_per_leg(areas["earned"].to_numpy()), error
    )
    result = areas.select(["area", "legs"]).append_column("value", pa.array(values))
    return spark.createDataFrame(
        result.combine_chunks() if ids else result.schema.empty_table()
    )

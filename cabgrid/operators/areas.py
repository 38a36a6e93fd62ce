"""Per-area metrics: taxi balances, median profits and running balances.

`tota` is an area's drop-off count and `totb` is its pickup count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, percentile_approx, when

from cabgrid.functions import ride
from cabgrid.functions.clock import DAY
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators import places
from cabgrid.operators.levels import compute_level_extremes
from cabgrid.operators.windows import HALF_HOURS, Windows

MEDIAN_ACCURACY = 10_000


def dropoff_counts(rides: DataFrame) -> DataFrame:
    return rides.groupBy(col("end_cell_id").alias("area")).agg(count("*").alias("tota"))


def pickup_counts(rides: DataFrame) -> DataFrame:
    return rides.groupBy(col("start_cell_id").alias("area")).agg(
        count("*").alias("totb")
    )


def join_ride_end_counts(dropoffs: DataFrame, pickups: DataFrame) -> DataFrame:
    """Left join drop-off counts to pickup counts by area, filling missing pickups with 0."""
    return dropoffs.join(pickups, "area", "left").fillna(0, ["totb"])


def _sum_ride_end_counts(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return df.groupBy(*keys, "area").agg(
        F.sum("tota").alias("tota"), F.sum("totb").alias("totb")
    )


def ride_ends(rides: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Count drop-offs and pickups per group and area in a single pass."""
    endpoints = explode_structs(
        make_struct(area=col("end_cell_id"), tota=1, totb=0),
        make_struct(area=col("start_cell_id"), tota=0, totb=1),
    )
    return _sum_ride_end_counts(rides.select("*", endpoints), keys)


def windowed_ride_ends(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Compute `ride_ends` for each drop-off time `window`."""
    panes = ride_ends(rides, [windows.pane_of()])
    return _sum_ride_end_counts(
        windows.spread_by(panes, "area"), ["window", "run"]
    ).drop("run")


def taxi_balance(counts: DataFrame) -> DataFrame:
    """Filter to areas with a drop-off and add `ntaxis`, the net empty taxis (may be negative)."""
    return counts.filter(col("tota") > 0).withColumn(
        "ntaxis", col("tota") - col("totb")
    )


def median_profit(rides: DataFrame) -> DataFrame:
    """Return the pickup count, first pickup point and exact lower median profit per start area."""
    return (
        places.compute_metrics(places.count_entries(rides, kinds=[places.AREAS]))
        .filter(col("pickups") > 0)
        .select("label", "pickups", "plat", "plng", "medianprofit")
        .withColumnsRenamed({"label": "area", "plat": "lat", "plng": "lng"})
    )


def join_profitability(balance: DataFrame, medians: DataFrame) -> DataFrame:
    """Join balances and median profits; matches the single-pass `rankings.area_profitability`."""
    return (
        balance.join(medians, "area")
        .select("area", "lat", "lng", "ntaxis", "medianprofit")
        .withColumn("profitability", places.profit_per_taxi())
    )


def profits(rides: DataFrame) -> DataFrame:
    """Return rides that have a finite `profit`, with their start cell as `area`."""
    with_profit = rides.withColumns(
        {"area": col("start_cell_id"), "profit": ride.profit()}
    )
    return with_profit.filter(col("profit").isNotNull())


def approximate_median_profit(
    rides: DataFrame, keys: Sequence[Column | str] = (), accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Approximate the median profit per group and start area in bounded memory. The result is one
    of the n input values, with rank error at most n / `accuracy`. Supports streaming DataFrames.
    """
    median = percentile_approx("profit", 0.5, accuracy)
    return (
        profits(rides)
        .groupBy(*keys, "area")
        .agg(count("*").alias("pickups"), median.alias("medianprofit"))
    )


def running_balance(rides: DataFrame) -> DataFrame:
    """Summarize each area's running taxi balance (drop-offs minus pickups), reset at midnight.

    `shortfall` is the number of taxis that the area needs at the start of the day.
    """
    deltas = explode_structs(
        make_struct(area=col("start_cell_id"), at=col("pickup_datetime"), up=0, down=1),
        make_struct(area=col("end_cell_id"), at=col("dropoff_datetime"), up=1, down=0),
    )
    min_balance, zero = col("lowest"), lit(0)
    return compute_level_extremes(rides.select(deltas), ["area"], DAY).select(
        "area",
        col("period_start").cast("date").alias("service_date"),
        (col("up") - col("down")).alias("closing"),
        greatest(-min_balance, zero).alias("shortfall"),
        greatest("highest", zero).alias("surplus"),
        when(min_balance < 0, col("lowest_at")).alias("shortest_at"),
    )

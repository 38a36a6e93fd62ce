"""Route metrics: rankings by cell size, travel times, flow imbalance, outliers, ride sharing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    when,
    zeroifnull,
)

from cabgrid.functions import geo, ride
from cabgrid.functions.clock import HOUR, period_of_day, round_down, to_seconds
from cabgrid.functions.values import is_finite, make_struct
from cabgrid.operators import quantiles
from cabgrid.operators.rankings import order_by_total
from cabgrid.operators.top import top
from cabgrid.session import broadcast_if_small, materialize

CELL_SIZES = (250, 500, 1000, 2000)


def top_routes_by_cell_size(
    rides: DataFrame, cell_sizes: Sequence[int] = CELL_SIZES
) -> DataFrame:
    """Return the top routes per drop-off date for each grid cell size, given in metres.

    Rides are counted once on a base grid whose cell size divides all the others, then rolled up.
    """
    base_size = math.gcd(*cell_sizes)
    pickup = ride.pickup_point()
    dropoff = ride.dropoff_point()
    offsets = {
        "x1": geo.metres_east(*pickup),
        "y1": geo.metres_south(pickup[0]),
        "x2": geo.metres_east(*dropoff),
        "y2": geo.metres_south(dropoff[0]),
    }
    base_cells = [
        geo.cell_index(metres, base_size).alias(name)
        for name, metres in offsets.items()
    ]
    x1, y1, x2, y2 = (ceil(col(name) * base_size / col("cell_m")) for name in offsets)
    route = geo.route_id(geo.cell_id(x1, y1), geo.cell_id(x2, y2))
    totals = (
        rides.groupBy(ride.dropoff_date().alias("dropoff_date"), *base_cells)
        .agg(count("*").alias("total"))
        .withColumn("cell_m", explode(lit(list(cell_sizes))))
        .groupBy("cell_m", "dropoff_date", route.alias("route"))
        .agg(F.sum("total").alias("total"))
    )
    return top(totals, ["cell_m", "dropoff_date"], order_by_total())


def compute_travel_times(curated: DataFrame) -> DataFrame:
    """Compute median and p90 duration and mean speed per route and four-hour period of the day."""
    group_cols = ["route", "period"]
    durations = curated.withColumns(
        {"period": period_of_day("pickup_datetime"), "secs": ride.duration_secs()}
    )
    return quantiles.summarize(
        quantiles.build_histogram(
            durations, group_cols, "secs", F.sum("trip_distance").alias("miles")
        ),
        group_cols,
        "secs",
        F.sum("n").alias("rides"),
        quantiles.lower_median("secs").alias("median_secs"),
        quantiles.quantile("secs", 90).alias("p90_secs"),
        (HOUR * F.sum("miles") / F.sum(col("secs") * col("n"))).alias("mph"),
    )


def compute_flow_imbalance(rides: DataFrame) -> DataFrame:
    """Count rides in each direction per pair of areas and compute their imbalance, from -1 to 1."""
    start = col("start_cell_id")
    end = col("end_cell_id")
    a_to_b, b_to_a = col("a_to_b"), col("b_to_a")
    return (
        rides.groupBy(
            least(start, end).alias("area_a"), greatest(start, end).alias("area_b")
        )
        .agg(
            count_if(start < end).alias("a_to_b"), count_if(start > end).alias("b_to_a")
        )
        .filter(a_to_b + b_to_a > 0)
        .withColumn("imbalance", (a_to_b - b_to_a) / (a_to_b + b_to_a))
    )


def find_fare_outliers(
    rides: DataFrame,
    min_rides: int = 5,
    mad_multiplier: float = 5.0,
    min_mad: float = 1.0,
) -> DataFrame:
    """Find rides whose fare is more than `mad_multiplier` MADs from their route's median.

    The median, the median absolute deviation (MAD) and the outlier check all use the fare
    histogram. Rides are read again only to join them to the outlier fares.
    """
    fare = col("fare_amount")
    fares = rides.filter(is_finite(fare)).select("ride_seq", "route", "fare_amount")
    histogram = quantiles.build_histogram(fares, ["route"], "fare_amount")
    deviations = quantiles.with_lower_median(
        histogram, ["route"], "fare_amount", "median_fare"
    )
    deviations = deviations.withColumn("deviation", F.abs(fare - col("median_fare")))
    outliers = (
        quantiles.with_lower_median(deviations, ["route"], "deviation", "spread")
        .withColumn("rides", F.sum("n").over(Window.partitionBy("route")))
        .filter(col("rides") >= min_rides)
        .filter(col("deviation") > mad_multiplier * greatest("spread", lit(min_mad)))
    )
    # Materialize so Spark can broadcast the outliers or split partitions skewed by a common fare.
    outlier_fares = materialize(
        outliers.select("route", "fare_amount", "median_fare", "spread")
    )
    outlier_rides = fares.join(
        broadcast_if_small(outlier_fares), ["route", "fare_amount"]
    )
    return outlier_rides.select(*fares.columns, "median_fare", "spread")


def _aggregate_pickups_by_second(pickups: DataFrame) -> DataFrame:
    """Return the number of `rides` and the two lowest `ride_seq` values per route and second."""
    keys = ["route", "second"]
    counts = pickups.groupBy(*keys).agg(
        count("*").alias("rides"), F.min("ride_seq").alias("first_seq")
    )
    next_rides = top(pickups, keys, [asc("ride_seq")], 2).filter(col("rank") == 2)
    return counts.join(
        next_rides.select(*keys, col("ride_seq").alias("next_seq")), keys, "left"
    )


def _with_neighbor_stats(per_second: DataFrame, max_gap_secs: int) -> DataFrame:
    """Add each second's `partners` count and the `nearest` ride picked up in a different second.

    Each route is partitioned into time buckets, padded with overlapping rows from adjacent ones.
    """
    bucket_secs = max(4 * HOUR, 2 * max_gap_secs + 1)
    second = col("second")
    buckets = [
        round_down(second + offset, bucket_secs)
        for offset in (-max_gap_secs, max_gap_secs)
    ]
    window_spec = Window.partitionBy("route", "stretch").orderBy("second")

    def cumulative_rides(offset_secs: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, offset_secs)
        return zeroifnull(F.sum("rides").over(frame))

    def get_neighbor(offset: int) -> Column:
        gap = F.abs(lead("second", offset).over(window_spec) - second)
        neighbor = make_struct(
            gap_secs=gap, ride_seq=lead("first_seq", offset).over(window_spec)
        )
        return when(gap.isNotNull(), neighbor)

    return (
        per_second.withColumn("stretch", explode(array_distinct(array(*buckets))))
        .withColumns(
            {
                "partners": cumulative_rides(max_gap_secs)
                - cumulative_rides(-max_gap_secs - 1)
                - 1,
                "nearest": least(get_neighbor(-1), get_neighbor(1)),
            }
        )
        .filter(col("stretch") == round_down(second, bucket_secs))
    )


def find_shareable_rides(curated: DataFrame, max_gap_secs: int = 300) -> DataFrame:
    """Find rides with `partners`: other rides on the same route picked up within `max_gap_secs`.

    Partners are counted from running totals per second, which avoids a pairwise self-join.
    """
    pickups = materialize(
        curated.select(
            "ride_seq", "route", to_seconds("pickup_datetime").alias("second")
        )
    )
    neighbor_stats = _with_neighbor_stats(
        _aggregate_pickups_by_second(pickups), max_gap_secs
    )
    first_seq = col("first_seq")
    same_second_seq = when(col("ride_seq") == first_seq, col("next_seq")).otherwise(
        first_seq
    )
    return pickups.join(
        neighbor_stats.filter(col("partners") > 0), ["route", "second"]
    ).select(
        "ride_seq",
        "route",
        "partners",
        coalesce(same_second_seq, "nearest.ride_seq").alias("nearest_ride_seq"),
        when(col("rides") > 1, 0).otherwise(col("nearest.gap_secs")).alias("gap_secs"),
    )

"""Map rides to grid cells and report on grid coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from cabgrid.functions import geo, ride
from cabgrid.functions.values import finite, is_finite, explode_structs, make_struct


def _cell_columns(side: str, lat: Column, lng: Column) -> dict[str, Column]:
    x, y = geo.cell_of(lat, lng)
    return {
        f"{side}_cell_id": geo.cell_id(x, y),
        f"{side}_cell_x": x,
        f"{side}_cell_y": y,
    }


def with_cells(rides: DataFrame) -> DataFrame:
    """Add start and end cell columns; a point with a null coordinate gets a null cell."""
    columns = {}
    for side, (lat, lng) in (
        ("start", ride.pickup_point()),
        ("end", ride.dropoff_point()),
    ):
        has_coordinates = lat.isNotNull() & lng.isNotNull()
        for name, value in _cell_columns(side, lat, lng).items():
            columns[name] = when(has_coordinates, value)
    return rides.withColumns(columns)


def with_route(rides: DataFrame) -> DataFrame:
    """Add cells, `route` and `fare_plus_tip`. Expects non-null pickup and drop-off coordinates."""
    cell_cols = _cell_columns("start", *ride.pickup_point())
    cell_cols |= _cell_columns("end", *ride.dropoff_point())
    route = geo.route_id("start_cell_id", "end_cell_id")
    return rides.withColumns(cell_cols).withColumns(
        {"route": route, "fare_plus_tip": ride.fare_plus_tip()}
    )


def is_within_grid(allow_index_zero: bool = True) -> Column:
    """Return whether a ride both starts and ends on the grid."""
    pickup_on_grid = geo.is_on_grid(*ride.pickup_point(), allow_index_zero)
    return pickup_on_grid & geo.is_on_grid(*ride.dropoff_point(), allow_index_zero)


def grid_rides(rides: DataFrame) -> DataFrame:
    """Filter to rides eligible for ranking (valid times, both ends on the grid) and add the route.

    Duplicates and implausible amounts are not filtered out. Supports streaming DataFrames.
    """
    return with_route(rides.filter(ride.has_valid_times() & is_within_grid()))


def with_detour(rides: DataFrame) -> DataFrame:
    """Add `straight_m` and `detour`, the metered/straight-line distance ratio (null below 1 m)."""
    metered_m = finite("trip_distance") * geo.METRES_PER_MILE
    straight_m = col("straight_m")
    return rides.withColumn("straight_m", ride.straight_metres()).withColumn(
        "detour", when(straight_m >= 1, metered_m / straight_m)
    )


def build_heat_map(
    rides: DataFrame, block_sizes: Sequence[int] = (1, 2, 4)
) -> DataFrame:
    """Count pickups and drop-offs of grid rides per square block of cells, for each block size."""
    totals = F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    endpoints = explode_structs(
        make_struct(
            x=col("start_cell_x"), y=col("start_cell_y"), pickups=1, dropoffs=0
        ),
        make_struct(x=col("end_cell_x"), y=col("end_cell_y"), pickups=0, dropoffs=1),
    )
    cell_counts = rides.select(endpoints).groupBy("x", "y").agg(*totals)
    block_origin = [
        (col(axis) - col(axis) % col("block_size")).alias(axis) for axis in "xy"
    ]
    lat, lng = geo.cell_position("x", "y")
    return (
        cell_counts.withColumn("block_size", explode(lit(list(block_sizes))))
        .groupBy("block_size", *block_origin)
        .agg(*totals)
        .select(
            "block_size",
            "x",
            "y",
            lat.alias("lat"),
            lng.alias("lng"),
            "pickups",
            "dropoffs",
        )
    )


def _coverage_status(lat: Column, lng: Column) -> Column:
    return (
        when(lat.isNull() | lng.isNull(), "missing")
        .when(~is_finite(lat) | ~is_finite(lng), "not_finite")
        .when((lat == 0) & (lng == 0), "no_fix")
        .when(~geo.is_on_grid(lat, lng), "outside")
        .when((lng < geo.ORIGIN_LNG) | (lat > geo.ORIGIN_LAT), "mirrored")
        .otherwise("inside")
    )


def audit_grid_coverage(rides: DataFrame) -> DataFrame:
    """Return the daily count and share of pickup and drop-off points by grid coverage status."""
    points = explode_structs(
        make_struct(side="pickup", finding=_coverage_status(*ride.pickup_point())),
        make_struct(side="dropoff", finding=_coverage_status(*ride.dropoff_point())),
    )
    total_points = F.sum("points").over(Window.partitionBy("dropoff_date", "side"))
    return (
        rides.select(ride.dropoff_date().alias("dropoff_date"), points)
        .groupBy("dropoff_date", "side", "finding")
        .agg(count("*").alias("points"))
        .withColumn("share", col("points") / total_points)
    )

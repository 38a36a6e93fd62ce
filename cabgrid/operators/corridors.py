"""Per-cell traffic, estimated by rasterizing each ride as a line from its start to end cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from cabgrid.functions import geo, ride
from cabgrid.functions.clock import HOUR


def _crossed_row_range(
    x_offset: Column, dx: Column, dy: Column
) -> tuple[Column, Column]:
    """Return the first and last row of a grid column crossed by the line from (0, 0) to (dx, dy).

    The line crosses a cell's interior if and only if 2 * |x_offset * dy - y_offset * dx| < dx + dy.
    """
    first_row = floor(try_divide((2 * x_offset - 1) * dy - dx, 2 * dx)) + 1
    last_row = ceil(try_divide((2 * x_offset + 1) * dy + dx, 2 * dx)) - 1
    return greatest(first_row, lit(0)), least(last_row, dy)


def through_traffic(curated: DataFrame) -> DataFrame:
    """Return crossing `rides`, pass-through rides (`passing`) and speed per area and pickup hour.

    A ride's distance and duration are split evenly across the cells that it crosses. Rides are
    pre-aggregated by route and hour, so each line is rasterized once regardless of ride count.
    """
    x1, y1, x2, y2 = (
        col(f"{side}_cell_{axis}") for side in ("start", "end") for axis in "xy"
    )
    dx = F.abs(x2 - x1)
    dy = F.abs(y2 - y1)
    x_offset = col("column")
    y_offset = col("row")

    def add_crossed_cells(acc: Column, x: Column) -> Column:
        first_row, last_row = _crossed_row_range(x, dx, dy)
        return acc + last_row - first_row + 1

    def apply_offset(start: Column, end: Column, offset: Column) -> Column:
        return when(end < start, start - offset).otherwise(start + offset)

    x_offsets = sequence(lit(0), dx)
    is_pass_through = (x_offset + y_offset).between(1, dx + dy - 1)
    miles, secs = (F.sum(col(name) / col("cells")) for name in ("miles", "secs"))
    return (
        curated.groupBy(x1, y1, x2, y2, hour("pickup_datetime").alias("hour_of_day"))
        .agg(
            count("*").alias("rides"),
            F.sum("trip_distance").alias("miles"),
            F.sum(ride.duration_secs()).alias("secs"),
        )
        .withColumn(
            "cells", aggregate(x_offsets, lit(0).cast("bigint"), add_crossed_cells)
        )
        .withColumn("column", explode(x_offsets))
        .withColumn("row", explode(sequence(*_crossed_row_range(x_offset, dx, dy))))
        .groupBy(
            geo.cell_id(
                apply_offset(x1, x2, x_offset), apply_offset(y1, y2, y_offset)
            ).alias("area"),
            "hour_of_day",
        )
        .agg(
            F.sum("rides").alias("rides"),
            F.sum(when(is_pass_through, col("rides")).otherwise(0)).alias("passing"),
            miles.alias("miles"),
            (HOUR * miles / secs).alias("mph"),
        )
    )

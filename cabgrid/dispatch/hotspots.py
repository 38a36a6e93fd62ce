"""Detect contiguous high-demand regions for each hour."""

from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cabgrid.functions.clock import HOUR, from_seconds, round_down, to_seconds
from cabgrid.session import ship_modules_with_tasks

HOTSPOT_SCHEMA = (
    "hour_start bigint, area string, pickups bigint, "
    "region string, region_cells bigint, region_pickups bigint"
)


def _find_regions(cells: pd.DataFrame) -> pd.DataFrame:
    """Flood-fill one hour's busy cells, labelling each region by its minimum (x, y) cell."""
    positions = list(zip(cells.x, cells.y))
    unvisited, regions = set(positions), {}
    for seed, label in sorted(zip(positions, cells.area)):
        frontier = {seed} & unvisited
        while frontier:
            unvisited -= frontier
            regions.update(dict.fromkeys(frontier, label))
            cell_offsets = product(frontier, (-1, 0, 1), (-1, 0, 1))
            frontier = {(x + dx, y + dy) for (x, y), dx, dy in cell_offsets} & unvisited
    labelled = cells.drop(columns=["x", "y"]).assign(
        region=[regions[cell] for cell in positions]
    )
    pickups = labelled.groupby("region").pickups
    return labelled.assign(
        region_cells=pickups.transform("size"), region_pickups=pickups.transform("sum")
    )


def hotspot_regions(rides: DataFrame) -> DataFrame:
    """Group adjacent cells whose pickup count exceeds the hourly mean into regions.

    Rides are pre-aggregated, so each UDF call receives only one hour's busy cells and is bounded
    by the grid size. Hours are passed as epoch seconds because meters can report timestamps
    outside the range pandas supports.
    """
    ship_modules_with_tasks(__name__)
    by_hour = Window.partitionBy("hour_start")
    is_busy = col("pickups") * count("*").over(by_hour) > F.sum("pickups").over(by_hour)
    return (
        rides.groupBy(
            round_down(to_seconds("pickup_datetime"), HOUR).alias("hour_start"),
            col("start_cell_id").alias("area"),
            col("start_cell_x").alias("x"),
            col("start_cell_y").alias("y"),
        )
        .agg(count("*").alias("pickups"))
        .withColumn("is_busy", is_busy)
        .where("is_busy")
        .drop("is_busy")
        .groupBy("hour_start")
        .applyInPandas(_find_regions, HOTSPOT_SCHEMA)
        .withColumn("hour_start", from_seconds("hour_start"))
    )

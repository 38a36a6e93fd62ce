"""Plan daily moves of spare taxis from areas with a surplus to areas with a shortage."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cabgrid.dispatch import auction
from cabgrid.functions import geo, ride
from cabgrid.operators.areas import ride_ends
from cabgrid.session import ship_modules_with_tasks, shuffle_partitions

MOVE_COLUMNS = ["dropoff_date", "from_x", "from_y", "to_x", "to_y", "taxis"]
MOVE_SCHEMA = (
    "dropoff_date date, from_x int, from_y int, to_x int, to_y int, taxis bigint"
)


def rebalancing_plan(rides: DataFrame, slack: float = 0.2) -> DataFrame:
    """Plan rebalancing moves per drop-off date, within `1 + slack` times the optimal distance.

    Rides are pre-aggregated to a net balance per date and cell, so each UDF call receives at most
    one row per grid cell regardless of ride volume.
    """
    ship_modules_with_tasks(auction.__name__)
    plan_moves = auction.plan_moves

    def plan_day(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        balances = {
            (x, y): taxis
            for x, y, taxis in cells[["x", "y", "balance"]].values.tolist()
        }
        moves = plan_moves(balances, slack).items()
        rows = [(*key, *start, *end, taxis) for (start, end), taxis in moves]
        return pd.DataFrame(rows, columns=MOVE_COLUMNS)

    x, y = geo.cell_indices("area")
    distance = F.abs(col("from_x") - col("to_x")) + F.abs(col("from_y") - col("to_y"))
    return (
        ride_ends(rides, [ride.dropoff_date().alias("dropoff_date")])
        .withColumns({"x": x, "y": y, "balance": col("tota") - col("totb")})
        .where(col("balance") != 0)
        .repartition(shuffle_partitions(rides.sparkSession), "dropoff_date")
        .groupBy("dropoff_date")
        .applyInPandas(plan_day, MOVE_SCHEMA)
        .select(
            "dropoff_date",
            geo.cell_id("from_x", "from_y").alias("from_area"),
            geo.cell_id("to_x", "to_y").alias("to_area"),
            "taxis",
            distance.alias("cells_apart"),
        )
    )

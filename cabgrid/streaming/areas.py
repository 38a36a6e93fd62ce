"""Streaming metrics per area: approximate median profit and demand surges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hour, lit, zeroifnull

from cabgrid.functions.clock import HOUR, floor_time, from_seconds, round_down
from cabgrid.operators import quantiles
from cabgrid.operators.areas import MEDIAN_ACCURACY, approximate_median_profit
from cabgrid.operators.grid import grid_rides
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.session import broadcast_if_small
from cabgrid.sinks.versioned import UpsertTable, VersionedTable
from cabgrid.streaming import consumer

HOURLY_WINDOWS = Windows(HOUR, HOUR)


class AreaMedians(consumer.AggregatingConsumer):
    """Maintains the `medians` table: median profit per window and area, from a bounded sketch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        accuracy: int = MEDIAN_ACCURACY,
        windows: Windows = HALF_HOURS,
    ):
        super().__init__(spark, path, windows=windows, accuracy=accuracy)
        self._accuracy = accuracy
        self._windows = windows
        self._medians = UpsertTable(
            spark,
            f"{path}/medians",
            "window bigint, area string, pickups bigint, medianprofit double",
            consumer.latest_by("pickups", "window", "area"),
            round_down("window", consumer.partition_secs(windows)),
        )

    def transform(self, validated_df: DataFrame) -> DataFrame:
        group_keys = [consumer.event_window("dropoff_datetime", self._windows)]
        medians = approximate_median_profit(
            consumer.extract_grid_rides(validated_df), group_keys, self._accuracy
        )
        return medians.withColumn("window", consumer.window_start_secs())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._medians.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.with_start(self._medians.read())


def usual_pickups(rides: DataFrame) -> DataFrame:
    """Return the median pickup count per area and hour of day, over the dates that had pickups."""
    hourly_pickups = rides.groupBy(
        col("start_cell_id").alias("area"),
        floor_time("pickup_datetime", HOUR).alias("hour"),
    ).agg(count("*").alias("pickups"))
    counts = hourly_pickups.withColumns({"hour_of_day": hour("hour"), "n": lit(1)})
    median = quantiles.lower_median("pickups").alias("usual")
    return quantiles.summarize(counts, ["area", "hour_of_day"], "pickups", median)


class DemandSurges(consumer.AggregatingConsumer):
    """Maintains the `alerts` table: areas and hours whose pickups far exceed the baseline."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        surge_factor: float = 3,
        min_pickups: int = 5,
    ):
        super().__init__(spark, path)
        self._factor = surge_factor
        self._min_pickups = min_pickups
        self._usual = VersionedTable(
            spark, f"{path}/usual_pickups", "area string, hour_of_day int, usual bigint"
        )
        self._alerts = UpsertTable(
            spark,
            f"{path}/alerts",
            "area string, hour_start timestamp_ntz, pickups bigint, usual bigint",
            consumer.latest_by("pickups", "area", "hour_start"),
        )

    def learn(self, rides: DataFrame) -> None:
        """Compute and save the baseline from historical rides. Restarts keep the first baseline."""
        self._usual.replace(usual_pickups(grid_rides(rides)), version=0)

    def transform(self, validated_df: DataFrame) -> DataFrame:
        hourly_window = consumer.event_window("pickup_datetime", HOURLY_WINDOWS)
        return (
            consumer.extract_grid_rides(validated_df)
            .groupBy(hourly_window, col("start_cell_id").alias("area"))
            .agg(count("*").alias("pickups"))
            .filter(col("pickups") >= self._min_pickups)
            .select(
                "area",
                from_seconds(consumer.window_start_secs()).alias("hour_start"),
                "pickups",
            )
            .withColumn("hour_of_day", hour("hour_start"))
            .join(
                broadcast_if_small(self._usual.read()), ["area", "hour_of_day"], "left"
            )
            .withColumn("usual", zeroifnull("usual"))
            .filter(col("pickups") > self._factor * col("usual"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()

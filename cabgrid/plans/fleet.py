"""Jobs that track taxi activity across the fleet."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators import fleet
from cabgrid.operators.windows import HALF_HOURS
from cabgrid.sources.tables import read_curated_rides, read_grid_rides


def taxi_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's idle time after each ride and the area of its next pickup."""
    return fleet.compute_idle_gaps(read_grid_rides(spark, data_dir)).drop(
        "free_since", "next_profit"
    )


def area_wait_for_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait time and profit of the next fare for each drop-off area."""
    return fleet.summarize_fare_waits(
        fleet.compute_idle_gaps(read_grid_rides(spark, data_dir))
    )


def empty_taxis_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty taxis per area every five minutes by tracking individual taxis."""
    return HALF_HOURS.with_end(fleet.empty_taxis(read_grid_rides(spark, data_dir)))


def profit_areas_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top areas by median profit per tracked empty taxi."""
    return HALF_HOURS.with_end(
        fleet.top_areas_by_empty_taxis(read_grid_rides(spark, data_dir))
    )


def fleet_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent rides per hour as a measure of the required fleet size."""
    return fleet.compute_peak_load(read_grid_rides(spark, data_dir))


def taxi_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find medallions with overlapping rides, a sign of cloned or unconfigured meters."""
    return fleet.find_overlapping_rides(read_curated_rides(spark, data_dir))

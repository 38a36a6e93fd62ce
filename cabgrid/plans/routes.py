"""Jobs that compute per-route metrics."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators import corridors, routes
from cabgrid.sources.tables import read_curated_rides, read_grid_rides


def freq_routes_by_cell_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top routes for cell sizes from 250 m to 2 km."""
    return routes.top_routes_by_cell_size(read_grid_rides(spark, data_dir))


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel time percentiles and mean speed per route and time of day."""
    return routes.compute_travel_times(read_curated_rides(spark, data_dir))


def route_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flows in both directions for each area pair to find where taxis must return empty."""
    return routes.compute_flow_imbalance(read_grid_rides(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers on each route for overcharge audits."""
    return routes.find_fare_outliers(read_grid_rides(spark, data_dir))


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that could have shared a taxi (same route within five minutes)."""
    return routes.find_shareable_rides(read_curated_rides(spark, data_dir))


def cell_through_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides crossing each cell by hour of day to find busy corridors and congested hours."""
    return corridors.through_traffic(read_curated_rides(spark, data_dir))

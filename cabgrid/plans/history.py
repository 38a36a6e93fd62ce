"""Jobs that analyze the archive across sliding windows."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators import history
from cabgrid.operators.rankings import windowed_top_areas, windowed_top_routes
from cabgrid.operators.windows import HALF_HOURS
from cabgrid.sources.tables import read_grid_rides


def window_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride count, distinct taxis and routes, and total profit per sliding window."""
    return HALF_HOURS.with_bounds(
        history.summarize_windows(read_grid_rides(spark, data_dir))
    )


def trending_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top routes by increase in rides over the previous half hour."""
    return HALF_HOURS.with_start(
        history.find_trending_routes(read_grid_rides(spark, data_dir))
    )


def top_routes_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top routes at each ranking change, with counts of routes added and dropped."""
    return history.detect_ranking_changes(
        windowed_top_routes(read_grid_rides(spark, data_dir))
    )


def top_area_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long areas stay among the most profitable, to separate trends from spikes."""
    return history.find_area_streaks(
        windowed_top_areas(read_grid_rides(spark, data_dir))
    )


def profit_areas_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each recommended area against its profit in the half hour after it was ranked."""
    rides = read_grid_rides(spark, data_dir)
    return history.backtest(windowed_top_areas(rides), rides)


def nearest_profit_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the nearest area ranked as profitable at the time of each drop-off."""
    rides = read_grid_rides(spark, data_dir)
    return history.find_nearest_profitable_area(windowed_top_areas(rides), rides)

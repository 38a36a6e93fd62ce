"""Jobs that rank the archive's routes and areas and publish the results for maps and analysts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour, when

from cabgrid.archive.ranking_history import backfill
from cabgrid.functions.clock import is_weekend
from cabgrid.operators import areas, places, rankings
from cabgrid.operators.history import get_latest_window
from cabgrid.operators.top import top
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.session import new_scratch_path
from cabgrid.sinks import maps, views
from cabgrid.sources.tables import read_grid_rides


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full origin-destination table, with one ride's coordinates to draw each route."""
    return rankings.route_totals(read_grid_rides(spark, data_dir))


def freq_routes_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent routes across the archive."""
    return rankings.top_routes(read_grid_rides(spark, data_dir))


def profit_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median profit per empty taxi for each area with both pickups and drop-offs."""
    return rankings.area_profitability(read_grid_rides(spark, data_dir))


def profit_areas_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten areas with the highest median profit per empty taxi across the archive."""
    return rankings.top_areas(read_grid_rides(spark, data_dir))


def profit_areas_top10_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the top ten areas by joining drop-off, pickup and median tables, as a cross-check.

    This scans the rides three times, whereas `profit_areas_top10` scans them once.
    """
    rides = read_grid_rides(spark, data_dir)
    area_counts = areas.join_ride_end_counts(
        areas.dropoff_counts(rides), areas.pickup_counts(rides)
    )
    candidates = areas.join_profitability(
        areas.taxi_balance(area_counts), areas.median_profit(rides)
    )
    return top(candidates, [], rankings.order_by_profitability())


def freq_routes_windowed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = HALF_HOURS,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Backfill the top routes per sliding window into a history table partitioned by day."""
    path = f"{output or new_scratch_path(spark, 'backfill')}/route_history"
    rides = read_grid_rides(spark, data_dir)
    return backfill(rankings.windowed_top_routes, rides, path, windows, days)


def profit_areas_windowed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = HALF_HOURS,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Backfill the top areas per sliding window into a history table partitioned by day."""
    path = f"{output or new_scratch_path(spark, 'backfill')}/area_history"
    rides = read_grid_rides(spark, data_dir)
    return backfill(rankings.windowed_top_areas, rides, path, windows, days)


def rankings_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top routes and areas by hour for weekdays and weekends, for shift planning."""
    group_exprs = {
        "day_type": when(is_weekend("dropoff_datetime"), "weekend").otherwise(
            "weekday"
        ),
        "hour_of_day": hour("dropoff_datetime"),
    }
    rides = read_grid_rides(spark, data_dir).withColumns(group_exprs)
    group_cols = list(group_exprs)
    return places.select_scores(
        places.top_places(places.count_entries(rides, group_cols), group_cols),
        *group_cols,
    )


def current_window_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest complete window as eight SQL views and return their row counts."""
    rides, window_end = get_latest_window(read_grid_rides(spark, data_dir))
    views.publish_views(rides)
    return views.count_view_rows(spark, window_end)


def latest_window_freq_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top routes in the archive's latest complete window."""
    rides, window_end = get_latest_window(read_grid_rides(spark, data_dir))
    return rankings.top_routes(rides).select(window_end.alias("window_end"), "*")


def latest_window_profit_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top areas in the archive's latest complete window."""
    rides, window_end = get_latest_window(read_grid_rides(spark, data_dir))
    return rankings.top_areas(rides).select(window_end.alias("window_end"), "*")


def map_route_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's top routes as map lines."""
    return maps.route_lines(freq_routes_top10(spark, data_dir))


def map_area_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's top areas as map markers."""
    return maps.area_markers(profit_areas_top10(spark, data_dir))


def map_frames_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each window's rankings as a time-lapse frame and return the saved lines and markers."""
    path = f"{output or new_scratch_path(spark, 'export')}/map_frames"
    ranked = places.top_places_by_window(read_grid_rides(spark, data_dir))
    maps.write_frames(HALF_HOURS.with_end(ranked), path)
    return maps.explode_frame_items(maps.read_frames(spark, path))

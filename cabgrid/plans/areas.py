"""Jobs that compute metrics for all areas, not just the top ten."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.functions.clock import DAY, midnight_secs
from cabgrid.operators import areas, sketches
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.session import new_scratch_path
from cabgrid.sinks.tables import DateRange, overwrite_days
from cabgrid.sources.tables import read_grid_rides


def area_median_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median ride profit and map marker coordinates for each pickup area."""
    return areas.median_profit(read_grid_rides(spark, data_dir))


def area_median_profit_approx(
    spark: SparkSession, data_dir: str, accuracy: int = areas.MEDIAN_ACCURACY
) -> DataFrame:
    """Estimate each area's median profit from a sketch, using a single shuffle."""
    return areas.approximate_median_profit(
        read_grid_rides(spark, data_dir), accuracy=accuracy
    )


def area_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs per area to measure the supply of empty taxis."""
    return areas.dropoff_counts(read_grid_rides(spark, data_dir))


def area_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per area to measure the demand for empty taxis."""
    return areas.pickup_counts(read_grid_rides(spark, data_dir))


def area_empty_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs, pickups and net empty taxis per drop-off area over the whole archive."""
    return areas.taxi_balance(areas.ride_ends(read_grid_rides(spark, data_dir)))


def area_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drop-offs, pickups and net empty taxis per drop-off area and sliding window."""
    endpoints = areas.windowed_ride_ends(read_grid_rides(spark, data_dir))
    return HALF_HOURS.with_start(areas.taxi_balance(endpoints))


def area_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxis each area needs at the start of each day and its time of peak shortfall."""
    return areas.running_balance(read_grid_rides(spark, data_dir))


def _read_rides_for_days(
    spark: SparkSession, data_dir: str, days: DateRange | None
) -> DataFrame:
    rides = read_grid_rides(spark, data_dir)
    return (
        rides.filter(Windows(DAY, DAY).covers(*map(midnight_secs, days)))
        if days
        else rides
    )


def area_profit_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Write daily profit sketches per area and return area quantiles over all stored days."""
    path = f"{output or new_scratch_path(spark, 'sketches')}/profit_sketches"
    daily = sketches.build_daily_profit_sketches(
        _read_rides_for_days(spark, data_dir, days)
    )
    return sketches.estimate_profit_quantiles(
        overwrite_days(daily, path, "dropoff_date", days)
    )


def area_distinct_taxis_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Write daily taxi sketches per area and return daily and overall distinct taxi estimates."""
    path = f"{output or new_scratch_path(spark, 'sketches')}/taxi_sketches"
    daily = sketches.build_daily_taxi_sketches(
        _read_rides_for_days(spark, data_dir, days)
    )
    return sketches.estimate_distinct_taxis(
        overwrite_days(daily, path, "dropoff_date", days)
    )

"""Jobs that plan dispatch zones, taxi stands and the rebalancing of empty taxis."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.dispatch import chains, districts, hotspots, network, rebalancing, stands
from cabgrid.dispatch.long_run_value import long_run_values
from cabgrid.functions.clock import HOUR
from cabgrid.operators.fleet import compute_idle_gaps
from cabgrid.session import tidy
from cabgrid.sources.tables import read_curated_rides, read_grid_rides


@tidy
def area_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each area by the citywide ride flow that reaches it, directly or indirectly."""
    return network.flow_rank(read_grid_rides(spark, data_dir))


@tidy
def area_fastest_paths(
    spark: SparkSession, data_dir: str, source_area: str | None = None
) -> DataFrame:
    """Compute the shortest travel time to every area reachable over observed routes.

    Paths start at `source_area`, which defaults to the busiest area.
    """
    return network.fastest_paths(read_curated_rides(spark, data_dir), source_area)


@tidy
def area_long_run_value(
    spark: SparkSession, data_dir: str, half_life_secs: float = HOUR
) -> DataFrame:
    """Compute the expected value of all future fares for a taxi that becomes free in each area."""
    gaps = compute_idle_gaps(read_grid_rides(spark, data_dir))
    return long_run_values(gaps, read_curated_rides(spark, data_dir), half_life_secs)


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each hour's busy cells into contiguous hotspots."""
    return hotspots.hotspot_regions(read_grid_rides(spark, data_dir))


@tidy
def travel_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into dispatch zones so that most rides stay within a zone."""
    return districts.travel_districts(read_grid_rides(spark, data_dir))


def taxi_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan daily moves of surplus taxis to areas with a shortfall, keeping empty mileage low."""
    return rebalancing.rebalancing_plan(read_grid_rides(spark, data_dir))


@tidy
def fleet_ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chains of consecutive rides that one vehicle could serve under central dispatch."""
    return chains.ride_chains(read_curated_rides(spark, data_dir))


@tidy
def taxi_stand_sites(spark: SparkSession, data_dir: str, sites: int = 20) -> DataFrame:
    """Select taxi stand sites close to pickup locations."""
    return stands.stand_sites(read_curated_rides(spark, data_dir), sites)

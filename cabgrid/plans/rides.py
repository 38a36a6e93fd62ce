"""Jobs that parse, validate, assign grid cells to and export individual rides."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabgrid.functions import ride
from cabgrid.operators import curation, grid, parsing, revenue, topic_health
from cabgrid.schema import RIDE_FIELDS
from cabgrid.session import new_scratch_path, tidy
from cabgrid.sinks.tables import write_table
from cabgrid.sinks.trip_files import write_trip_files
from cabgrid.sources.tables import (
    read_grid_rides,
    read_lines,
    read_messages,
    read_rides,
)
from cabgrid.sources.trip_files import read_trip_files

log = logging.getLogger(__name__)


def rides_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trip line into a typed ride, with a rejection reason for invalid lines."""
    lines = read_lines(spark, data_dir).drop("file_name")
    return parsing.parse_lines(lines, "line_text").drop("line_text")


def ride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and drop-off grid cells of each archived record."""
    return grid.with_cells(read_rides(spark, data_dir)).drop(*RIDE_FIELDS)


def rides_in_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides included in the rankings, with their cells, route and fare plus tip."""
    return read_grid_rides(spark, data_dir)


def rides_curated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the archive into curated and quarantine tables and return each record's status."""
    output = output or new_scratch_path(spark, "curation")
    rides = read_rides(spark, data_dir)
    deduplicated = curation.deduplicate_valid_rides(rides).withColumn(
        "dropoff_date", ride.dropoff_date()
    )
    # Sorting clusters the rides that had duplicates, so lookups scan only the end of each file.
    curated = write_table(
        deduplicated, f"{output}/curated_rides", "dropoff_date", sort_by="reports"
    )
    rejected = write_table(
        curation.rejected_rides(rides, curated), f"{output}/rejected_rides"
    )
    return curated.select("ride_seq", lit("kept").alias("verdict")).unionByName(
        rejected.select("ride_seq", "verdict")
    )


def geo_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid ride's great-circle distance and detour ratio (metered / great-circle)."""
    rides_with_detour = grid.with_detour(read_grid_rides(spark, data_dir))
    return rides_with_detour.select("ride_seq", "straight_m", "detour")


def cell_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and drop-offs at three zoom levels, with the coordinates of each cell block."""
    return grid.build_heat_map(read_grid_rides(spark, data_dir))


def grid_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many points the grid excludes or mirrors, by day and reason."""
    return grid.audit_grid_coverage(read_rides(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares, tips and billing mismatches by day and payment type, with subtotals."""
    return revenue.revenue_rollup(read_rides(spark, data_dir))


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly message volume, rejects, hottest key and delivery lag per topic partition."""
    return topic_health.summarize_partition_health(read_messages(spark, data_dir))


def _export(rides: DataFrame, output: str | None) -> tuple[str, DataFrame]:
    path = f"{output or new_scratch_path(rides.sparkSession, 'export')}/trip_files"
    export = write_trip_files(rides, path)
    log.info(
        "exported %d rides to %s and left out %d", export.written, path, export.left_out
    )
    return path, export.lines


def rides_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive as daily gzipped trip files and return each exported ride's CSV line."""
    _, lines = _export(read_rides(spark, data_dir), output)
    return lines


@tidy
def rides_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and reparse the archive, returning the rides as a downstream reader would see them."""
    path, _ = _export(read_rides(spark, data_dir), output)
    validated = parsing.validate_lines(
        read_trip_files(spark, path).select("line_text"), "line_text"
    )
    return validated.select("verdict", *RIDE_FIELDS)

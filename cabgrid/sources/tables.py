"""Readers for the four Parquet tables in a data directory, using explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators.curation import curated_rides
from cabgrid.operators.grid import grid_rides
from cabgrid.schema import MESSAGE_SCHEMA, RIDE_SCHEMA

TABLE_SCHEMAS = {
    "rides": f"ride_seq bigint, {RIDE_SCHEMA}",
    "ride_lines": "line_id bigint, file_name string, line_text string",
    "ride_messages": MESSAGE_SCHEMA,
    "ride_corrections": (
        "correction_id bigint, ride_seq bigint, issued_at timestamp_ntz, voided boolean, "
        + RIDE_SCHEMA
    ),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path to a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived rides: typed but unvalidated, numbered by `ride_seq` in arrival order."""
    return _read(spark, data_dir, "rides")


def read_grid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived rides with valid timestamps and both pickup and drop-off inside the grid."""
    return grid_rides(read_rides(spark, data_dir))


def read_curated_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived rides, filtered by plausibility checks and deduplicated."""
    return curated_rides(read_rides(spark, data_dir))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw trip file lines, numbered by `line_id` in read order."""
    return _read(spark, data_dir, "ride_lines")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages recorded from the ride topic."""
    return _read(spark, data_dir, "ride_messages")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back-office corrections to archived rides."""
    return _read(spark, data_dir, "ride_corrections")

"""Readers for trip files: UTF-8 text, usually gzipped, with one ride per line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    zeroifnull,
)

from cabgrid.session import broadcast_if_small, materialize

# Input directories may be nested, e.g. an export with one subdirectory per day.
READ_OPTIONS = {"recursiveFileLookup": "true"}

# By default, a stream silently skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def file_name() -> Column:
    """Return a row's source file name, decoded from the URL encoding Spark reports it in."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def read_trip_files(spark: SparkSession, path: str, by_path: bool = False) -> DataFrame:
    """Read all lines under `path` into the columns `line_id`, `file_name` and `line_text`.

    `line_id` is a zero-based sequence ordered by file path and position in the file, regardless
    of how Spark splits the input. Lines are decompressed once and materialized, so downstream
    stages run in parallel even if one unsplittable file holds most of the data. With `by_path`,
    `file_name` holds the full path, to distinguish same-named files in different directories.
    """
    lines = materialize(
        spark.read.options(**READ_OPTIONS)
        .text(path)
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("row"),
            (col("_metadata.file_path") if by_path else file_name()).alias("file_name"),
            col("value").alias("line_text"),
        )
    )
    split_keys = ["file_path", "file_block_start"]
    preceding_splits = Window.orderBy(*split_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_line_id = zeroifnull(F.sum("lines").over(preceding_splits))
    split_offsets = materialize(
        lines.groupBy(*split_keys)
        .agg(F.min("row").alias("first_row"), count("*").alias("lines"))
        .select(*split_keys, (first_line_id - col("first_row")).alias("shift"))
    )
    return lines.join(broadcast_if_small(split_offsets), split_keys).select(
        (col("row") + col("shift")).alias("line_id"), "file_name", "line_text"
    )


def stream_trip_files(
    spark: SparkSession, path: str, bytes_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive, reading each `file_path` once regardless of age."""
    return (
        spark.readStream.options(
            **READ_OPTIONS,
            **UNLIMITED_FILE_AGE_OPTIONS,
            maxBytesPerTrigger=bytes_per_batch
        )
        .text(path)
        .select("_metadata.file_path", file_name().alias("file_name"), "value")
        .withColumnRenamed("value", "line_text")
    )

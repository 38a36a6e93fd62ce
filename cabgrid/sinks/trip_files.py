"""Export typed rides as gzipped trip files that the publisher and the loader can read."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, concat, count, least, when

from cabgrid.functions import ride
from cabgrid.functions.clock import to_seconds
from cabgrid.functions.text import format_ride_line
from cabgrid.schema import RIDE_FIELDS, fields_of_type
from cabgrid.session import materialize

# Cap the file size: gzip is not splittable, so each file is read by a single task.
LINES_PER_FILE = 2_000_000


class ExportResult(NamedTuple):
    """Counts of written and skipped rides, and the `line_text` of each written ride."""

    written: int
    left_out: int
    lines: DataFrame


def is_exportable() -> Column:
    """Check that a ride can round-trip: no nulls, positive epoch seconds, no delimiters in text."""
    has_no_nulls = reduce(
        operator.and_, (col(name).isNotNull() for name in RIDE_FIELDS)
    )
    has_valid_times = to_seconds(least(*fields_of_type("timestamp_ntz"))) > 0
    has_no_delimiters = ~concat(*fields_of_type("string")).rlike(r"[,\r\n]")
    return has_no_nulls & has_valid_times & has_no_delimiters


def write_trip_files(rides: DataFrame, path: str) -> ExportResult:
    """Write exportable rides partitioned by drop-off date, with each file sorted by drop-off time.

    Rides are read, serialized and counted in one pass; range sampling and sorting use the
    materialized lines.
    """
    line = when(is_exportable(), format_ride_line()).alias("line_text")
    counts = Observation()
    serialized = rides.select("ride_seq", "dropoff_datetime", line).observe(
        counts, count("*").alias("rides"), count("line_text").alias("lines")
    )
    lines = materialize(serialized).filter(col("line_text").isNotNull())
    (
        lines.withColumn("dropoff_date", ride.dropoff_date())
        .repartitionByRange("dropoff_datetime", "ride_seq")
        .sortWithinPartitions("dropoff_date", "dropoff_datetime", "ride_seq")
        .select("line_text", "dropoff_date")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="static", maxRecordsPerFile=LINES_PER_FILE)
        .partitionBy("dropoff_date")
        .text(path, compression="gzip")
    )
    written = counts.get["lines"]
    return ExportResult(
        written, counts.get["rides"] - written, lines.select("ride_seq", "line_text")
    )

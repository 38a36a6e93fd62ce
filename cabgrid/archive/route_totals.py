"""All-time totals per route, updated incrementally from incoming trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cabgrid.operators.grid import grid_rides, is_within_grid, with_route
from cabgrid.operators.parsing import validate_lines, split_valid_and_malformed
from cabgrid.schema import LINE_QUARANTINE_SCHEMA
from cabgrid.session import broadcast_if_small, working_tables
from cabgrid.sinks.tables import BatchLog
from cabgrid.sinks.versioned import VersionedTable

TOTALS_SCHEMA = (
    "route string, total bigint, added bigint, "
    "first_dropoff timestamp_ntz, last_dropoff timestamp_ntz"
)


def _as_totals(rides: DataFrame, added: bool) -> DataFrame:
    return rides.select(
        "route",
        lit(1).alias("total"),
        lit(int(added)).alias("added"),
        col("dropoff_datetime").alias("first_dropoff"),
        col("dropoff_datetime").alias("last_dropoff"),
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("route").agg(
        F.sum("total").alias("total"),
        F.sum("added").alias("added"),
        F.min("first_dropoff").alias("first_dropoff"),
        F.max("last_dropoff").alias("last_dropoff"),
    )


class RouteTotals:
    """Maintains the `totals`, `merged_files` and `quarantine` tables under one path.

    A load is committed once its totals are written. File entries and malformed lines from an
    uncommitted load are ignored on read and overwritten by the next load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = VersionedTable(spark, f"{path}/totals", TOTALS_SCHEMA)
        self._files = BatchLog(spark, f"{path}/merged_files", "file_name string")
        self._quarantine = BatchLog(spark, f"{path}/quarantine", LINE_QUARANTINE_SCHEMA)

    def start(self, rides: DataFrame) -> None:
        """Aggregate the archive's rides, unless the totals are already initialized."""
        self._totals.replace(
            _aggregate_totals(_as_totals(grid_rides(rides), added=False)), version=0
        )

    @working_tables()
    def merge(self, lines: DataFrame) -> None:
        """Add rides to the totals, skipping already merged files. `lines` must hold whole files."""
        next_version = self._totals.version + 1
        incoming_files = lines.select("file_name").distinct()
        new_files = incoming_files.join(self.merged_files(), "file_name", "left_anti")
        new_files = broadcast_if_small(self._files.put(new_files, next_version))
        validated = validate_lines(
            lines.join(new_files, "file_name", "left_semi"), "line_text"
        )
        trip = when(is_within_grid(), struct("route", "dropoff_datetime"))
        trips, malformed = split_valid_and_malformed(with_route(validated), trip)
        self._quarantine.put(malformed, next_version)
        increments = _as_totals(trips, added=True)
        self._totals.replace(
            _aggregate_totals(self.read().unionByName(increments)), next_version
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    def merged_files(self) -> DataFrame:
        return self._files.read(up_to=self._totals.version)

    def quarantine(self) -> DataFrame:
        return self._quarantine.read(up_to=self._totals.version)

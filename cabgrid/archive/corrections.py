"""Merge back-office corrections into the ride archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from cabgrid.functions import ride
from cabgrid.operators.top import top
from cabgrid.schema import RIDE_FIELDS, RIDE_SCHEMA
from cabgrid.session import broadcast_if_small, materialize, working_tables
from cabgrid.sinks.versioned import VersionedTable

STORED_SCHEMA = (
    "ride_seq bigint, was_reported boolean, voided boolean, issued_at timestamp_ntz, "
    f"correction_id bigint, {RIDE_SCHEMA}"
)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest issued version of each ride. Any correction supersedes the original."""
    latest_first = [desc_nulls_last("issued_at"), desc_nulls_last("correction_id")]
    return top(versions, ["ride_seq"], latest_first, 1).drop("rank")


class CorrectedArchive:
    """A persisted copy of the archive, partitioned by drop-off date, that accepts corrections.

    Each row records the correction that produced it, and voided rides are kept as tombstones.
    Corrections can therefore be applied in any order, in any number of batches, and repeatedly.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Rides arrive roughly in drop-off order, so skip the shuffle to repartition by date.
        self._table = VersionedTable(
            spark, path, STORED_SCHEMA, ride.dropoff_date(), gather=False
        )

    def start(self, rides: DataFrame) -> None:
        """Write the original rides, unless the archive is already initialized."""
        originals = rides.withColumns(
            {
                "was_reported": lit(True),
                "voided": lit(False),
                "issued_at": lit(None).cast("timestamp_ntz"),
                "correction_id": lit(None).cast("bigint"),
            }
        )
        self._table.replace(originals, version=0)

    @working_tables()
    def apply(self, corrections: DataFrame) -> None:
        """Upsert and soft-delete rides, rewriting only their old and new date partitions.

        Only ride IDs and drop-off times are read from the other partitions.
        """
        table = self._table
        updates = materialize(
            get_latest_versions(corrections).withColumn("was_reported", lit(False))
        )
        corrected_keys = broadcast_if_small(updates.select("ride_seq"))
        affected_days = table.partitions_of(
            table.read()
            .join(corrected_keys, "ride_seq", "left_semi")
            .unionByName(updates)
        )
        existing = table.read(affected_days)
        versions = existing.join(corrected_keys, "ride_seq", "left_semi").unionByName(
            updates
        )
        was_reported = F.max("was_reported").over(Window.partitionBy("ride_seq"))
        merged = get_latest_versions(versions.withColumn("was_reported", was_reported))
        unchanged = existing.join(corrected_keys, "ride_seq", "left_anti")
        table.replace(unchanged.unionByName(merged), table.version + 1, affected_days)

    def read(self) -> DataFrame:
        """Return the current rides with their `origin`: original, corrected or added."""
        origin = (
            when(col("correction_id").isNull(), "original")
            .when(col("was_reported"), "corrected")
            .otherwise("added")
        )
        rides = self._table.read().filter(~col("voided"))
        return rides.select("ride_seq", origin.alias("origin"), *RIDE_FIELDS)

"""Consumers that persist trips, raw messages or consumed offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from cabgrid.operators.grid import is_within_grid
from cabgrid.operators.parsing import accepted, is_accepted
from cabgrid.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA, RIDE_FIELDS, RIDE_SCHEMA
from cabgrid.sinks.tables import BatchLog
from cabgrid.sinks.versioned import UpsertTable, VersionedTable
from cabgrid.streaming.consumer import AggregatingConsumer, Consumer

TRIP_KEY_COLUMNS = ("medallion", "hack_license", "pickup_datetime")
PUBLISH_ORDER_COLUMNS = ("msg_time", "msg_partition", "msg_offset")


def _get_latest_reports(reports: DataFrame) -> DataFrame:
    value_columns = [name for name in RIDE_FIELDS if name not in TRIP_KEY_COLUMNS]
    return (
        reports.groupBy(*TRIP_KEY_COLUMNS)
        .agg(
            F.max(struct(*PUBLISH_ORDER_COLUMNS, *value_columns)).alias("latest"),
            F.sum("reports").alias("reports"),
        )
        .select(*TRIP_KEY_COLUMNS, "latest.*", "reports")
    )


class TripArchive(Consumer):
    """Upsert each trip's last published report into `trips`, partitioned by pickup date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._trips = UpsertTable(
            spark,
            f"{path}/trips",
            f"{RIDE_SCHEMA}, reports bigint, "
            "msg_time timestamp_ntz, msg_partition int, msg_offset bigint",
            _get_latest_reports,
            col("pickup_datetime").cast("date"),
        )

    def transform(self, validated: DataFrame) -> DataFrame:
        return accepted(validated).select(
            *RIDE_FIELDS, *PUBLISH_ORDER_COLUMNS, lit(1).alias("reports")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._trips.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._trips.read().drop(*PUBLISH_ORDER_COLUMNS)


class MessageRecorder(Consumer):
    """Append every message to the `messages` table for later replay."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._messages = BatchLog(spark, f"{path}/messages", MESSAGE_SCHEMA)

    def transform(self, validated: DataFrame) -> DataFrame:
        return validated.select(*MESSAGE_COLUMNS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._messages.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._messages.read()


class PartitionPositions(AggregatingConsumer):
    """Track each partition's offset range, message count and ride count in the `consumed` table."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._consumed = VersionedTable(
            spark,
            f"{path}/consumed",
            "msg_partition int, first_offset bigint, last_offset bigint, messages bigint, "
            "grid_rides bigint",
        )

    def transform(self, validated: DataFrame) -> DataFrame:
        return validated.groupBy("msg_partition").agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("messages"),
            count_if(is_accepted() & is_within_grid()).alias("grid_rides"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._consumed.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._consumed.read()

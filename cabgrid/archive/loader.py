"""Incrementally load trip files into a typed ride table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64

from cabgrid.files import Folder
from cabgrid.functions import ride
from cabgrid.operators import parsing
from cabgrid.schema import LINE_QUARANTINE_SCHEMA, RIDE_FIELDS, RIDE_SCHEMA
from cabgrid.session import (
    broadcast_if_small,
    cached,
    materialize,
    parallelism,
    working_tables,
)
from cabgrid.sinks.tables import BatchLog
from cabgrid.sources.trip_files import stream_trip_files

BYTES_PER_TASK = 32 * 2**20

RIDES_SCHEMA = f"file_name string, {RIDE_SCHEMA}, dropoff_date date, batch bigint"
RECEIPTS_SCHEMA = "file_name string, stored bigint, quarantined bigint, dropped bigint"
FILES_SCHEMA = "file_name string, checksum decimal(38, 0), file_path string"


class RideLoader:
    """Maintains `rides` (partitioned by drop-off date), `quarantine` and `receipts` under one path.

    A streaming checkpoint tracks processed paths, and each micro-batch writes to its own
    directories. The `loaded_files` table also detects files redelivered under another path, by
    name and content checksum. Loading is idempotent across redeliveries, reruns and restarts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.quarantine = BatchLog(spark, f"{path}/quarantine", LINE_QUARANTINE_SCHEMA)
        self.receipts = BatchLog(spark, f"{path}/receipts", RECEIPTS_SCHEMA)
        self._files = BatchLog(spark, f"{path}/loaded_files", FILES_SCHEMA)
        Folder(spark, f"{path}/rides").create()

    def load(self, files_path: str) -> None:
        """Load every file under `files_path` that has not been loaded yet."""
        num_tasks = parallelism(self._spark)
        # Gzip is not splittable, so one task reads each file. Repartition to parse in parallel.
        lines = stream_trip_files(self._spark, files_path, num_tasks * BYTES_PER_TASK)
        (
            parsing.validate_lines(lines.repartition(num_tasks), "line_text")
            .writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", f"{self._path}/progress")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def _of_new_files(self, lines: DataFrame, batch_id: int) -> DataFrame:
        dedup_keys = ["file_name", "checksum"]
        checksum = F.sum(xxhash64("line_text").cast("decimal(38, 0)")).alias("checksum")
        incoming_files = lines.groupBy("file_name", "file_path").agg(checksum)
        unique_files = incoming_files.groupBy(dedup_keys).agg(
            F.min("file_path").alias("file_path")
        )
        new_files = unique_files.join(
            self._files.read(up_to=batch_id - 1), dedup_keys, "left_anti"
        )
        new_paths = self._files.put(materialize(new_files), batch_id).select(
            "file_path"
        )
        return lines.join(broadcast_if_small(new_paths), "file_path", "left_semi").drop(
            "file_path"
        )

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with working_tables(), cached(batch) as cached_batch:
            new_lines = self._of_new_files(cached_batch, batch_id)
            (
                parsing.accepted(new_lines)
                .drop("line_text")
                .withColumns(
                    {"dropoff_date": ride.dropoff_date(), "batch": lit(batch_id)}
                )
                .hint("rebalance", "dropoff_date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dropoff_date", "batch")
                .parquet(f"{self._path}/rides")
            )
            self.quarantine.add(
                parsing.filter_malformed(new_lines).hint("rebalance"), batch_id
            )
            receipts = new_lines.groupBy("file_name").agg(
                count_if(parsing.is_accepted()).alias("stored"),
                count_if(parsing.is_malformed()).alias("quarantined"),
                count_if(col("verdict") == parsing.SHORT).alias("dropped"),
            )
            self.receipts.add(receipts, batch_id)

    def rides(self) -> DataFrame:
        stored = self._spark.read.schema(RIDES_SCHEMA).parquet(f"{self._path}/rides")
        return stored.select("file_name", "dropoff_date", *RIDE_FIELDS)

"""Persist refresh metrics to monitor whether a consumer keeps up with its trigger interval."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from cabgrid.files import Folder
from cabgrid.functions.clock import from_seconds, to_seconds
from cabgrid.operators.parsing import is_accepted

log = logging.getLogger(__name__)

OBSERVATION_NAME = "consumed"
ENTRY_SCHEMA = (
    "refresh bigint, messages bigint, rejected bigint, newest_dropoff bigint, state_rows bigint, "
    "duration_ms bigint, interval_ms bigint"
)


def observe_refresh_metrics(validated: DataFrame) -> DataFrame:
    """Attach the log's observed metrics to a validated message stream, avoiding a second pass."""
    return validated.observe(
        OBSERVATION_NAME,
        count("*").alias("messages"),
        count_if(~is_accepted()).alias("rejected"),
        to_seconds(F.max(when(is_accepted(), col("dropoff_datetime")))).alias(
            "newest_dropoff"
        ),
    )


class RefreshLog:
    """A metrics log stored as one small JSON file per refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()
        self.last_logged = -1

    def catch_up(self, query: StreamingQuery, interval_secs: float) -> None:
        """Log the batches that `query` has finished since the last call."""
        last_progress = query.lastProgress
        if last_progress is None or last_progress.batchId <= self.last_logged:
            return
        is_next_batch = last_progress.batchId == self.last_logged + 1
        for progress in [last_progress] if is_next_batch else query.recentProgress:
            if (
                progress.batchId <= self.last_logged
                or "addBatch" not in progress.durationMs
            ):
                continue
            metrics = progress.observedMetrics.get(OBSERVATION_NAME)
            state_operators = progress.stateOperators
            entry = {
                "refresh": progress.batchId,
                **(metrics.asDict() if metrics else {"messages": 0, "rejected": 0}),
                "state_rows": sum(
                    operator.numRowsTotal for operator in state_operators
                ),
                "duration_ms": progress.durationMs["triggerExecution"],
                "interval_ms": round(interval_secs * 1000),
            }
            self._folder.write_text(
                f"{progress.batchId:012d}.json", json.dumps(entry) + "\n"
            )
            self.last_logged = progress.batchId
            log.info(
                "refresh %(refresh)d read %(messages)d messages in %(duration_ms)d ms",
                entry,
            )

    def read(self) -> DataFrame:
        entries = self._spark.read.schema(ENTRY_SCHEMA).json(self._folder.path)
        return entries.withColumns(
            {
                "newest_dropoff": from_seconds("newest_dropoff"),
                "in_time": col("duration_ms") <= col("interval_ms"),
            }
        )

"""Per-partition detection of late rides.

A ride is late if its drop-off trails the latest drop-off at an earlier offset in its partition by
more than the allowed lateness. Unlike Spark's watermark, which is global and advances only between
batches, this is independent of batch boundaries and of event-time skew between partitions.
"""

import json
import math
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, width_bucket, zeroifnull

from cabgrid.files import Folder
from cabgrid.functions.clock import MINUTE, from_seconds, to_seconds
from cabgrid.functions.values import map_lookup
from cabgrid.operators.sequences import max_before, scan_blocks
from cabgrid.operators.windows import BEFORE_ALL_WINDOWS
from cabgrid.schema import RIDE_FIELDS, RIDE_SCHEMA
from cabgrid.session import cached, shuffle_partitions
from cabgrid.sinks.tables import BatchLog
from cabgrid.streaming.consumer import Consumer, extract_grid_rides

ALLOWED_LATENESS_SECS = 10 * MINUTE

RIDE_LATENESS_SCHEMA = (
    "msg_partition int, msg_offset bigint, newest_seen timestamp_ntz, behind_secs bigint, "
    + RIDE_SCHEMA
)


def _lookup_by_partition(values: dict[int, int]) -> Column:
    return map_lookup(values, "msg_partition", "bigint")


def _clock_state_filename(batch_id: int) -> str:
    """Alternate between two file names, so a replayed batch can still load the previous clocks."""
    return f"partition_clocks_{batch_id % 2}.json"


class PartitionSpan(NamedTuple):
    """Offset range, time range and latest publish time of a set of rides in one topic partition."""

    partition: int
    first_offset: int
    last_offset: int
    oldest: int
    newest: int
    published: int


def collect_partition_spans(
    rides: DataFrame, time_col: str, *group_keys: Column
) -> list[PartitionSpan]:
    """Collect one span per topic partition and `group_keys` group. Times are in epoch seconds."""
    offset_aggs = F.min("msg_offset"), F.max("msg_offset")
    time_aggs = map(to_seconds, (F.min(time_col), F.max(time_col), F.max("msg_time")))
    spans = rides.groupBy(*group_keys, "msg_partition").agg(*offset_aggs, *time_aggs)
    return [PartitionSpan(*row[len(group_keys) :]) for row in spans.collect()]


@dataclass(frozen=True)
class PartitionClocks:
    """Tracks the latest ride time, offset and publish time of each topic partition.

    `first_open` is the earliest window not yet finalized, used by consumers that close windows.
    """

    newest: dict[int, int] = field(default_factory=dict)
    offsets: dict[int, int] = field(default_factory=dict)
    published: dict[int, int] = field(default_factory=dict)
    first_open: int = BEFORE_ALL_WINDOWS

    @classmethod
    def load(cls, folder: Folder, batch_id: int) -> Self:
        """Load the clocks saved by one of the last two batches, or empty ones if `batch_id` < 0."""
        if batch_id < 0:
            return cls()
        state = json.loads(folder.read_text(_clock_state_filename(batch_id)))
        for field_name in ("newest", "offsets", "published"):
            state[field_name] = {
                int(partition): value for partition, value in state[field_name].items()
            }
        return cls(**state)

    def save(self, folder: Folder, batch_id: int) -> None:
        folder.write_text(_clock_state_filename(batch_id), json.dumps(asdict(self)))

    def after(self, spans: list[PartitionSpan]) -> Self:
        """Return a copy of the clocks advanced by a batch's `spans`."""

        def merge_max(current: dict[int, int], field_name: str) -> dict[int, int]:
            updates = {span.partition: getattr(span, field_name) for span in spans}
            return current | {
                key: max(value, current.get(key, value))
                for key, value in updates.items()
            }

        return replace(
            self,
            newest=merge_max(self.newest, "newest"),
            offsets=merge_max(self.offsets, "last_offset"),
            published=merge_max(self.published, "published"),
        )

    def mark(self, rides: DataFrame, spans: list[PartitionSpan]) -> DataFrame:
        """Add `newest_seen` and `behind_secs` to the next batch of rides, given its `spans`.

        Both columns are null for the very first ride in a partition.
        """
        for span in spans:
            if span.first_offset <= self.offsets.get(span.partition, -math.inf):
                raise ValueError(
                    f"partition {span.partition} went back to {span.first_offset}"
                )
        first_offset = _lookup_by_partition(
            {span.partition: span.first_offset for span in spans}
        )
        last_offset = _lookup_by_partition(
            {span.partition: span.last_offset for span in spans}
        )
        # Equal-width offset buckets spread even a heavily skewed partition across all tasks.
        offset_bucket = width_bucket(
            "msg_offset",
            first_offset,
            last_offset,
            shuffle_partitions(rides.sparkSession),
        )
        bucketed_rides = rides.withColumn(
            "block", zeroifnull(offset_bucket).cast("int")
        )
        scans = {"newest_seen": max_before("dropoff_datetime")}
        newest_seen = greatest(
            "newest_seen", from_seconds(_lookup_by_partition(self.newest))
        )
        return (
            scan_blocks(bucketed_rides, ["msg_partition"], ["msg_offset"], **scans)
            .withColumn("newest_seen", newest_seen)
            .withColumn(
                "behind_secs",
                to_seconds("newest_seen") - to_seconds("dropoff_datetime"),
            )
            .drop("block")
        )


def is_late(allowed_lateness_secs: int) -> Column:
    return zeroifnull("behind_secs") > allowed_lateness_secs


class LateRides(Consumer):
    """Splits grid rides into the `late_rides` and `timely_rides` tables."""

    def __init__(
        self, spark: SparkSession, path: str, lateness_secs: int = ALLOWED_LATENESS_SECS
    ):
        super().__init__(spark, path)
        self._lateness_secs = lateness_secs
        self._folder = Folder(spark, path)
        self.late = BatchLog(spark, f"{path}/late_rides", RIDE_LATENESS_SCHEMA)
        self.timely = BatchLog(spark, f"{path}/timely_rides", RIDE_LATENESS_SCHEMA)

    def transform(self, validated_df: DataFrame) -> DataFrame:
        return extract_grid_rides(validated_df).select(
            "msg_partition", "msg_offset", "msg_time", *RIDE_FIELDS
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        clocks = PartitionClocks.load(self._folder, batch_id - 1)
        spans = collect_partition_spans(batch_df, "dropoff_datetime")
        with cached(clocks.mark(batch_df, spans)) as rides:
            self.late.add(rides.filter(is_late(self._lateness_secs)), batch_id)
            self.timely.add(rides.filter(~is_late(self._lateness_secs)), batch_id)
        clocks.after(spans).save(self._folder, batch_id)

    def result(self) -> DataFrame:
        """Return the late rides and their lateness in seconds."""
        return self.late.read().select(
            "msg_partition",
            "msg_offset",
            "dropoff_datetime",
            "newest_seen",
            "behind_secs",
        )

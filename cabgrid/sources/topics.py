"""Ride topics backed by Kafka or by a shared folder.

Both read and write `MESSAGE_SCHEMA` rows, so publishers and consumers work with either backend.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    floor,
    from_csv,
    inline,
    least,
    lit,
    unix_micros,
)

from cabgrid.files import Folder
from cabgrid.functions.clock import EPOCH, timestamp_literal
from cabgrid.functions.values import map_lookup, make_struct
from cabgrid.schema import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from cabgrid.session import empty_dataframe, parallelism, shared_folder
from cabgrid.sources.trip_files import UNLIMITED_FILE_AGE_OPTIONS

StartingOffsets = Literal["earliest", "latest"]

KAFKA_SCHEME = "kafka://"
DEFAULT_GROUP = "cabgrid"
MESSAGES_PER_TASK = 1_000_000
MIN_BATCHES = 3
MESSAGE_ID_COLUMNS = ["msg_partition", "msg_offset"]
PUBLICATION_PREFIX = "publication-"
PUBLICATION_DIGITS = 10


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Append messages, preserving `msg_offset` order within each key."""

    def published_ids(self) -> DataFrame:
        """Return the original partition and offset of each message passed to `publish`."""

    def subscribe(
        self, consumer_path: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Return a message stream for the consumer that stores its progress in `consumer_path`.

        `start` applies only to the first run: a restarted consumer resumes where it left off.
        """


def filter_unpublished(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return the messages that have not yet been published to the topic."""
    return messages.join(topic.published_ids(), MESSAGE_ID_COLUMNS, "left_anti")


def _batch_size(spark: SparkSession) -> int:
    """Return the number of messages that fills one wave of tasks."""
    return parallelism(spark) * MESSAGES_PER_TASK


def offset_range_id(messages: DataFrame, range_size: int | None = None) -> Column:
    """Return an ID that buckets each partition's offsets into ascending, equal-width ranges.

    Each range targets `range_size` messages (default: one batch), with at least `MIN_BATCHES`
    ranges in total.
    """
    offset = col("msg_offset").cast("double")
    stats = messages.groupBy("msg_partition").agg(
        F.min(offset), F.max(offset), F.count("*")
    )
    starts, widths, total = {}, {}, 0
    for partition, start, end, count in stats.collect():
        starts[partition], widths[partition], total = (
            start,
            end - start + 1,
            total + count,
        )
    num_ranges = max(
        math.ceil(total / (range_size or _batch_size(messages.sparkSession))),
        MIN_BATCHES,
    )
    start, width = (
        map_lookup(mapping, "msg_partition", "double") for mapping in (starts, widths)
    )
    return least(floor((offset - start) * num_ranges / width), lit(num_ranges - 1))


@contextmanager
def _stage_messages(
    folder: Folder, messages: DataFrame, number: Column
) -> Iterator[list[tuple[int, str]]]:
    """Stage messages partitioned by `number` in one pass; yield sorted (number, subfolder) pairs."""
    staging = folder.new_subfolder("_draft")
    try:
        writer = messages.select(
            *MESSAGE_COLUMNS, number.alias("part")
        ).write.partitionBy("part")
        writer.option("maxRecordsPerFile", MESSAGES_PER_TASK).parquet(staging.path)
        names = folder.names(staging.name)
        yield sorted(
            (int(name.removeprefix("part=")), f"{staging.name}/{name}")
            for name in names
        )
    finally:
        staging.remove()


def _publications_after_glob(number: int) -> str:
    """Build a glob for publications after `number`: those whose first differing digit is higher."""
    digits = f"{number:0{PUBLICATION_DIGITS}d}"
    patterns = (
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    )
    return f"{PUBLICATION_PREFIX}{{{','.join(patterns)}}}*"


class FolderTopic:
    """A topic stored as numbered folders of Parquet files. Supports one publisher at a time.

    Publishing is atomic, provided the file system supports atomic folder renames.
    Consumers read all new publications in a single batch, so they never see them out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def _last_number(self) -> int:
        names = self._folder.names()
        if unexpected_names := [
            name for name in names if not name.startswith(PUBLICATION_PREFIX)
        ]:
            raise ValueError(
                f"{self._folder.path} is no topic: it holds {unexpected_names[0]}"
            )
        return int(names[-1].removeprefix(PUBLICATION_PREFIX)) if names else 0

    def _release(self, name: str) -> None:
        self._folder.rename(
            name,
            f"{PUBLICATION_PREFIX}{self._last_number() + 1:0{PUBLICATION_DIGITS}d}",
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish messages in files of consecutive offsets, spreading hot keys across tasks."""
        staging = self._folder.new_subfolder("_draft")
        ordered = messages.select(*MESSAGE_COLUMNS).orderBy("msg_offset")
        ordered.write.option("maxRecordsPerFile", MESSAGES_PER_TASK).parquet(
            staging.path
        )
        self._release(staging.name)

    def deliveries(self, messages: DataFrame, number: Column) -> Iterator[int]:
        """Publish unpublished messages in one batch per `number`, yielding each batch's number.

        Each read task splits its own input into batches, without a sort or shuffle.
        """
        with _stage_messages(
            self._folder, filter_unpublished(messages, self), number
        ) as batches:
            for batch_number, name in batches:
                self._release(name)
                yield batch_number

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        paths = [f"{self._folder.path}/{name}" for name in self._folder.names()]
        if not paths:
            return empty_dataframe(self._spark, MESSAGE_SCHEMA)
        return self._spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)

    def published_ids(self) -> DataFrame:
        return self.read().select(MESSAGE_ID_COLUMNS)

    def subscribe(
        self, consumer_path: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        consumer_folder = Folder(self._spark, consumer_path)
        latest_number = self._last_number()
        if not consumer_folder.exists("start_after"):
            consumer_folder.write_text(
                "start_after", str(latest_number if start == "latest" else 0)
            )
        path_glob = _publications_after_glob(
            int(consumer_folder.read_text("start_after"))
        )
        reader = self._spark.readStream.schema(MESSAGE_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.parquet(f"{self._folder.path}/{path_glob}")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Kafka assigns new partitions and offsets, so the
    original values are stored in a header."""
    header = make_struct(
        key="origin", value=concat_ws(",", *MESSAGE_ID_COLUMNS).cast("binary")
    )
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
        array(header).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages with UTC timestamps."""
    since_epoch = unix_micros("timestamp") * expr("INTERVAL '0.000001' SECOND")
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        (timestamp_literal(EPOCH) + since_epoch).alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def extract_publisher_ids(records: DataFrame) -> DataFrame:
    """Extract the publisher's original partition and offset from Kafka record headers."""
    origin = from_csv(
        col("value").cast("string"), "msg_partition int, msg_offset bigint"
    )
    headers = records.select(inline("headers")).filter(col("key") == "origin")
    return headers.select(origin.alias("origin")).select("origin.*")


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's `spark-sql-kafka-0-10` package."""

    def __init__(
        self, spark: SparkSession, servers: str, name: str, group: str = DEFAULT_GROUP
    ):
        self._spark = spark
        self._servers = {"kafka.bootstrap.servers": servers}
        self._name = name
        self._group = group

    def source_options(self, start: StartingOffsets) -> dict[str, str]:
        """Return Kafka source options. Offsets are checkpointed, never committed to the broker."""
        return self._servers | {
            "subscribe": self._name,
            "startingOffsets": start,
            "groupIdPrefix": self._group,
            "maxOffsetsPerTrigger": str(_batch_size(self._spark)),
            # Split a hot partition across multiple tasks.
            "maxRecordsPerPartition": str(MESSAGES_PER_TASK),
        }

    def publish(self, messages: DataFrame) -> None:
        # Kafka only guarantees ordering per producer, so each key is sent by one task at a time.
        # Sending offset ranges sequentially limits how many rows of a hot key that task handles.
        staging = Folder(self._spark, shared_folder(self._spark))
        with _stage_messages(
            staging, messages, offset_range_id(messages, 3 * MESSAGES_PER_TASK)
        ) as batches:
            for _, name in batches:
                batch = self._spark.read.schema(MESSAGE_SCHEMA).parquet(
                    f"{staging.path}/{name}"
                )
                ordered = batch.repartition("msg_key").sortWithinPartitions(
                    "msg_offset"
                )
                writer = to_kafka_records(ordered).write.format("kafka")
                writer.options(**self._servers, topic=self._name).save()

    def published_ids(self) -> DataFrame:
        reader = self._spark.read.format("kafka")
        return extract_publisher_ids(
            reader.options(
                **self._servers, subscribe=self._name, includeHeaders="true"
            ).load()
        )

    def subscribe(
        self, consumer_path: str, start: StartingOffsets = "earliest"
    ) -> DataFrame:
        reader = self._spark.readStream.format("kafka")
        return from_kafka_records(reader.options(**self.source_options(start)).load())


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a `KafkaTopic` for `kafka://servers/name[/group]`, or a `FolderTopic` otherwise."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, uri)
    parts = uri.removeprefix(KAFKA_SCHEME).split("/")
    if len(parts) not in (2, 3) or not all(parts):
        raise ValueError(f"expected {KAFKA_SCHEME}servers/name[/group], not {uri}")
    return KafkaTopic(spark, *parts)

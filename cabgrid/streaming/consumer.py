"""Shared logic for ride topic consumers: parsing, quarantine, checkpointing and refresh logging."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, timestamp_seconds, unix_seconds, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cabgrid import session
from cabgrid.files import Folder
from cabgrid.functions.clock import to_seconds
from cabgrid.operators.grid import grid_rides
from cabgrid.operators.parsing import accepted, validate_lines, rejected
from cabgrid.operators.top import top
from cabgrid.operators.windows import Windows
from cabgrid.schema import MESSAGE_QUARANTINE_SCHEMA
from cabgrid.sinks.tables import BatchLog
from cabgrid.sources.topics import StartingOffsets, Topic
from cabgrid.streaming.refresh_log import RefreshLog, observe_refresh_metrics

REFRESH_SECS = 5
POLL_SECS = 0.05
WINDOWS_PER_PARTITION = 24

# A micro-batch shuffles little data but expands it into many windows and files. By default, AQE
# would coalesce a full megabyte of that data into a single task.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return default Spark settings for a streaming query, which captures them at startup."""
    return {
        # Every state store partition is committed in each micro-batch, so extra ones add latency.
        session.PARTITIONS_SETTING: str(session.parallelism(spark)),
        # By default, a task falls back to sort-based aggregation at 128 groups, even though the
        # median sketches are small.
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
        **SMALL_PARTITION_SETTINGS,
    }


class Consumer(ABC):
    """A streaming job that stores its tables and checkpoints under one directory.

    Subclasses derive rows from the messages in `transform` and persist each micro-batch in
    `write_batch`. The last batch is replayed after a crash, so writes must be idempotent for
    exactly-once results. Each batch is parsed once for both the output and the quarantine.
    """

    checks_times = True

    def __init__(self, spark: SparkSession, path: str, **state_config: object):
        """Saved state depends on `state_config`, so it must not change across restarts."""
        self.spark = spark
        self.path = path
        self._identity = f"{type(self).__name__} {state_config}"
        self._progress = Folder(spark, f"{path}/progress")
        self.quarantine = BatchLog(
            spark, f"{path}/quarantine", MESSAGE_QUARANTINE_SCHEMA
        )
        self.refreshes = RefreshLog(spark, f"{path}/refreshes")

    @abstractmethod
    def transform(self, validated_df: DataFrame) -> DataFrame:
        """Return the rows to write, given messages with their validation result and ride fields."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of transformed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output for the messages consumed so far."""

    def run(
        self,
        topic: Topic,
        starting_offsets: StartingOffsets = "earliest",
        until: Callable[[], bool] | None = None,
        interval_secs: float = REFRESH_SECS,
        quarantine: bool = True,
    ) -> Self:
        """Consume the available messages, or poll every `interval_secs` until `until()` is true."""
        with self._running(
            topic, starting_offsets, interval_secs if until else None, quarantine
        ) as queries:
            should_stop = until or (
                lambda: not any(query.isActive for query in queries)
            )
            self._watch(queries, should_stop, interval_secs)
        return self

    @contextmanager
    def following(
        self,
        topic: Topic,
        starting_offsets: StartingOffsets = "earliest",
        interval_secs: float = REFRESH_SECS,
        quarantine: bool = True,
    ) -> Iterator[Callable[[], None]]:
        """Process the backlog, then poll the topic every `interval_secs` while the context is open.

        Yields a function that blocks until the next micro-batch with new messages completes.
        """
        with self._running(
            topic, starting_offsets, interval_secs, quarantine
        ) as queries:

            def await_refresh() -> None:
                prev_logged = self.refreshes.last_logged
                self._watch(
                    queries,
                    lambda: self.refreshes.last_logged > prev_logged,
                    interval_secs,
                )

            queries[0].processAllAvailable()
            self.refreshes.catch_up(queries[0], interval_secs)
            yield await_refresh
            for query in queries[1:]:
                query.processAllAvailable()

    @contextmanager
    def _running(
        self,
        topic: Topic,
        starting_offsets: StartingOffsets,
        interval_secs: float | None,
        quarantine: bool,
    ) -> Iterator[list[StreamingQuery]]:
        self._claim_progress()
        messages = topic.subscribe(self._progress.path, starting_offsets)
        validated_df = validate_lines(messages, "msg_value", self.checks_times)
        interval_trigger = {"processingTime": f"{interval_secs} seconds"}
        trigger = {"availableNow": True} if interval_secs is None else interval_trigger
        with ExitStack() as stack:
            queries = []
            for name, writer in self._writers(validated_df, quarantine).items():
                checkpoint = f"{self._progress.path}/{name}"
                with session.default_settings(self.spark, _stream_settings(self.spark)):
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
                stack.callback(queries[-1].stop)
            yield queries

    def _watch(
        self,
        queries: list[StreamingQuery],
        until: Callable[[], bool],
        interval_secs: float,
    ) -> None:
        """Log refreshes and propagate query failures until `until()` is true."""
        done = False
        while not done:
            done = until()
            terminated = [query.awaitTermination(POLL_SECS) for query in queries]
            self.refreshes.catch_up(queries[0], interval_secs)
            if all(terminated) and not (done or until()):
                raise RuntimeError(
                    f"the consumer in {self.path} was stopped from outside"
                )

    def _claim_progress(self) -> None:
        if not self._progress.exists("owner"):
            self._progress.write_text("owner", self._identity)
        elif (owner := self._progress.read_text("owner")) != self._identity:
            raise ValueError(
                f"{self.path} holds the progress of {owner}, not of {self._identity}"
            )

    def _writers(
        self, validated_df: DataFrame, quarantine: bool
    ) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            small_partition_conf = session.default_settings(
                self.spark, SMALL_PARTITION_SETTINGS
            )
            with small_partition_conf, session.working_tables(), session.cached(
                batch_df
            ) as messages:
                if quarantine:
                    self._set_aside(rejected(messages), batch_id)
                self.write_batch(self.transform(messages), batch_id)

        return {
            "results": observe_refresh_metrics(validated_df).writeStream.foreachBatch(
                process_batch
            )
        }

    def _set_aside(self, rejected_df: DataFrame, batch_id: int) -> None:
        self.quarantine.add(rejected_df.hint("rebalance"), batch_id)


class AggregatingConsumer(Consumer):
    """A consumer whose `transform` is a streaming aggregation; each batch holds the updated groups.

    An aggregation does not emit individual messages, so the quarantine runs as a separate query.
    """

    output_mode = "update"

    def _writers(
        self, validated_df: DataFrame, quarantine: bool
    ) -> dict[str, DataStreamWriter]:
        results_writer = self.transform(
            observe_refresh_metrics(validated_df)
        ).writeStream.outputMode(self.output_mode)
        writers = {"results": results_writer.foreachBatch(self._take_changes)}
        if quarantine:
            writers["quarantine"] = rejected(validated_df).writeStream.foreachBatch(
                self._set_aside
            )
        return writers

    def _take_changes(self, batch_df: DataFrame, batch_id: int) -> None:
        with session.working_tables(), session.cached(batch_df) as cached_df:
            # State is committed only when the batch is read, so evaluate it even if already written.
            cached_df.write.format("noop").mode("append").save()
            self.write_batch(cached_df, batch_id)


def extract_grid_rides(validated_df: DataFrame) -> DataFrame:
    """Return the rides that passed validation and lie within the grid."""
    return grid_rides(accepted(validated_df))


def event_window(time_col: str, windows: Windows) -> Column:
    """Build the `window` grouping key over `time_col`. Late rows are never dropped."""
    event_time = timestamp_seconds(to_seconds(time_col))
    return window(event_time, f"{windows.length} seconds", f"{windows.slide} seconds")


def window_start_secs() -> Column:
    """Return an `event_window`'s start in epoch seconds, the window key used by batch operators."""
    return unix_seconds("window.start")


def partition_secs(windows: Windows) -> int:
    """Return the seconds covered by one output table partition (two hours for default windows)."""
    return max(WINDOWS_PER_PARTITION * windows.slide, windows.length)


def latest_by(count_col: str, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps each key's latest running aggregate, by highest `count_col`."""
    return lambda df: top(df, keys, [desc(count_col)], 1).drop("rank")

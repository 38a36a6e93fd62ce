"""Base class for consumers that emit each window once and then evict its state.

Each topic partition has a watermark: its latest ride time minus an allowed delay. A window closes
once all watermarks have passed its end. A partition is ignored before its first ride and while it
is *idle*, i.e. its last ride was published more than `idle_secs` before the topic's latest ride.
"""

import logging
import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cabgrid.files import Folder
from cabgrid.functions.clock import HOUR
from cabgrid.operators import places
from cabgrid.operators.grid import with_route
from cabgrid.operators.parsing import validate_lines
from cabgrid.operators.windows import Windows
from cabgrid.schema import RIDE_SCHEMA
from cabgrid.session import materialize
from cabgrid.sinks.tables import BatchLog
from cabgrid.sinks.versioned import VersionedTable
from cabgrid.streaming.consumer import Consumer
from cabgrid.streaming.lateness import (
    PartitionClocks,
    PartitionSpan,
    is_late,
    collect_partition_spans,
)

log = logging.getLogger(__name__)

IDLE_TIMEOUT_SECS = 2 * HOUR
EXCLUDED_RIDES_SCHEMA = f"msg_partition int, msg_offset bigint, msg_time timestamp_ntz, reason string, {RIDE_SCHEMA}"


class WindowFinalizingConsumer(Consumer):
    """Writes each window's rankings once to `final_rankings`, keeping state only for open windows.

    No ride is silently dropped. A ride that arrives after one of its windows has closed is written
    to `left_out` with reason `closed` and still counts in its open windows. With a lateness limit,
    a ride more than `allowance_secs` behind its partition is written there with reason `late` and
    excluded from all windows.
    """

    time = "dropoff_datetime"
    kinds = places.BOTH
    has_lateness_limit = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Windows,
        allowance_secs: int,
        idle_secs: int,
    ):
        super().__init__(spark, path, windows=windows, allowance_secs=allowance_secs)
        self._windows = windows
        self._allowance_secs = allowance_secs
        self._idle_secs = idle_secs
        self._expected: list[PartitionSpan] = []
        self._folder = Folder(spark, path)
        self.final = BatchLog(
            spark, f"{path}/final_rankings", f"window bigint, {places.SCORES_SCHEMA}"
        )
        self.left_out = BatchLog(spark, f"{path}/left_out", EXCLUDED_RIDES_SCHEMA)
        self.open_tallies = VersionedTable(
            spark, f"{path}/open_tallies", f"pane bigint, {places.TALLY_SCHEMA}"
        )

    def _with_late(
        self, rides: DataFrame, clocks: PartitionClocks, spans: list[PartitionSpan]
    ) -> DataFrame:
        if not self.has_lateness_limit:
            return rides.withColumn("is_late", lit(False))
        rides_with_lateness = materialize(clocks.mark(rides, spans))
        return rides_with_lateness.withColumn("is_late", is_late(self._allowance_secs))

    def expect(self, recording: DataFrame, batch_key: Column) -> None:
        """Keep windows open while unconsumed rides in `recording` could still count in them."""
        rides = self.transform(
            validate_lines(recording, "msg_value", self.checks_times)
        )
        self._expected = collect_partition_spans(rides, self.time, batch_key)

    def _holds(self, clocks: PartitionClocks) -> list[tuple[int, int]]:
        """Return the watermark holds as (earliest ride time still expected, partition) pairs."""
        watermarks = {
            partition: max_time - self._allowance_secs
            for partition, max_time in clocks.newest.items()
        }
        idle_cutoff = max(clocks.published.values(), default=0) - self._idle_secs
        active_holds = [
            (watermarks[partition], partition)
            for partition, ts in clocks.published.items()
            if ts >= idle_cutoff
        ]
        lateness_cutoffs = watermarks if self.has_lateness_limit else {}
        return active_holds + [
            (
                max(span.oldest, lateness_cutoffs.get(span.partition, span.oldest)),
                span.partition,
            )
            for span in self._expected
            if span.last_offset > clocks.offsets.get(span.partition, -math.inf)
        ]

    def _clocks(self) -> PartitionClocks:
        return PartitionClocks.load(self._folder, self.open_tallies.version)

    def holding_partition(self) -> int | None:
        """Return the partition holding back the watermark, or None before the first ride."""
        return min(self._holds(self._clocks()), default=(0, None))[1]

    def _closing(self, clocks: PartitionClocks) -> PartitionClocks:
        if not (holds := self._holds(clocks)):
            return clocks
        watermark, partition = min(holds)
        log.info(
            "partition %d holds the windows open from second %d", partition, watermark
        )
        return replace(
            clocks,
            first_open=max(self._windows.first_open(watermark), clocks.first_open),
        )

    def _rank(self, pane_counts: DataFrame) -> DataFrame:
        return places.select_scores(
            places.top_places_from_panes(pane_counts, self._windows), "window"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.open_tallies.version:
            return
        prev_clocks = self._clocks()
        spans = collect_partition_spans(batch_df, self.time)
        pane = col("pane")
        new_clocks = self._closing(prev_clocks.after(spans))
        rides = self._with_late(batch_df, prev_clocks, spans).select(
            "*", self._windows.pane_of(self.time)
        )
        in_closed_window = self._windows.holding(pane)[0] < prev_clocks.first_open
        reason = when(col("is_late"), "late").when(in_closed_window, "closed")
        self.left_out.put(
            rides.withColumn("reason", reason).dropna(subset="reason"), batch_id
        )

        entries = with_route(rides.filter("NOT is_late")).select(
            pane, places.explode_entries(self.kinds)
        )
        pane_counts = materialize(
            places.merge_counts(self.open_tallies.read().unionByName(entries), ["pane"])
        )
        is_newly_closed = col("window").between(
            prev_clocks.first_open, new_clocks.first_open - 1
        )
        counts_to_finalize = pane_counts.filter(
            pane < new_clocks.first_open + self._windows.length
        )
        self.final.put(self._rank(counts_to_finalize).filter(is_newly_closed), batch_id)
        new_clocks.save(self._folder, batch_id)
        # This last write commits the batch; until it succeeds, a replay redoes the steps above.
        self.open_tallies.replace(
            pane_counts.filter(pane >= new_clocks.first_open), batch_id
        )

    def result(self) -> DataFrame:
        """Return the final rankings plus provisional rankings for the open windows."""
        is_open = col("window") >= self._clocks().first_open
        provisional_rankings = self._rank(self.open_tallies.read()).filter(is_open)
        final_rankings = self.final.read(up_to=self.open_tallies.version)
        return self._windows.with_start(
            final_rankings.unionByName(provisional_rankings)
        )

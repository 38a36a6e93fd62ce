"""Sliding windows over ride event time.

Each ride belongs to several overlapping windows. To avoid replicating every ride, operators
pre-aggregate by *pane*, the longest fixed interval that no window boundary splits, and explode
only those aggregates into windows. Panes and windows are identified by their start time in
epoch seconds, stored in the `pane` and `window` columns.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from cabgrid.functions.clock import MINUTE, from_seconds, round_down, to_seconds
from cabgrid.session import estimate_task_count

# Span of a run of consecutive windows, in window lengths. One in this many panes is shuffled twice.
RUN_LENGTHS = 4

# Target stored input bytes per task when exploding panes into windows, counting every copy.
SPREAD_BYTES = 24 * 2**20

# With up to this many windows, a task's local top-N output is still far smaller than its input.
FEW_WINDOWS = 500

BEFORE_ALL_WINDOWS = -(2**62)


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `length` seconds that start at every multiple of `slide` seconds."""

    length: int = 30 * MINUTE
    slide: int = 5 * MINUTE

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError("the slide must be positive and no longer than the window")

    def pane_of(self, time_col: Column | str = "dropoff_datetime") -> Column:
        return round_down(
            to_seconds(time_col), math.gcd(self.length, self.slide)
        ).alias("pane")

    def _first(self, pane: Column) -> Column:
        return round_down(pane - self.length, self.slide) + self.slide

    def holding(self, pane: Column) -> Column:
        """Return an array of the windows that contain a pane."""
        return sequence(
            self._first(pane), round_down(pane, self.slide), lit(self.slide)
        )

    def panes_in(self, window: Column) -> Column:
        """Return an array of the panes in a window."""
        pane_secs = math.gcd(self.length, self.slide)
        return sequence(window, window + self.length - pane_secs, lit(pane_secs))

    def spread(self, panes: DataFrame) -> DataFrame:
        """Explode each row into one row per containing window, replacing `pane` with `window`."""
        return panes.withColumn("window", explode(self.holding(col("pane")))).drop(
            "pane"
        )

    def spread_by(
        self, panes: DataFrame, *keys: str, window_count: float = math.inf
    ) -> DataFrame:
        """Explode panes like `spread`, co-locating rows with the same key and window.

        Consecutive windows form a `run`. Each pane is shuffled to the one or two runs that need it
        and only then exploded into windows, which keeps most copies out of the shuffle. The runs
        of a hot key go to different partitions. Also group by `run` to avoid another shuffle.

        The partition count is based on input size, because Spark would use the shuffle size, which
        does not reflect the explode. Range partitioning by run keeps the number of windows per
        task low, so the local top-N output per window stays small regardless of the task count.

        Sampling the range boundaries costs an extra scan of the panes. If the caller keeps only a
        small `window_count`, each task has few windows anyway, so runs and keys are hash
        partitioned instead. Hot keys may then collide, so input per task is halved for headroom.
        """
        replication_factor = math.ceil(self.length / self.slide)
        run_secs = RUN_LENGTHS * replication_factor * self.slide
        task_bytes = math.ceil(SPREAD_BYTES / replication_factor)
        pane, run = col("pane"), col("run")
        runs = sequence(
            round_down(self._first(pane), run_secs),
            round_down(pane, run_secs),
            lit(run_secs),
        )
        first_window = greatest(self._first(pane), run)
        last_window = least(round_down(pane, self.slide), run + run_secs - self.slide)
        by_run = panes.withColumn("run", explode(runs))
        if window_count <= FEW_WINDOWS:
            partitioned = by_run.repartition(
                estimate_task_count(panes, task_bytes // 2), "run", *keys
            )
        else:
            partitioned = by_run.repartitionByRange(
                estimate_task_count(panes, task_bytes), "run", *keys
            )
        window_starts = sequence(first_window, last_window, lit(self.slide))
        return partitioned.withColumn("window", explode(window_starts)).drop("pane")

    def around(self, panes: Iterable[int]) -> tuple[set[int], set[int]]:
        """Return the windows that contain any of the panes, and all panes in those windows."""
        window_starts = {
            window
            for pane in panes
            for window in range(self.first_open(pane), pane + 1, self.slide)
        }
        offsets = range(0, self.length, math.gcd(self.length, self.slide))
        return window_starts, {
            window + offset for window in window_starts for offset in offsets
        }

    def newest_complete(self, as_of_secs: int) -> int:
        """Return the start of the latest window that has ended by `as_of_secs`."""
        return (as_of_secs - self.length) // self.slide * self.slide

    def first_open(self, as_of_secs: int) -> int:
        """Return the start of the earliest window that has not ended by `as_of_secs`."""
        return self.newest_complete(as_of_secs) + self.slide

    def covers(
        self, first: int, last: int, time_col: str = "dropoff_datetime"
    ) -> Column:
        """Build a predicate matching timestamps in any window from `first` to `last`.

        The predicate can be pushed down to scans for file skipping.
        """
        start_time = from_seconds(lit(first))
        end_time = from_seconds(lit(last + self.length))
        return (col(time_col) >= start_time) & (col(time_col) < end_time)

    def start(self) -> Column:
        return from_seconds("window").alias("window_start")

    def end(self) -> Column:
        return from_seconds(col("window") + self.length).alias("window_end")

    def with_bounds(self, df: DataFrame) -> DataFrame:
        """Replace the `window` column with `window_start` and `window_end` timestamps."""
        return df.select(self.start(), self.end(), "*").drop("window")

    def with_start(self, df: DataFrame) -> DataFrame:
        return self.with_bounds(df).drop("window_end")

    def with_end(self, df: DataFrame) -> DataFrame:
        return self.with_bounds(df).drop("window_start")


HALF_HOURS = Windows()

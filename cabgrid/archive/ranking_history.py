"""Persisted sliding-window rankings, backfilled by day and recomputed after corrections."""

import operator
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, explode, lit

from cabgrid.archive.corrections import get_latest_versions
from cabgrid.functions.clock import DAY, from_seconds, midnight_secs
from cabgrid.operators.grid import grid_rides
from cabgrid.operators.places import (
    SCORES_SCHEMA,
    select_scores,
    count_entries_by_pane,
    top_places_from_panes,
    top_places_by_window,
)
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.schema import RIDE_FIELDS
from cabgrid.session import broadcast_if_small, materialize, tidy
from cabgrid.sinks.tables import DateRange, overwrite_days
from cabgrid.sinks.versioned import VersionedTable

PLACE = ["window", "ranking", "rank"]


def window_date() -> Column:
    return from_seconds("window").cast("date")


def backfill(
    rank: Callable[[DataFrame, Windows], DataFrame],
    rides: DataFrame,
    path: str,
    windows: Windows = HALF_HOURS,
    days: DateRange | None = None,
) -> DataFrame:
    """Write the rankings of grid rides to a table partitioned by window start date.

    Given an inclusive range `days`, only the rides in those days' windows are read. Only those
    partitions are overwritten, and any without results are cleared. Returns the whole table.
    """
    if days is None:
        ranked = rank(rides, windows)
    else:
        start_secs = midnight_secs(days[0])
        end_secs = midnight_secs(days[1]) + DAY - 1
        ranked = rank(rides.filter(windows.covers(start_secs, end_secs)), windows)
        ranked = ranked.filter(col("window").between(start_secs, end_secs))
    rankings = windows.with_bounds(ranked.withColumn("window_date", window_date()))
    return overwrite_days(rankings, path, "window_date", days).drop("window_date")


def _window_filter(days: Collection[str], windows: Windows) -> Column:
    """Build a predicate for rides in the windows of `days`, letting the scan skip other files."""
    day_starts = {midnight_secs(date.fromisoformat(day)) for day in days}
    range_starts = sorted(
        start for start in day_starts if start - DAY not in day_starts
    )
    range_ends = sorted(
        start + DAY - 1 for start in day_starts if start + DAY not in day_starts
    )
    return reduce(
        operator.or_, map(windows.covers, range_starts, range_ends), lit(False)
    )


def _diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    def add_prefix(rankings: DataFrame, prefix: str) -> DataFrame:
        return rankings.withColumnsRenamed(
            {"label": f"{prefix}_label", "score": f"{prefix}_score"}
        )

    is_unchanged = equal_null("old_label", "new_label") & equal_null(
        "old_score", "new_score"
    )
    return (
        add_prefix(old, "old")
        .join(add_prefix(new, "new"), PLACE, "full")
        .filter(~is_unchanged)
    )


class RankingHistory:
    """A table of both rankings for every window that supports recomputing individual windows."""

    def __init__(self, spark: SparkSession, path: str, windows: Windows = HALF_HOURS):
        self._table = VersionedTable(
            spark, path, f"window bigint, {SCORES_SCHEMA}", window_date()
        )
        self._windows = windows

    def _rank(self, rides: DataFrame) -> DataFrame:
        return select_scores(
            top_places_by_window(grid_rides(rides), self._windows), "window"
        )

    def start(self, rides: DataFrame) -> None:
        """Rank all windows of the archive, unless the history is already initialized."""
        self._table.replace(self._rank(rides), version=0)

    def read(self) -> DataFrame:
        return self._windows.with_start(self._table.read())

    @tidy
    def repair(self, rides: DataFrame, corrections: DataFrame) -> DataFrame:
        """Recompute the windows affected by `corrections` and return the changed ranking entries.

        `corrections` must include all those not reflected in `rides`, even ones from an earlier
        repair. A window is affected if it contains any version of a corrected ride.
        """
        table, windows = self._table, self._windows
        updates = materialize(get_latest_versions(corrections))
        corrected_keys = broadcast_if_small(updates.select("ride_seq"))
        ride_columns = ["ride_seq", *RIDE_FIELDS]
        min_seq, max_seq = updates.agg(F.min("ride_seq"), F.max("ride_seq")).first()
        in_seq_range = col("ride_seq").between(min_seq, max_seq)
        versions = (
            rides.filter(in_seq_range)
            .join(corrected_keys, "ride_seq", "left_semi")
            .select(ride_columns)
        )
        versions = versions.unionByName(corrections.select(ride_columns))
        affected_panes = grid_rides(versions).select(windows.pane_of()).distinct()
        affected_windows = materialize(windows.spread(affected_panes).distinct())
        required_panes = materialize(
            affected_windows.select(
                explode(windows.panes_in(col("window"))).alias("pane")
            ).distinct()
        )
        affected_days = table.partitions_of(affected_windows)
        affected_windows = broadcast_if_small(affected_windows)

        current_rides = (
            rides.filter(_window_filter(affected_days, windows))
            .withColumn("pane", windows.pane_of())
            .join(broadcast_if_small(required_panes), "pane", "left_semi")
            .join(corrected_keys, "ride_seq", "left_anti")
            .select(ride_columns)
            .unionByName(updates.filter(~col("voided")).select(ride_columns))
        )
        pane_counts = count_entries_by_pane(grid_rides(current_rides), windows)
        recomputed = materialize(
            select_scores(
                top_places_from_panes(pane_counts, windows, affected_windows), "window"
            )
        )
        existing = table.read(affected_days)
        changes = materialize(
            _diff_rankings(
                existing.join(affected_windows, "window", "left_semi"), recomputed
            )
        )
        if not changes.isEmpty():
            repaired = existing.join(
                affected_windows, "window", "left_anti"
            ).unionByName(recomputed)
            table.replace(repaired, table.version + 1, affected_days)
        return windows.with_start(changes)

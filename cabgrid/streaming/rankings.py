"""Streaming rankings that include every ride, however late its message arrives."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from cabgrid.functions.clock import iso_time, round_down
from cabgrid.operators import places
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.sinks.maps import LiveMaps
from cabgrid.sinks.versioned import UpsertTable, VersionedTable
from cabgrid.streaming.consumer import Consumer, extract_grid_rides, partition_secs

ARRIVAL_TYPE = "decimal(30, 0)"
POINTS_SCHEMA = "plat double, plng double, dlat double, dlng double"
PANE_COUNTS_SCHEMA = (
    f"pane bigint, {places.TALLY_SCHEMA}, ride_seq {ARRIVAL_TYPE}, {POINTS_SCHEMA}"
)
RANKINGS_SCHEMA = (
    f"window bigint, {places.SCORES_SCHEMA}, pickups bigint, ntaxis bigint, medianprofit double, "
    + POINTS_SCHEMA
)


def _isin_literals(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate as one SQL expression, avoiding the per-literal JVM calls of `isin`."""
    return expr(f"{column} IN ({', '.join(map(str, values))})")


class LiveRankings(Consumer):
    """Maintain the `standings` table with the current top routes and areas for each window.

    Each micro-batch is upserted into the `tallies` table, which counts rides per pane. Only windows
    containing one of the batch's panes are then re-ranked, from those panes and their neighbours.
    Both tables are partitioned by time, so refresh cost does not grow with history, and no state is
    held in memory between refreshes. Both rankings always reflect the same messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Windows = HALF_HOURS,
        kinds: Sequence[str] = places.BOTH,
    ):
        super().__init__(spark, path, windows=windows, kinds=sorted(kinds))
        self._windows = windows
        self._kinds = kinds
        self._span = partition_secs(windows)
        self._tallies = UpsertTable(
            spark,
            f"{path}/tallies",
            PANE_COUNTS_SCHEMA,
            lambda pane_counts: places.merge_counts(pane_counts, ["pane"]),
            round_down("pane", self._span),
        )
        self._standings = VersionedTable(
            spark,
            f"{path}/standings",
            RANKINGS_SCHEMA,
            round_down("window", self._span),
        )

    def _partitions(self, timestamps: Iterable[int]) -> set[str]:
        return {str(ts - ts % self._span) for ts in timestamps}

    def transform(self, validated: DataFrame) -> DataFrame:
        # A single sort key that orders rides by partition, then by offset.
        arrival_order = expr(f"msg_partition * {2**64} + msg_offset").cast(ARRIVAL_TYPE)
        return extract_grid_rides(validated).select(
            "*", self._windows.pane_of(), arrival_order.alias("ride_seq")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        panes = [row.pane for row in batch_df.select("pane").distinct().collect()]
        if not panes:
            return
        entries = places.with_entries(batch_df, self._kinds)
        self._tallies.upsert(entries, batch_id, self._partitions(panes))
        affected_windows, required_panes = self._windows.around(panes)
        pane_counts = self._tallies.read_uncombined(self._partitions(required_panes))
        if places.AREAS not in self._kinds:
            pane_counts = pane_counts.drop("profit")
        ranked = places.top_places_from_panes(
            pane_counts.filter(_isin_literals("pane", required_panes)),
            self._windows,
            window_count=len(affected_windows),
        )
        is_affected = _isin_literals("window", affected_windows)
        partitions = self._partitions(affected_windows)
        unchanged = self._standings.read(partitions).filter(~is_affected)
        updated = ranked.filter(is_affected).select(unchanged.columns)
        self._standings.replace(unchanged.union(updated), batch_id, partitions)

    def top_routes(self) -> DataFrame:
        """Return the route ranking for each `window`."""
        return places.select_routes(self._standings.read(), "window", "rank")

    def top_areas(self) -> DataFrame:
        """Return the area ranking for each `window`."""
        return places.select_areas(self._standings.read(), "window", "rank")

    def result(self) -> DataFrame:
        """Return the route and area rankings side by side."""
        return self._windows.with_start(
            places.select_scores(self._standings.read(), "window")
        )


class MapRefresher(LiveRankings):
    """Maintain the rankings and write both payloads for the latest complete window to `maps`."""

    def __init__(self, spark: SparkSession, path: str, windows: Windows = HALF_HOURS):
        if windows.length % windows.slide:
            raise ValueError(
                "live maps need a window length that is a multiple of the slide"
            )
        super().__init__(spark, path, windows)
        self.maps = LiveMaps(spark, f"{path}/maps")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        # The last non-empty window starts where the latest complete window ends, so both are in
        # the last two partitions.
        recent_rankings = self._standings.read(
            sorted(self._standings.partitions(), key=int)[-2:]
        )
        last_row = recent_rankings.select("window").orderBy(desc("window")).first()
        if last_row is not None:
            latest_complete = recent_rankings.filter(
                col("window") == last_row.window - self._windows.length
            )
            self.maps.show(iso_time(last_row.window), latest_complete)

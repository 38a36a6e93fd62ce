"""Rank routes and areas together in a single pass over the rides.

Each ride is exploded into one *entry* for its route and one for each of its two areas, keyed by
`label`. Entries are reduced to mergeable *partial aggregates*, so the same code ranks a whole
archive, hours of the day, sliding windows and streaming micro-batches. A *place* is one row of a
ranking: a route or an area. `group_cols` defines the groups within which to rank.

A route or area takes the coordinates of its first ride in arrival order, which makes the result
independent of row order and partitioning. Rides without `ride_seq` are ranked without coordinates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lit,
    min_by,
    try_divide,
    when,
)

from cabgrid.functions import geo, ride
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators.quantiles import lower_median, summarize
from cabgrid.operators.top import top
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.session import estimate_task_count

ROUTES = "routes"
AREAS = "areas"
BOTH = (ROUTES, AREAS)

POINTS = {
    "plat": "pickup_latitude",
    "plng": "pickup_longitude",
    "dlat": "dropoff_latitude",
    "dlng": "dropoff_longitude",
}

TALLY_SCHEMA = "label string, profit double, pickups bigint, dropoffs bigint"
SCORES_SCHEMA = "ranking string, rank int, label string, score double"

# Target bytes of stored input per task when aggregating entries by pane.
TALLY_BYTES = 24 * 2**20


def explode_entries(kinds: Sequence[str] = BOTH) -> Column:
    """Explode each ride into its entries. Route and drop-off entries have a null profit.

    Since a ride contributes to both its areas, a single aggregation yields the profit histogram
    and the net taxi count without a join.
    """
    entries_by_kind = {
        ROUTES: [make_struct(label=col("route"), profit=None, pickups=1, dropoffs=0)],
        AREAS: [
            make_struct(
                label=col("start_cell_id"), profit=ride.profit(), pickups=1, dropoffs=0
            ),
            make_struct(label=col("end_cell_id"), profit=None, pickups=0, dropoffs=1),
        ],
    }
    return explode_structs(
        *(entry for kind in kinds for entry in entries_by_kind[kind])
    )


def points() -> list[Column]:
    return [col(source).alias(name) for name, source in POINTS.items()]


def first_ride_aggs() -> list[Column]:
    """Return aggregate expressions for the minimum `ride_seq` and that ride's coordinates.

    One `min_by` per coordinate keeps the buffers fixed-width, so Spark uses hash aggregation
    rather than sort aggregation. `ride_seq` is unique, so all values come from the same ride.
    """
    coordinates = [min_by(name, "ride_seq").alias(name) for name in POINTS]
    return [F.min("ride_seq").alias("ride_seq"), *coordinates]


def counts() -> list[Column]:
    return [F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")]


def _merge_aggs(partials: DataFrame) -> list[Column]:
    return (
        [*counts(), *first_ride_aggs()] if "ride_seq" in partials.columns else counts()
    )


def merge_counts(
    partials: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    return partials.groupBy(*group_cols, "label", "profit").agg(*_merge_aggs(partials))


def with_entries(rides: DataFrame, kinds: Sequence[str] = BOTH) -> DataFrame:
    """Explode grid rides into entries with coordinates. An area's first ride must be a pickup."""
    entries = rides.select("*", *points(), explode_entries(kinds))
    if "ride_seq" in rides.columns:
        is_pickup = col("pickups") > 0
        columns = ["ride_seq", *POINTS]
        return entries.withColumns(
            {name: when(is_pickup, col(name)) for name in columns}
        )
    return entries


def count_entries(
    rides: DataFrame,
    group_cols: Sequence[Column | str] = (),
    kinds: Sequence[str] = BOTH,
) -> DataFrame:
    """Count `pickups` and `dropoffs` per group, label and profit, keeping the first pickup."""
    return merge_counts(with_entries(rides, kinds), group_cols)


def count_entries_by_pane(
    rides: DataFrame, windows: Windows, kinds: Sequence[str] = BOTH
) -> DataFrame:
    """Count entries per `pane` of drop-off time, scaling the partition count with input size.

    Few entries in a pane share a key, so map-side aggregation would hold more groups than the task
    reads rides. The entries are therefore shuffled first. Routes are partitioned by start area so
    that the two entries holding a ride's coordinates stay adjacent and compress well.
    """
    partition_cols = {"pane": windows.pane_of(), "area": geo.first_cell_id("label")}
    entries = with_entries(rides, kinds).withColumns(partition_cols)
    repartitioned = entries.repartition(
        estimate_task_count(rides, TALLY_BYTES), *partition_cols
    )
    return merge_counts(repartitioned, list(partition_cols)).drop("area")


def compute_metrics(partials: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates and compute the exact `medianprofit` per group and label.

    The sort is skipped if there is no `profit` column, as may be the case for routes.
    """
    if "profit" not in partials.columns:
        null_median = lit(None).cast("double").alias("medianprofit")
        return partials.groupBy(*group_cols, "label").agg(
            *_merge_aggs(partials), null_median
        )
    median = lower_median("profit").alias("medianprofit")
    return summarize(
        partials,
        [*group_cols, "label"],
        "profit",
        *_merge_aggs(partials),
        median,
        n="pickups"
    )


def profit_per_taxi() -> Column:
    """Return the median profit per empty taxi, or null (ranked last) if `ntaxis` is zero."""
    return try_divide("medianprofit", "ntaxis")


def candidates(metrics: DataFrame) -> DataFrame:
    """Filter to the labels eligible for ranking and add their `ranking` and `score`.

    Routes are scored by ride count. Areas need both pickups and drop-offs, and are scored by
    median profit per empty taxi. `ntaxis` is drop-offs minus pickups and may be negative.
    """
    is_route = geo.is_route_id("label")
    pickups = col("pickups")
    dropoffs = col("dropoffs")
    return (
        metrics.filter(is_route | ((pickups > 0) & (dropoffs > 0)))
        .withColumn("ranking", when(is_route, ROUTES).otherwise(AREAS))
        .withColumn("ntaxis", when(~is_route, dropoffs - pickups))
        .withColumn("score", when(is_route, pickups).otherwise(profit_per_taxi()))
    )


def ranking_order() -> list[Column]:
    """Return the sort order: score descending, with ties broken lexicographically by label."""
    return [desc_nulls_last("score"), asc("label")]


def top_places(partials: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the top ten places per group and ranking."""
    return top(
        candidates(compute_metrics(partials, group_cols)),
        [*group_cols, "ranking"],
        ranking_order(),
    )


def top_places_from_panes(
    panes: DataFrame,
    windows: Windows,
    window_filter: DataFrame | None = None,
    **options: int
) -> DataFrame:
    """Return the top ten places per ranking and `window` from partial aggregates by `pane`.

    `window_filter` limits the result to the given windows. `options` go to `Windows.spread_by`.
    """
    partials = windows.spread_by(panes, "label", **options)
    filtered = (
        partials
        if window_filter is None
        else partials.join(window_filter, "window", "left_semi")
    )
    window_metrics = compute_metrics(filtered, ["window", "run"]).drop("run")
    return top(candidates(window_metrics), ["window", "ranking"], ranking_order())


def top_places_by_window(
    rides: DataFrame, windows: Windows = HALF_HOURS, kinds: Sequence[str] = BOTH
) -> DataFrame:
    """Return the top ten places per ranking and `window` of drop-off time."""
    return top_places_from_panes(count_entries_by_pane(rides, windows, kinds), windows)


def select_scores(places: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols` followed by the columns common to both rankings."""
    return places.select(*leading_cols, "ranking", "rank", "label", "score")


def select_routes(places: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the route rows, with `leading_cols` followed by the route metrics."""
    return (
        places.filter(col("ranking") == ROUTES)
        .select(*leading_cols, "label", "pickups", *POINTS)
        .withColumnsRenamed({"label": "route", "pickups": "total"})
    )


def select_areas(places: DataFrame, *leading_cols: str) -> DataFrame:
    """Return the area rows, with `leading_cols` followed by the area metrics."""
    renames = {"label": "area", "plat": "lat", "plng": "lng", "score": "profitability"}
    return (
        places.filter(col("ranking") == AREAS)
        .select(
            *leading_cols, "label", "plat", "plng", "ntaxis", "medianprofit", "score"
        )
        .withColumnsRenamed(renames)
    )

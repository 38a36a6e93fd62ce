"""The two rankings of grid rides: most frequent routes and most profitable areas.

Each function computes one ranking; use `places` to compute both in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, desc_nulls_last, lit

from cabgrid.operators import places
from cabgrid.operators.places import AREAS
from cabgrid.operators.top import top
from cabgrid.operators.windows import HALF_HOURS, Windows


def _merge_totals(totals: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    return totals.groupBy(*group_cols, "route").agg(
        F.sum("total").alias("total"), *places.first_ride_aggs()
    )


def _count_routes(rides: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    return _merge_totals(
        rides.select("*", lit(1).alias("total"), *places.points()), group_cols
    )


def route_totals(rides: DataFrame) -> DataFrame:
    """Return each route's ride count as `total`, with the coordinates of its first ride."""
    return _count_routes(rides, []).drop("ride_seq")


def order_by_total() -> list[Column]:
    return [desc("total"), asc("route")]


def top_routes(rides: DataFrame) -> DataFrame:
    """Return the ten most frequent routes, breaking ties lexicographically by route."""
    return top(route_totals(rides), [], order_by_total())


def windowed_top_routes(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Return the top routes per `window` of drop-off time."""
    # A route has one row per pane regardless of its ride count. Shuffling these rows before
    # exploding them into windows avoids shuffling every copy.
    panes = _count_routes(rides, [windows.pane_of()])
    totals = _merge_totals(windows.spread_by(panes, "route"), ["window", "run"])
    return top(totals.drop("run", "ride_seq"), ["window"], order_by_total())


def area_profitability(rides: DataFrame) -> DataFrame:
    """Compute the median profit per empty taxi for each area with both pickups and drop-offs."""
    return places.select_areas(
        places.candidates(
            places.compute_metrics(places.count_entries(rides, kinds=[AREAS]))
        )
    )


def order_by_profitability() -> list[Column]:
    return [desc_nulls_last("profitability"), asc("area")]


def top_areas(rides: DataFrame) -> DataFrame:
    """Return the ten most profitable areas, breaking ties lexicographically by area."""
    return top(area_profitability(rides), [], order_by_profitability())


def windowed_top_areas(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Return the top areas per `window` of drop-off time."""
    return places.select_areas(
        places.top_places_by_window(rides, windows, [AREAS]), "window", "rank"
    )

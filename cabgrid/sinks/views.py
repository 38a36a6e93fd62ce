"""Expose the latest complete window as named SQL views for analysts."""

from pyspark.sql import Column, DataFrame, SparkSession

from cabgrid.operators import areas, rankings
from cabgrid.operators.top import top
from cabgrid.session import materialize

# Existing analyst queries depend on these view names.
VIEW_NAMES = {
    "rides": "RddView",
    "top_routes": "FirstQueryView",
    "median_profit": "AreaProfitView",
    "dropoffs": "TaxiEndCells",
    "pickups": "TaxiStartCells",
    "balance": "AreaTaxisView",
    "empty_taxis": "EmptyTaxisView",
    "top_areas": "SecondQueryView",
}


def publish_views(window_rides: DataFrame) -> None:
    """Register one window's grid rides, both rankings and intermediate results as temporary views.

    The rides are materialized first, so the views stay consistent if the source changes.
    Each step of the area ranking is built from the preceding views, so it can be traced.
    """
    rides = materialize(window_rides)
    dropoffs = areas.dropoff_counts(rides)
    pickups = areas.pickup_counts(rides)
    area_counts = areas.join_ride_end_counts(dropoffs, pickups)
    medians = areas.median_profit(rides)
    empty_taxis = areas.taxi_balance(area_counts).select("area", "ntaxis")
    candidates = areas.join_profitability(empty_taxis, medians)
    views = {
        "rides": rides,
        "top_routes": rankings.top_routes(rides),
        "median_profit": medians,
        "dropoffs": dropoffs,
        "pickups": pickups,
        "balance": area_counts,
        "empty_taxis": empty_taxis,
        "top_areas": top(candidates, [], rankings.order_by_profitability()),
    }
    for view_key, df in views.items():
        df.createOrReplaceTempView(VIEW_NAMES[view_key])


def count_view_rows(spark: SparkSession, window_end: Column) -> DataFrame:
    """Return the row count of each published view."""
    count_queries = (
        f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}"
        for name in VIEW_NAMES.values()
    )
    return spark.sql(" UNION ALL ".join(count_queries)).select(
        "view_name", window_end.alias("window_end"), "row_count"
    )

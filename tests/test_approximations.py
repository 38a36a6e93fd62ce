"""Tests that sketch estimates stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date

from pyspark.sql.functions import col, date_add, lit

from cabgrid.operators import sketches
from cabgrid.plans import areas, live
from cabgrid.plans import common_sql as sql
from cabgrid.streaming.heavy_routes import HeavyRoutes
from tests.support import consume_batches, make_message, make_ride, fetch_sql_rows


def quantile_rank_error(
    sorted_values: list[float], value: float, percentile: int
) -> int:
    """Return the rank distance from `value` to `percentile`; the value must be in the list."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    target_rank = math.ceil(len(sorted_values) * percentile / 100)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def fetch_profits_by_key(data_dir: str, rides_sql: str, group_keys: str) -> dict:
    rows = fetch_sql_rows(
        data_dir,
        f"""SELECT {group_keys}, list(fare_plus_tip ORDER BY fare_plus_tip) FROM ({rides_sql})
        WHERE isfinite(fare_plus_tip) GROUP BY ALL""",
    )
    return {row[:-1]: row[-1] for row in rows}


def test_profit_quantiles_from_stored_sketches(spark, data):
    profits_by_key = fetch_profits_by_key(data, sql.GRID_RIDES, "start_cell_id")
    rows = sorted(areas.area_profit_quantiles_approx(spark, data).collect())
    expected_keys = [
        (*area, percentile)
        for area in sorted(profits_by_key)
        for percentile in (10, 50, 90, 99)
    ]
    assert [row[:2] for row in rows] == expected_keys
    assert rows == sorted(rows, key=lambda row: (row.area, row.profit, row.pct))
    for area, percentile, pickups, profit in rows:
        assert pickups == len(profits_by_key[area,])
        assert (
            quantile_rank_error(profits_by_key[area,], profit, percentile)
            <= 1 + 0.02 * pickups
        )


def test_sketches_have_bounded_size_and_support_date_range_queries(spark):
    row_id = col("id")
    day = date_add(lit(date(2025, 6, 1)), (row_id / 100_000).cast("int"))
    rides = spark.range(300_000).select(
        lit("1.1").alias("start_cell_id"),
        day.alias("dropoff_datetime"),
        row_id.cast("string").alias("medallion"),
        row_id.cast("double").alias("fare_amount"),
        lit(0.0).alias("tip_amount"),
    )
    profit_sketches = sketches.build_daily_profit_sketches(rides)
    taxi_sketches = sketches.build_daily_taxi_sketches(rides)
    assert all(
        len(row.sketch) < 25_000
        for row in profit_sketches.collect() + taxi_sketches.collect()
    )
    last_two_days = col("dropoff_date") > date(2025, 6, 1)
    for row in sketches.estimate_profit_quantiles(
        profit_sketches.filter(last_two_days)
    ).collect():
        assert abs(row.profit - (100_000 + 2000 * row.pct)) <= 0.02 * 200_000
    overall = sketches.estimate_distinct_taxis(
        taxi_sketches.filter(last_two_days)
    ).filter("dropoff_date IS NULL")
    assert abs(overall.first().taxis - 200_000) <= 0.05 * 200_000


def test_distinct_taxis_from_stored_sketches(spark, data):
    exact_counts = {
        row[:2]: row[2:]
        for row in fetch_sql_rows(
            data,
            f"""SELECT start_cell_id, dropoff_datetime::DATE AS ended, count(*),
                count(DISTINCT medallion)
            FROM ({sql.GRID_RIDES}) WHERE medallion IS NOT NULL
            GROUP BY start_cell_id, ROLLUP (ended)""",
        )
    }
    rows = areas.area_distinct_taxis_approx(spark, data).collect()
    assert len({row[:2] for row in rows}) == len(rows) == len(exact_counts)
    for row in rows:
        pickups, taxis = exact_counts[row[:2]]
        assert row.pickups == pickups and abs(row.taxis - taxis) <= max(2, 0.05 * taxis)


def assert_near_medians(rows, profits_by_key: dict) -> None:
    assert sorted(row[:-2] for row in rows) == sorted(profits_by_key)
    for row in rows:
        profits = profits_by_key[row[:-2]]
        max_rank_error = (
            0 if len(profits) < 1000 else 1 + math.ceil(len(profits) / 10_000)
        )
        assert row.pickups == len(profits)
        assert quantile_rank_error(profits, row.medianprofit, 50) <= max_rank_error


def test_batch_approximate_medians_within_error_bound(spark, data):
    profits_by_key = fetch_profits_by_key(data, sql.GRID_RIDES, "start_cell_id")
    assert_near_medians(
        areas.area_median_profit_approx(spark, data).collect(), profits_by_key
    )


def test_streaming_approximate_medians_within_error_bound(spark, data):
    profits_by_key = fetch_profits_by_key(
        data, sql.explode_windows(sql.MESSAGE_GRID_RIDES), "window_start, start_cell_id"
    )
    assert_near_medians(
        live.stream_area_median_approx(spark, data).collect(), profits_by_key
    )


def assert_heavy_routes(rows, exact_counts: dict[str, int], epsilon: float) -> None:
    total = sum(exact_counts.values())
    assert {
        route for route in exact_counts if exact_counts[route] > 2 * epsilon * total
    } <= {r.route for r in rows}
    for row in rows:
        assert row.all_rides == total and exact_counts[row.route] >= epsilon * total
        assert abs(row.total - exact_counts[row.route]) <= epsilon * total


def test_heavy_hitter_routes_from_recorded_stream(spark, city):
    exact_counts = fetch_sql_rows(
        city, f"SELECT route, count(*) FROM ({sql.MESSAGE_GRID_RIDES}) GROUP BY ALL"
    )
    assert_heavy_routes(
        live.stream_heavy_routes_approx(spark, city).collect(),
        dict(exact_counts),
        0.001,
    )


def test_retains_early_heavy_hitter_with_bounded_state(spark, tmp_path):
    dropoff_xs = [1] * 70 + list(range(2, 232))
    messages = [
        make_message(offset, make_ride((1, 1), (x, 1)))
        for offset, x in enumerate(dropoff_xs)
    ]
    batches = (messages[start : start + 75] for start in range(0, len(messages), 75))
    consumer = consume_batches(HeavyRoutes(spark, str(tmp_path), error=0.1), *batches)
    exact_counts = {f"1.1;{x}.1": dropoff_xs.count(x) for x in dropoff_xs}
    assert_heavy_routes(consumer.result().collect(), exact_counts, 0.1)
    assert consumer.counters.read().count() <= 21

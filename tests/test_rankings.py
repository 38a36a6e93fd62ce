"""Tests for route and area rankings, using datasets small enough to verify by hand."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import rand

from cabgrid.operators import places, rankings
from cabgrid.operators.grid import grid_rides
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.plans import common_sql as sql
from cabgrid.plans import rankings as jobs
from cabgrid.plans import rankings_sql
from cabgrid.sources.tables import read_grid_rides
from tests.support import (
    INFINITY,
    NAN,
    assert_matches_sql,
    assert_same_rows,
    at,
    centre,
    make_df,
    add_ride_seq,
    make_ride,
    write_data,
)

SOURCE, SINK = (200, 200), (201, 201)


def make_grid_rides_df(spark, records):
    return grid_rides(make_df(spark, "rides", add_ride_seq(records)))


def area(cell, fares, dropoffs):
    """Build one zero-tip ride from `cell` per fare, plus `dropoffs` rides ending in `cell`."""
    outbound_rides = [
        make_ride(cell, SINK, fare_amount=fare, tip_amount=0.0) for fare in fares
    ]
    return outbound_rides + [make_ride(SOURCE, cell)] * dropoffs


def test_routes_are_directed_and_ties_break_lexicographically(spark):
    records = [make_ride((x, 1), (5, 5)) for x in range(1, 13)] + [
        make_ride((5, 5), (9, 1))
    ] * 2
    ranked_rows = (
        rankings.top_routes(make_grid_rides_df(spark, records))
        .orderBy("rank")
        .collect()
    )
    tied_routes = [(f"{x}.1;5.5", 1) for x in (1, 10, 11, 12, 2, 3, 4, 5, 6)]
    assert [(row.route, row.total) for row in ranked_rows] == [
        ("5.5;9.1", 2),
        *tied_routes,
    ]
    assert [row.rank for row in ranked_rows] == list(range(1, 11))


def test_route_uses_coordinates_of_first_ride(spark):
    (plat, plng), (dlat, dlng) = centre((150, 160)), centre((152, 161))
    records = [
        make_ride(ride_seq=9, pickup_latitude=plat - 1e-4),
        make_ride(ride_seq=2, dropoff_longitude=dlng + 1e-4),
        make_ride(ride_seq=5, pickup_longitude=plng - 1e-4),
    ]
    totals_df = rankings.route_totals(make_grid_rides_df(spark, records))
    assert_same_rows(totals_df, [("150.160;152.161", 3, plat, plng, dlat, dlng + 1e-4)])


def test_areas_rank_by_lower_median_profit_per_net_taxi(spark):
    records = [
        *area((1, 1), [30.0, 10.0, 20.0, 40.0], dropoffs=6),
        *area((2, 2), [12.0, NAN, INFINITY, None], dropoffs=5),
        *area((3, 3), [5.0, 5.0], dropoffs=1),
        *area((4, 4), [99.0], dropoffs=1),
        *area((5, 5), [NAN], dropoffs=2),
    ]
    ranked_df = rankings.top_areas(make_grid_rides_df(spark, records)).drop(
        "lat", "lng"
    )
    assert_same_rows(
        ranked_df,
        [
            (1, "2.2", 1, 12.0, 12.0),
            (2, "1.1", 2, 20.0, 10.0),
            (3, "3.3", -1, 5.0, -5.0),
            (4, "4.4", 0, 99.0, None),
            (5, "5.5", 1, None, None),
        ],
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    records = [
        make_ride(dropoff=at(0)),
        make_ride(dropoff=at(30) - timedelta(microseconds=1)),
    ]
    records.append(make_ride(dropoff=at(30)))
    ranked_df = HALF_HOURS.with_start(
        rankings.windowed_top_routes(make_grid_rides_df(spark, records))
    )
    totals = {minute: 2 if 0 <= minute <= 25 else 1 for minute in range(-25, 35, 5)}
    expected = [(at(minute), total) for minute, total in totals.items()]
    assert_same_rows(ranked_df.select("window_start", "total"), expected)


@pytest.mark.parametrize(("length", "slide"), [(600, 600), (1000, 300), (30, 5)])
def test_custom_windows_match_reference_sql(spark, odd, length, slide):
    windows = Windows(length, slide)
    rides_df = read_grid_rides(spark, odd)
    windowed_sql = sql.explode_windows(sql.GRID_RIDES, length=length, slide=slide)
    combined_df = windows.with_start(
        places.select_scores(places.top_places_by_window(rides_df, windows), "window")
    )
    assert_matches_sql(
        combined_df, odd, sql.combined_rankings(windowed_sql, ["window_start"])
    )
    routes_df = windows.with_start(rankings.windowed_top_routes(rides_df, windows))
    reordered_df = routes_df.select(
        "rank", "window_start", "route", "total", *places.POINTS
    )
    assert_matches_sql(
        reordered_df, odd, sql.top_routes(windowed_sql, ["window_start"])
    )


@pytest.mark.parametrize(("length", "slide"), [(300, 0), (300, 301)])
def test_windows_reject_zero_slide_or_slide_exceeding_length(length, slide):
    with pytest.raises(ValueError):
        Windows(length, slide)


@pytest.mark.parametrize("tasks", [1, 16])
def test_rankings_are_independent_of_row_order_and_partitioning(
    spark, odd, many_tasks, tasks
):
    shuffled_df = (
        read_grid_rides(spark, odd).repartition(tasks).sortWithinPartitions(rand(tasks))
    )
    assert_matches_sql(
        rankings.top_routes(shuffled_df), odd, rankings_sql.FREQ_ROUTES_TOP10
    )
    assert_matches_sql(
        rankings.top_areas(shuffled_df), odd, rankings_sql.PROFIT_AREAS_TOP10
    )


def test_views_are_replaced_with_latest_complete_window(spark, odd, tmp_path):
    jobs.current_window_views(spark, odd)
    records = [
        *area((1, 1), [7.0], dropoffs=3),
        make_ride(dropoff=at(-26)),
        make_ride(dropoff=at(6)),
    ]
    view_sizes_df = jobs.current_window_views(
        spark, write_data(tmp_path, rides=add_ride_seq(records))
    )
    assert {row.window_end for row in view_sizes_df.collect()} == {at(5)}
    assert spark.table("RddView").count() == 4
    assert_same_rows(spark.table("AreaTaxisView"), [("1.1", 3, 1), ("201.201", 1, 0)])
    assert_same_rows(
        spark.table("SecondQueryView"), [(1, "1.1", *centre((1, 1)), 2, 7.0, 3.5)]
    )

"""Tests that compare reports on small synthetic datasets with hand-computed results.

Times are minutes from noon on a Thursday. By default, a ride takes ten minutes, covers
1.5 miles and has a fare of 8 and a tip of 2.
"""

from datetime import date

import pytest

from cabgrid.plans import (
    areas,
    dispatch,
    fleet,
    history,
    live,
    rankings,
    replay,
    rides,
    routes,
)
from tests.support import (
    NAN,
    make_line_rows,
    assert_same_rows,
    at,
    centre,
    line,
    make_message,
    add_ride_seq,
    make_ride,
    write_data,
)

A, B, C = (10, 10), (13, 14), (9, 10)
AB = "10.10;13.14"
BA = "13.14;10.10"
AC = "10.10;9.10"
MIDNIGHT, DAY = 720, 1440
THURSDAY = date(2025, 6, 5)
FRIDAY = date(2025, 6, 6)


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a job on rides numbered 10, 20, ... and checks its output."""

    def assert_job_output(job, records, expected, **tables):
        data_dir = write_data(tmp_path, rides=add_ride_seq(records), **tables)
        assert_same_rows(job(spark, data_dir), expected)

    return assert_job_output


def expected_window_rows(
    first_minute: int, last_minute: int, *values: object
) -> list[tuple]:
    return [(at(minute), *values) for minute in range(first_minute, last_minute + 1, 5)]


def make_profitable_area_rides(area, minute: float, fare: float = 8.0) -> list[dict]:
    """Build one pickup and two drop-offs in an area, giving it a profitability of `fare` + 2."""
    return [
        make_ride(area, area, at(minute), fare_amount=fare),
        make_ride((99, 99), area, at(minute)),
    ]


def test_window_includes_start_and_excludes_end(check):
    incomplete_ride = make_ride(A, B, at(30), medallion=None, fare_amount=NAN)
    records = [make_ride(A, B), make_ride(B, A, at(4.99)), incomplete_ride]
    expected = [
        (at(start), at(start + 30), 2, 1, 2, 20.0) for start in range(-25, 5, 5)
    ]
    expected += [
        (at(start), at(start + 30), 1, 0, 1, None) for start in range(5, 35, 5)
    ]
    check(history.window_contents, records, expected)


def test_taxi_balance_requires_dropoff_and_can_be_negative(check):
    records = [make_ride(A, B), make_ride(A, B), make_ride(A, A), make_ride(C, B)]
    expected = expected_window_rows(-25, 0, "10.10", 1, 3, -2) + expected_window_rows(
        -25, 0, "13.14", 3, 0, 3
    )
    check(areas.area_taxi_balance, records, expected)


def test_map_lines_sort_by_total_then_route_name(check):
    records = [make_ride(A, C), make_ride(A, B), make_ride(B, A), make_ride(B, A)]
    endpoints = [(BA, B, A), (AB, A, B), (AC, A, C)]
    expected = [
        (slot, name, *centre(a), *centre(b))
        for slot, (name, a, b) in enumerate(endpoints)
    ]
    check(rankings.map_route_lines, records, expected)


def test_map_markers_rank_zero_balance_after_negative_balance(check):
    records = [
        make_ride(A, A),
        make_ride(B, B),
        make_ride(B, (50, 50)),
        *make_profitable_area_rides(C, 0),
    ]
    expected = [
        (0, "9.10", *centre(C)),
        (1, "13.14", *centre(B)),
        (2, "10.10", *centre(A)),
    ]
    check(rankings.map_area_markers, records, expected)


def test_trending_routes_compare_with_previous_half_hour(check):
    records = [
        make_ride(A, B),
        make_ride(B, A),
        make_ride(B, A, at(30)),
        *[make_ride(A, B, at(30))] * 3,
    ]
    expected = expected_window_rows(-25, 0, 1, AB, 1, 0, 1) + expected_window_rows(
        -25, 0, 2, BA, 1, 0, 1
    )
    check(
        history.trending_routes,
        records,
        expected + expected_window_rows(5, 30, 1, AB, 3, 1, 2),
    )


def test_top_routes_changes_track_membership_and_order_but_not_totals(check):
    records = [
        make_ride(A, B),
        make_ride(B, A),
        make_ride(B, A, at(5)),
        make_ride(B, A, at(10)),
    ]
    expected = [
        (at(-25), f"{AB}|{BA}", 2, 0),
        (at(-20), f"{BA}|{AB}", 0, 0),
        (at(5), BA, 0, 1),
        (at(15), "", 0, 1),
    ]
    check(history.top_routes_changes, records, expected)


def test_streak_spans_midnight_and_ends_at_empty_window(check):
    records = (
        make_profitable_area_rides(A, 700)
        + make_profitable_area_rides(A, 730, fare=18.0)
        + make_profitable_area_rides(A, 765)
    )
    expected = [
        ("10.10", at(675), at(730), 12, 1, 20.0),
        ("10.10", at(740), at(765), 6, 1, 10.0),
    ]
    check(history.top_area_streaks, records, expected)


def test_backtest_uses_pickups_from_next_half_hour(check):
    later_rides = [
        make_ride(A, B, at(45), fare_amount=28.0),
        make_ride(C, B, at(65), fare_amount=1.0),
    ]
    expected = expected_window_rows(5, 5, 1, "10.10", 10.0, 0, None, None)
    expected += expected_window_rows(10, 25, 1, "10.10", 10.0, 1, 30.0, 30.0)
    expected += expected_window_rows(30, 30, 1, "10.10", 10.0, 1, 30.0, 3.0)
    check(
        history.profit_areas_backtest,
        make_profitable_area_rides(A, 0) + later_rides,
        expected,
    )


def test_nearest_area_breaks_ties_by_rank_and_recommendations_expire(check):
    profitable_rides = make_profitable_area_rides(A, 0) + make_profitable_area_rides(
        (16, 18), 0, fare=9.0
    )
    expected = [(seq, at(0), None, None, None) for seq in (10, 20, 30, 40)]
    expected += [(50, at(30), "16.18", 1, 2500.0), (60, at(35), None, None, None)]
    check(
        history.nearest_profit_area,
        [*profitable_rides, make_ride(C, B, at(34)), make_ride(C, B, at(35))],
        expected,
    )


def test_coarser_cells_merge_routes(check):
    def make_off_centre_ride(cell: tuple[int, int]) -> dict:
        lat, lng = centre(cell)
        point = {"latitude": lat - 0.001, "longitude": lng + 0.001}
        endpoints = ("pickup", "dropoff")
        return make_ride(
            **{f"{end}_{axis}": point[axis] for end in endpoints for axis in point}
        )

    expected = [
        (250, THURSDAY, 1, "18.20;18.20", 1),
        (250, THURSDAY, 2, "20.20;20.20", 1),
        (500, THURSDAY, 1, "10.10;10.10", 1),
        (500, THURSDAY, 2, "9.10;9.10", 1),
        (1000, THURSDAY, 1, "5.5;5.5", 2),
        (2000, THURSDAY, 1, "3.3;3.3", 2),
    ]
    check(
        routes.freq_routes_by_cell_size,
        [make_off_centre_ride(A), make_off_centre_ride(C)],
        expected,
    )


def test_travel_times_are_grouped_by_pickup_period(check):
    records = [make_ride(A, B, at(60), secs=100 * n) for n in range(1, 11)] + [
        make_ride(A, B, at(5))
    ]
    expected = [(AB, 3, 10, 500, 900, 3600 * 15 / 5500), (AB, 2, 1, 600, 600, 9.0)]
    check(routes.route_travel_times, records, expected)


def test_flows_order_cells_lexicographically_and_exclude_same_cell_rides(check):
    records = [
        make_ride(A, B),
        *[make_ride(B, A)] * 3,
        make_ride(C, A),
        make_ride(A, A),
    ]
    expected = [("10.10", "13.14", 1, 3, -0.5), ("10.10", "9.10", 0, 1, -1.0)]
    check(routes.route_flow_imbalance, records, expected)


def test_fare_outliers_exceed_five_deviations_and_require_five_rides(check):
    records = [
        make_ride(A, B, fare_amount=fare)
        for fare in (13.5, 2.5, 13.0, 8.0, 8.0, 8.0, 8.0)
    ]
    records += [
        make_ride(B, A, fare_amount=fare) for fare in (8.0, 8.0, 8.0, 99.0, NAN)
    ]
    check(
        routes.route_fare_outliers,
        records,
        [(10, AB, 13.5, 8.0, 0.0), (20, AB, 2.5, 8.0, 0.0)],
    )


def test_shareable_rides_match_within_300_seconds_across_midnight(check):
    records = [make_ride(A, B, at(MIDNIGHT + 10, gap)) for gap in (300, 0, -300, 601)]
    expected = [(10, AB, 1, 20, 300), (20, AB, 2, 10, 300), (30, AB, 1, 20, 300)]
    check(
        routes.shareable_rides, [*records, make_ride(B, A, at(MIDNIGHT + 10))], expected
    )


def test_through_traffic_crosses_corners_and_splits_distance_across_cells(check):
    records = [
        make_ride((5, 5), (7, 7), at(30)),
        make_ride((7, 6), (5, 5), at(30), trip_distance=4.0),
    ]
    expected = [
        ("5.5", 12, 2, 0, 1.5, 3600 * 1.5 / 350),
        ("6.6", 12, 2, 2, 1.5, 3600 * 1.5 / 350),
    ]
    expected += [("7.7", 12, 1, 0, 0.5, 9.0), ("6.5", 12, 1, 1, 1.0, 24.0)]
    check(
        routes.cell_through_traffic, records, [*expected, ("7.6", 12, 1, 0, 1.0, 24.0)]
    )


def test_idle_gaps_may_be_negative_or_span_days(check):
    records = [
        make_ride(A, B),
        make_ride(C, A, at(DAY)),
        make_ride(B, C, at(5)),
        make_ride(medallion=None),
    ]
    expected = [(10, "TAXI1", 30, -300, "13.14", "13.14")]
    expected.append((30, "TAXI1", 20, 85_500, "9.10", "9.10"))
    check(fleet.taxi_idle_gaps, records, expected)


def test_wait_for_fare_only_counts_gaps_from_0_to_3600_seconds(check):
    records = []
    for wait, start, fare in (
        (0, B, 3.0),
        (3600, C, 5.0),
        (3601, B, 1.0),
        (-1, B, 1.0),
    ):
        next_ride = make_ride(
            start, A, at(10, wait), medallion=f"T{wait}", fare_amount=fare
        )
        records += [make_ride(A, B, medallion=f"T{wait}"), next_ride]
    check(fleet.area_wait_for_fare, records, [("13.14", 12, 2, 0, 0.5, 5.0)])


def test_long_run_value_halves_hourly_and_defaults_to_mean_without_legs(check):
    # Each leg takes an hour: a = (10 + b) / 2, b = (20 + c) / 2 and c = (a + b) / 2.
    records = [
        make_ride(C, A),
        make_ride(A, B, at(60)),
        make_ride(B, C, at(120), fare_amount=18.0),
    ]
    expected = [("10.10", 1, 14.0), ("13.14", 1, 18.0), ("9.10", 0, 16.0)]
    check(
        dispatch.area_long_run_value, [*records, make_ride(C, A, at(190, 1))], expected
    )


def test_taxi_is_empty_until_next_pickup_or_half_hour_timeout(check):
    records = [make_ride(A, B), make_ride(A, B), make_ride(B, C, at(20))]
    expected = expected_window_rows(5, 10, "13.14", 1) + expected_window_rows(
        25, 50, "9.10", 1
    )
    check(fleet.empty_taxis_tracked, records, expected)


def test_tracked_profit_is_divided_by_empty_taxi_count(check):
    records = [
        make_ride(A, A),
        make_ride(C, A, medallion="TAXI2"),
        make_ride(C, B, at(25), medallion="TAXI2"),
    ]
    expected = expected_window_rows(5, 15, 1, "10.10", 2, 10.0, 5.0)
    expected += expected_window_rows(20, 30, 1, "10.10", 1, 10.0, 10.0)
    check(fleet.profit_areas_tracked, records, expected)


def test_peak_load_includes_ongoing_rides_and_excludes_just_ended_rides(check):
    records = [
        make_ride(dropoff=at(90), secs=7200),
        make_ride(dropoff=at(20)),
        make_ride(dropoff=at(30)),
    ]
    check(
        fleet.fleet_peak_load,
        records,
        [(at(-60), 1, 1, at(-30)), (at(0), 2, 2, at(10))],
    )


def test_overlaps_include_non_consecutive_rides_and_exclude_shared_boundaries(check):
    nested_rides = [
        make_ride(dropoff=at(15)),
        make_ride(dropoff=at(45), hack_license="LICENSE2"),
    ]
    records = [
        make_ride(dropoff=at(60), secs=3600),
        *nested_rides,
        make_ride(),
        make_ride(dropoff=at(70)),
    ]
    check(fleet.taxi_overlapping_rides, records, [("TAXI1", 5, 3, 2, at(0))])


def test_heat_map_block_indices_round_down(check):
    blocks = [(1, 10, 10, 1, 0), (1, 9, 10, 0, 1), (2, 10, 10, 1, 0), (2, 8, 10, 0, 1)]
    blocks.append((4, 8, 8, 1, 1))
    expected = [
        (size, x, y, 41.474937 - y * 0.004491556, -74.913585 + x * 0.005986, *counts)
        for size, x, y, *counts in blocks
    ]
    check(rides.cell_heat_map, [make_ride(A, C)], expected)


def test_coverage_audit_assigns_first_matching_finding(check):
    points = {
        "missing": (None, NAN),
        "not_finite": (0.0, NAN),
        "no_fix": (0.0, 0.0),
        "outside": (45.0, -74.0),
        "mirrored": (41.5, -74.0),
    }
    records = [
        make_ride(pickup_latitude=lat, pickup_longitude=lng)
        for lat, lng in points.values()
    ]
    expected = [(THURSDAY, "pickup", finding, 1, 0.2) for finding in points]
    expected += [(None, side, "inside", 1, 1.0) for side in ("pickup", "dropoff")]
    expected.append((THURSDAY, "dropoff", "inside", 5, 1.0))
    check(
        rides.grid_coverage_audit,
        [*records, make_ride(dropoff_datetime=None)],
        expected,
    )


def test_revenue_rollup_skips_invalid_amounts_and_adds_subtotals(check):
    nan_fare_ride = make_ride(dropoff=at(MIDNIGHT), payment_type="", fare_amount=NAN)
    thursday = (2, 16.0, 4.0, 22.01, 1)
    friday = (1, None, 2.0, 11.0, 0)
    expected = [
        (*key, *thursday)
        for key in ((THURSDAY, "CRD"), (THURSDAY, None), (None, "CRD"))
    ]
    expected += [
        (*key, *friday) for key in ((FRIDAY, "UNK"), (FRIDAY, None), (None, "UNK"))
    ]
    expected.append((None, None, 3, 16.0, 6.0, 33.01, 1))
    records = [
        make_ride(),
        make_ride(payment_type=" crd", total_amount=11.01),
        nan_fare_ride,
    ]
    check(rides.revenue_rollup, records, expected)


def test_partition_health_breaks_key_ties_lexicographically_and_allows_negative_lag(
    check,
):
    messages = [
        make_message(1, make_ride(medallion="aaaa", dropoff=at(1))),
        make_message(2, make_ride(medallion="ZZZZ")),
        make_message(3600, None),
    ]
    expected = [
        (0, at(0), 2, 0, "ZZZZ", 1, -59, 2),
        (0, at(60), 1, 1, None, 0, None, None),
    ]
    check(rides.topic_partition_health, [], expected, ride_messages=messages)


def test_hourly_rankings_aggregate_across_dates_and_weekend_starts_at_midnight(check):
    saturday = MIDNIGHT + DAY
    records = [
        make_ride(A, B, at(saturday, -1)),
        make_ride(A, B, at(MIDNIGHT, -1)),
        make_ride(A, A, at(saturday)),
    ]
    expected = [
        ("weekday", 23, "routes", 1, AB, 2.0),
        ("weekend", 0, "routes", 1, "10.10;10.10", 1.0),
        ("weekend", 0, "areas", 1, "10.10", None),
    ]
    check(rankings.rankings_by_time_of_day, records, expected)


def test_running_balance_nets_simultaneous_events_and_resets_at_midnight(check):
    records = [make_ride(A, B), make_ride(B, A, at(10)), make_ride(A, B, at(MIDNIGHT))]
    expected = [
        ("10.10", THURSDAY, -1, 1, 0, at(-10)),
        ("13.14", THURSDAY, 0, 0, 0, None),
        ("13.14", FRIDAY, 1, 0, 1, None),
    ]
    check(areas.area_running_balance, records, expected)


def test_replay_progress_counts_late_ride_at_send_time(check):
    lines = make_line_rows(
        line(make_ride(dropoff=at(seconds=second))) for second in (0, 30, 60, 10, 190)
    )
    expected = [
        (0, 1, 1, at(seconds=30)),
        (1, 2, 3, at(seconds=10)),
        (4, 1, 4, at(seconds=190)),
    ]
    check(replay.replay_progress, [], expected, ride_lines=lines)


def test_surge_requires_five_pickups_and_more_than_three_times_baseline(check):
    archive = [make_ride(start, C, at(30 - DAY)) for start in (A, A, B, B)]
    pickup_cells = [A] * 7 + [B] * 6 + [C] * 5 + [(1, 1)] * 4
    messages = [
        make_message(offset, make_ride(start, C, at(30)))
        for offset, start in enumerate(pickup_cells)
    ]
    expected = [("10.10", at(0), 7, 2), ("9.10", at(0), 5, 0)]
    check(live.stream_demand_surges, archive, expected, ride_messages=messages)

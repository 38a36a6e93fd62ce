"""Tests for grid cell assignment, distance calculations and ride filtering."""

import math
import random
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from cabgrid.functions import geo
from cabgrid.functions.geo import ORIGIN_LAT, ORIGIN_LNG
from cabgrid.operators import grid
from tests.support import (
    INFINITY,
    NAN,
    assert_same_rows,
    centre,
    make_df,
    add_ride_seq,
    make_ride,
)

# Each case is (pickup point, expected cell ID, whether the ride passes the grid filter).
POINTS = {
    "origin": ((ORIGIN_LAT, ORIGIN_LNG), "1.1", True),
    "midtown": (centre((157, 161)), "157.161", True),
    "last cell": (centre((300, 300)), "300.300", True),
    "beyond the east edge": (centre((301, 7)), "301.7", False),
    "beyond the south edge": (centre((7, 301)), "7.301", False),
    "west is mirrored": (centre((-9, 20)), "10.20", True),
    "north is mirrored": (centre((10, -19)), "10.20", True),
    "no fix": ((0.0, 0.0), "14128.9224", False),
    "longitude is NaN": ((centre((1, 5))[0], NAN), "0.5", True),
    "latitude is infinite": ((INFINITY, ORIGIN_LNG), "0.0", True),
    "latitude is missing": ((None, ORIGIN_LNG), None, False),
}


def make_pickups_df(spark, points):
    records = (
        make_ride(pickup_latitude=lat, pickup_longitude=lng) for lat, lng in points
    )
    return make_df(spark, "rides", add_ride_seq(records))


@pytest.fixture(scope="module")
def placed(spark) -> dict:
    rides_df = make_pickups_df(spark, (point for point, *_ in POINTS.values()))
    valid_seqs = {row.ride_seq for row in grid.grid_rides(rides_df).collect()}
    rows = grid.with_cells(rides_df).orderBy("ride_seq").collect()
    return {
        case: (row.start_cell_id, row.ride_seq in valid_seqs)
        for case, row in zip(POINTS, rows)
    }


@pytest.mark.parametrize("case", POINTS)
def test_known_points_map_to_expected_cells(placed, case):
    assert placed[case] == POINTS[case][1:]


def test_bounds_check_matches_cell_indices_at_grid_edges(spark):
    rng = random.Random(5)
    near_corner = [
        [300.5 + rng.uniform(-0.01, 0.01) for _ in "xy"] for _ in range(2000)
    ]
    rides_df = make_pickups_df(spark, map(centre, near_corner))
    in_bounds_df = grid.with_cells(rides_df).filter(
        "start_cell_x <= 300 AND start_cell_y <= 300"
    )
    assert 0 < in_bounds_df.count() < len(near_corner)
    assert_same_rows(
        grid.grid_rides(rides_df).select("ride_seq"), in_bounds_df.select("ride_seq")
    )


def test_in_bounds_rides_are_dropped_only_for_unset_timestamps(spark):
    records = [
        make_ride(secs=-60, fare_amount=-8.0, medallion=None),
        make_ride(tip_amount=None),
        make_ride(pickup_datetime=datetime(1970, 1, 1)),
        make_ride(dropoff_datetime=None),
    ]
    valid_df = grid.grid_rides(make_df(spark, "rides", add_ride_seq(records)))
    expected = [(10, "150.160;152.161", -6.0), (20, "150.160;152.161", None)]
    assert_same_rows(valid_df.select("ride_seq", "route", "fare_plus_tip"), expected)


def test_cell_position_is_within_one_cell_of_centre(spark):
    lat, lng = spark.range(1).select(*geo.cell_position(lit(157), lit(161))).first()
    centre_lat, centre_lng = centre((157, 161))
    assert abs(lat - centre_lat) < geo.CELL_DEGREES_SOUTH
    assert abs(lng - centre_lng) < geo.CELL_DEGREES_EAST


def test_distance_is_symmetric_and_null_for_invalid_coordinates(spark):
    records = [
        make_ride((1, 1), (1, 1)),
        make_ride((1, 1), (1, 11), pickup_longitude=-74.0, dropoff_longitude=-74.0),
        make_ride((1, 11), (1, 1), pickup_longitude=-74.0, dropoff_longitude=-74.0),
        make_ride(dropoff_latitude=NAN),
    ]
    distances_df = grid.with_detour(
        make_df(spark, "rides", add_ride_seq(records))
    ).orderBy("ride_seq")
    stationary, southbound, northbound, invalid = distances_df.select(
        "straight_m", "detour"
    ).collect()
    assert (tuple(stationary), tuple(invalid)) == ((0.0, None), (None, None))
    assert southbound == northbound and math.isclose(
        southbound.straight_m, 5000, abs_tol=0.2
    )
    assert math.isclose(southbound.detour, 1.5 * 1609.344 / southbound.straight_m)

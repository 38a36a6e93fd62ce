"""Tests for the written and skipped row counts reported by the trip file export.

All rides are synthetic test data.
"""

import pytest

from cabgrid.session import empty_dataframe
from cabgrid.sinks.trip_files import write_trip_files
from cabgrid.sources.tables import TABLE_SCHEMAS, read_rides
from tests.support import assert_same_rows, line, add_ride_seq, make_ride, write_data

UNEXPORTABLE_RIDES = [
    make_ride(medallion=None),
    make_ride(dropoff_datetime=None),
    make_ride(payment_type="a,b"),
    {},
]


def test_row_counts_do_not_trigger_extra_spark_job(spark, odd, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        write_trip_files(read_rides(spark, odd), str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected_jobs = ["spell", "sample", "shuffle", "write"]
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == len(
        expected_jobs
    )


@pytest.mark.parametrize(
    "fit", [[], [make_ride(), make_ride(medallion="")]], ids=["none fit", "some fit"]
)
@pytest.mark.parametrize(
    "unfit", [[], UNEXPORTABLE_RIDES], ids=["none unfit", "some unfit"]
)
def test_row_counts_include_duplicates(spark, tmp_path, fit, unfit):
    data_dir = write_data(tmp_path / "data", rides=add_ride_seq(fit + unfit) * 2)
    export = write_trip_files(read_rides(spark, data_dir), f"{tmp_path}/out")
    assert (export.written, export.left_out) == (2 * len(fit), 2 * len(unfit))
    assert_same_rows(
        export.lines,
        [(record["ride_seq"], line(record)) for record in add_ride_seq(fit) * 2],
    )


def test_row_counts_are_zero_for_statically_empty_input(spark, tmp_path):
    empty_df = empty_dataframe(spark, TABLE_SCHEMAS["rides"])
    assert write_trip_files(empty_df, str(tmp_path))[:2] == (0, 0)


def test_row_counts_are_zero_for_archive_without_files(spark, tmp_path):
    (tmp_path / "rides.parquet").mkdir()
    assert write_trip_files(read_rides(spark, str(tmp_path)), f"{tmp_path}/out")[
        :2
    ] == (0, 0)

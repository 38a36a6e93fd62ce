"""Tests for stored tables under reruns, duplicate deliveries and corrections.

Malformed lines are synthetic test data.
"""

import gzip
from datetime import date, datetime

import pytest

from cabgrid.archive.corrections import CorrectedArchive
from cabgrid.archive.loader import RideLoader
from cabgrid.archive.ranking_history import RankingHistory
from cabgrid.archive.route_totals import RouteTotals
from cabgrid.operators.curation import curated_rides
from cabgrid.plans import archive_sql, areas, rankings, rides
from cabgrid.plans import common_sql as sql
from cabgrid.sinks.trip_files import write_trip_files
from cabgrid.sources.tables import read_corrections, read_rides
from tests.support import (
    make_line_rows,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    line,
    add_ride_seq,
    make_ride,
    write_data,
    write_gzip,
)

DAY_MINUTES = 24 * 60


def test_loader_is_idempotent_and_accounts_for_every_line(spark, tmp_path):
    valid_lines = [
        line(make_ride()),
        line(make_ride()),
        line(make_ride(dropoff=at(DAY_MINUTES))),
    ]
    write_gzip(tmp_path / "in" / "a.gz", [*valid_lines, "", "not a ride"])
    RideLoader(spark, f"{tmp_path}/out").load(f"{tmp_path}/in")
    write_gzip(tmp_path / "in" / "b.gz", valid_lines[:1])
    loader = RideLoader(spark, f"{tmp_path}/out")
    loader.load(f"{tmp_path}/in")
    loader.load(f"{tmp_path}/in")

    assert_same_rows(loader.receipts.read(), [("a.gz", 3, 1, 1), ("b.gz", 1, 0, 0)])
    assert_same_rows(
        loader.quarantine.read(), [("a.gz", "not a ride", "few_fields", None)]
    )
    daily_counts_df = loader.rides().groupBy("dropoff_date").count()
    assert_same_rows(daily_counts_df, [(date(2025, 6, 5), 3), (date(2025, 6, 6), 1)])


def test_loader_skips_duplicate_files_but_loads_same_name_with_new_content(
    spark, tmp_path
):
    loader = RideLoader(spark, f"{tmp_path}/out")
    for batch in ({"one": "A", "copy": "A"}, {"again": "A", "other": "B"}):
        for folder, medallion in batch.items():
            write_gzip(
                tmp_path / "in" / folder / "x.csv.gz",
                [line(make_ride(medallion=medallion))] * 2,
            )
        loader.load(f"{tmp_path}/in")
    assert_same_rows(loader.rides().groupBy("medallion").count(), [("A", 2), ("B", 2)])


def test_export_is_partitioned_by_day_sorted_and_counted(spark, tmp_path):
    minutes = [5, DAY_MINUTES, -3, 1]
    unexportable = [
        make_ride(medallion="a,b"),
        make_ride(payment_type="x\ny"),
        make_ride(tip_amount=None),
    ]
    unexportable.append(
        make_ride(pickup_datetime=datetime(1970, 1, 1, microsecond=999_999))
    )
    rides_df = make_df(
        spark,
        "rides",
        add_ride_seq([make_ride(dropoff=at(m)) for m in minutes] + unexportable),
    )
    assert write_trip_files(rides_df, str(tmp_path))[:2] == (4, 4)
    written = [
        (file.parent.name, text)
        for file in sorted(tmp_path.glob("*/*.gz"))
        for text in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]
    sorted_dropoffs = map(at, sorted(minutes))
    assert written == [
        (f"dropoff_date={t.date()}", line(make_ride(dropoff=t)))
        for t in sorted_dropoffs
    ]


def test_curation_overwrites_outputs_and_is_idempotent(spark, odd, tmp_path):
    rides.rides_curated(spark, odd, str(tmp_path))
    records = add_ride_seq(
        [make_ride(), make_ride(), make_ride(tip_amount=3.0), make_ride(secs=0)]
    )
    rides.rides_curated(
        spark, write_data(tmp_path / "data", rides=records), str(tmp_path)
    )
    curated_df = spark.read.parquet(f"{tmp_path}/curated_rides")
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_rides")
    assert_same_rows(
        rejected_df.select("ride_seq", "verdict"),
        [(20, "repeat"), (40, "bad_duration")],
    )
    assert_same_rows(curated_df.select("ride_seq", "reports"), [(10, 2), (30, 1)])
    assert_same_rows(
        curated_rides(curated_df), curated_df.drop("dropoff_date", "reports")
    )


def test_backfill_overwrites_only_days_in_range(spark, tmp_path):
    records = [make_ride(), make_ride(dropoff=at(DAY_MINUTES))]
    initial_dir = write_data(tmp_path / "before", rides=add_ride_seq(records))
    backfill_dir = write_data(tmp_path / "after", rides=add_ride_seq(records * 2))
    rankings.freq_routes_windowed(spark, initial_dir, str(tmp_path))
    second_day = date(2025, 6, 6)
    history_df = rankings.freq_routes_windowed(
        spark, backfill_dir, str(tmp_path), days=(second_day,) * 2
    )
    totals = sorted((row.window_start.day, row.total) for row in history_df.collect())
    assert totals == [(5, 1)] * 6 + [(6, 2)] * 6


@pytest.mark.parametrize(
    "job",
    [
        rankings.freq_routes_windowed,
        rankings.profit_areas_windowed,
        areas.area_profit_quantiles_approx,
        areas.area_distinct_taxis_approx,
    ],
    ids=lambda job: job.__name__,
)
def test_rerun_clears_days_in_range_with_no_remaining_rides(spark, tmp_path, job):
    daily_rides = [make_ride((5, 5), (5, 5), at(day * DAY_MINUTES)) for day in range(3)]
    data_dirs = [
        write_data(tmp_path / f"{days}", rides=add_ride_seq(daily_rides[:days]))
        for days in (3, 2, 1)
    ]
    job(spark, data_dirs[0], f"{tmp_path}/out")
    rerun_df = job(spark, data_dirs[1], f"{tmp_path}/out", days=(date(2025, 6, 7),) * 2)
    assert_same_rows(rerun_df, job(spark, data_dirs[1]))
    assert_same_rows(
        job(spark, data_dirs[2], f"{tmp_path}/out"), job(spark, data_dirs[2])
    )


def test_map_frames_export_overwrites_previous_export(spark, odd, tmp_path):
    rankings.map_frames_export(spark, odd, str(tmp_path))
    single_ride_dir = write_data(tmp_path / "data", rides=add_ride_seq([make_ride()]))
    assert (
        rankings.map_frames_export(spark, single_ride_dir, str(tmp_path)).count() == 6
    )
    [file] = tmp_path.glob("map_frames/*/*.json")
    assert (
        file.parent.name == "day=2025-06-05" and len(file.read_text().splitlines()) == 6
    )


def test_corrections_are_order_independent_and_idempotent(spark, odd, tmp_path):
    corrections_df = read_corrections(spark, odd)
    archive = CorrectedArchive(spark, str(tmp_path))
    archive.start(read_rides(spark, odd))
    for batch_filter in ("hour(issued_at) > 0", "hour(issued_at) < 2"):
        archive.apply(corrections_df.filter(batch_filter))
    assert_matches_sql(archive.read(), odd, archive_sql.RIDES_APPLY_CORRECTIONS)


def test_history_repair_matches_full_rebuild_and_is_idempotent(spark, odd, tmp_path):
    rides_df = read_rides(spark, odd)
    corrections_df = read_corrections(spark, odd)
    history = RankingHistory(spark, str(tmp_path))
    history.start(rides_df)
    assert not history.repair(rides_df, corrections_df).isEmpty()
    corrected_sql = sql.explode_windows(
        sql.grid_rides(archive_sql.RIDES_APPLY_CORRECTIONS)
    )
    assert_matches_sql(
        history.read(), odd, sql.combined_rankings(corrected_sql, ["window_start"])
    )
    assert history.repair(rides_df, corrections_df).isEmpty()


def test_redelivered_file_is_merged_once(spark, tmp_path):
    first_file = make_line_rows([line(make_ride(dropoff=at(9))), "not a ride"], "a.gz")
    second_file = make_line_rows([line(make_ride((1, 1), (2, 2)))], "b.gz", first=10)
    totals = RouteTotals(spark, str(tmp_path))
    totals.start(make_df(spark, "rides", add_ride_seq([make_ride()])))
    for batch in (first_file, first_file + second_file):
        totals.merge(make_df(spark, "ride_lines", batch))
    expected = [
        ("150.160;152.161", 2, 1, at(0), at(9)),
        ("1.1;2.2", 1, 1, at(0), at(0)),
    ]
    assert_same_rows(totals.read(), expected)
    assert_same_rows(totals.merged_files(), [("a.gz",), ("b.gz",)])
    assert_same_rows(totals.quarantine(), [("a.gz", "not a ride", "few_fields", None)])

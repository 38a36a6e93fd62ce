"""A task that adds up panes or copies them into windows gets no more as the windows get fuller."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from cabgrid.operators import history, places, rankings, windows
from cabgrid.operators.top import top
from cabgrid.plans import archive, archive_sql, areas, history_sql, rankings_sql
from cabgrid.plans.history import trending_routes
from cabgrid.plans.rankings import (
    freq_routes_windowed,
    map_frames_export,
    profit_areas_windowed,
)
from cabgrid.sources.tables import read_grid_rides
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    add_ride_seq,
    make_ride,
    write_data,
)


def max_partition_row_count(rows) -> int:
    return max(
        task["count"] for task in rows.groupBy(spark_partition_id()).count().collect()
    )


@pytest.fixture(scope="module")
def archives(tmp_path_factory) -> list[str]:
    """Made-up rides of the same ten hours, each on a route of its own: few, and many."""

    def write(count: int) -> str:
        rides = add_ride_seq(
            make_ride(
                (100 + n % 89, 150),
                (100 + n % 97, 150),
                at(n % 600),
                fare_amount=5 + n / 100,
            )
            for n in range(count)
        )
        withdrawals = [
            report | {"correction_id": n, "issued_at": at(2000), "voided": True}
            for n, report in enumerate(rides[:600:20])
        ]
        folder = tmp_path_factory.mktemp("archive")
        return write_data(folder, rides=rides, ride_corrections=withdrawals)

    return [write(1000), write(8000)]


@pytest.fixture
def assert_tasks_stay_small(spark, archives, monkeypatch):
    """Checks a job's result, and how many rows the fullest task gives to the `top` of a module."""
    monkeypatch.setattr(windows, "SPREAD_BYTES", 60_000, raising=False)

    def check(job, module, statement: str) -> None:
        loads = []

        def count_and_rank(rows, *order):
            loads[-1].append(max_partition_row_count(rows))
            return top(rows, *order)

        monkeypatch.setattr(module, "top", count_and_rank)
        for data in archives:
            loads.append([])
            result = job(spark, data)
        few, many = map(max, loads)
        assert many < 3 * few
        assert_matches_sql(result, archives[-1], statement)

    return check


def test_a_repair_of_fuller_windows_takes_more_tasks(assert_tasks_stay_small):
    assert_tasks_stay_small(
        archive.window_rankings_repair, places, archive_sql.WINDOW_RANKINGS_REPAIR
    )


def test_routes_of_fuller_windows_take_more_tasks(assert_tasks_stay_small):
    assert_tasks_stay_small(
        freq_routes_windowed, rankings, rankings_sql.FREQ_ROUTES_WINDOWED
    )


def test_map_frames_of_fuller_windows_take_more_tasks(assert_tasks_stay_small):
    assert_tasks_stay_small(map_frames_export, places, rankings_sql.MAP_FRAMES_EXPORT)


def test_trends_of_fuller_windows_take_more_tasks(assert_tasks_stay_small):
    assert_tasks_stay_small(trending_routes, history, history_sql.TRENDING_ROUTES)


def test_balances_of_fuller_windows_take_more_tasks(spark, archives, monkeypatch):
    monkeypatch.setattr(windows, "SPREAD_BYTES", 60_000, raising=False)
    few, many = (
        max_partition_row_count(areas.area_taxi_balance(spark, data))
        for data in archives
    )
    assert many <= few


@pytest.mark.parametrize(
    "job",
    [map_frames_export, profit_areas_windowed, archive.window_rankings_repair],
    ids=lambda job: job.__name__,
)
def test_fuller_panes_are_tallied_in_more_tasks(
    spark, archives, monkeypatch, capsys, job
):
    monkeypatch.setattr(places, "TALLY_BYTES", 10_000, raising=False)
    spread_by, tallies = windows.Windows.spread_by, []

    def note_and_spread(self, panes, *keys):
        tallies[-1].append(max_partition_row_count(panes))
        panes.explain("formatted")
        return spread_by(self, panes, *keys)

    monkeypatch.setattr(windows.Windows, "spread_by", note_and_spread)
    for data in archives:
        tallies.append([])
        job(spark, data)
    few, many = map(max, tallies)
    assert many < 3 * few
    steps = " ".join(
        re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    )
    assert "Exchange HashAggregate" in steps
    assert "HashAggregate Exchange" not in steps


@pytest.mark.parametrize(
    "kinds", [places.BOTH, [places.ROUTES], [places.AREAS]], ids="+".join
)
def test_entries_that_are_shuffled_first_give_the_same_tallies(spark, odd, kinds):
    rides = read_grid_rides(spark, odd)
    half_hours = windows.HALF_HOURS
    expected = places.count_entries(rides, [half_hours.pane_of()], kinds)
    assert_same_rows(places.count_entries_by_pane(rides, half_hours, kinds), expected)


def test_a_window_is_not_scattered_over_all_tasks(spark, many_tasks):
    panes = (
        spark.range(0, 300_000, 300).toDF("pane").crossJoin(spark.range(20).toDF("key"))
    )
    placed = windows.HALF_HOURS.spread_by(panes, "key").withColumn(
        "task", spark_partition_id()
    )
    tasks = placed.groupBy("window").agg(count_distinct("task").alias("tasks"))
    assert tasks.agg(F.max("tasks")).first()[0] <= 2


def test_panes_of_unknown_size_take_the_shuffle_partitions(spark):
    rows = spark.sparkContext.parallelize(
        [(pane,) for pane in range(0, 300_000, 300)], 1
    )
    spread = windows.HALF_HOURS.spread_by(spark.createDataFrame(rows, "pane bigint"))
    assert spread.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert spread.count() == 6000

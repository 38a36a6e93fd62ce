"""Tests for physical plan properties whose effects only show at scale."""

import re

import pytest

from cabgrid.archive import ranking_history
from cabgrid.operators.curation import deduplicate_valid_rides, rejected_rides
from cabgrid.operators.history import get_latest_window
from cabgrid.plans import archive, areas, rankings, rides, routes
from cabgrid.session import broadcast_if_small, default_settings, materialize
from cabgrid.sources.tables import read_grid_rides, read_rides

SINGLE_PASS_JOBS = (
    rankings.freq_routes_top10,
    rankings.profit_areas_top10,
    rankings.rankings_by_time_of_day,
    areas.area_taxi_balance,
    areas.area_running_balance,
    routes.freq_routes_by_cell_size,
    routes.route_flow_imbalance,
    rides.cell_heat_map,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS, ids=lambda job: job.__name__)
def test_single_pruned_scan_is_aggregated_before_first_shuffle(
    spark, odd, plan_of, job
):
    plan = plan_of(job(spark, odd))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes.count("Scan") == 1
    assert nodes[nodes.index("Exchange") - 1] == "HashAggregate"
    assert not [node for node in nodes if "Join" in node or "Python" in node]
    assert "medallion" not in re.search(r"ReadSchema: .*", plan).group()
    assert (
        "GreaterThan(dropoff_datetime" in re.search(r"PushedFilters: .*", plan).group()
    )


def test_rankings_apply_top_ten_limit_before_final_shuffle(spark, odd, plan_of):
    assert "TakeOrderedAndProject" in plan_of(rankings.freq_routes_top10(spark, odd))
    assert "10, Partial" in plan_of(rankings.rankings_by_time_of_day(spark, odd))


def test_each_line_is_split_once(spark, odd, plan_of):
    accepted_df = rides.rides_parse(spark, odd).filter(
        "verdict = 'accepted' AND fare_amount > 0"
    )
    assert plan_of(accepted_df).count("split(") == 1


def test_latest_window_filter_is_pushed_down(spark, odd, plan_of):
    window_df, _ = get_latest_window(read_grid_rides(spark, odd))
    assert (
        "LessThan(dropoff_datetime"
        in re.search(r"PushedFilters: .*", plan_of(window_df)).group()
    )


def test_broadcast_hint_is_applied_only_within_row_limit(spark, odd, plan_of):
    ride_seqs_df = read_rides(spark, odd).select("ride_seq")
    assert "broadcast" in plan_of(broadcast_if_small(ride_seqs_df), "extended")
    assert "broadcast" not in plan_of(
        broadcast_if_small(ride_seqs_df, max_rows=10), "extended"
    )


def test_rejected_rides_avoids_shuffling_full_records(spark, odd, plan_of):
    rides_df = read_rides(spark, odd)
    rejected_df = rejected_rides(
        rides_df, materialize(deduplicate_valid_rides(rides_df))
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(rejected_df)
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["2", "19"]
    assert "GreaterThan(reports,1)" in plan


def test_csv_export_formats_each_line_once(spark, odd, plan_of):
    assert "concat_ws" not in plan_of(rides.rides_csv_export(spark, odd))


def test_repair_ranks_only_rides_from_affected_days(spark, odd, plan_of, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(ranking_history, "materialize", capture_plan_and_materialize)
    archive.window_rankings_repair(spark, odd)
    [ranking_plan] = [plan for plan in plans if "medianprofit" in plan]
    assert re.search(r"PushedFilters: .*LessThan\(dropoff_datetime", ranking_plan)

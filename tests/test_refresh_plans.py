"""Tests for how a live rankings refresh partitions its aggregates.

All messages, including the malformed ones, are synthetic.
"""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cabgrid.operators import windows
from cabgrid.session import materialize
from cabgrid.sinks.versioned import VersionedTable
from cabgrid.streaming.rankings import LiveRankings
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    consume_batches,
    make_message,
    make_ride,
)


@pytest.fixture
def ranking_plan(spark, tmp_path, monkeypatch, capsys):
    """Return a function that captures the refresh query plan for the given drop-off minutes."""
    monkeypatch.setattr(VersionedTable, "replace", lambda table, df, *_: df.explain())

    def explain_refresh(minutes) -> str:
        messages = [
            make_message(minute, make_ride(dropoff=at(minute))) for minute in minutes
        ]
        consume_batches(LiveRankings(spark, str(tmp_path)), messages)
        return capsys.readouterr().out

    return explain_refresh


def test_refresh_does_not_rescan_aggregates_for_range_partitioning(ranking_plan):
    plan = ranking_plan([0, 1, 240])
    assert "rangepartitioning" not in plan
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2


def test_long_backlog_uses_range_partitioning(ranking_plan):
    assert "rangepartitioning(run" in ranking_plan(range(0, 48 * 60, 30))


def test_hash_partitioning_does_not_worsen_skew_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(windows, "SPREAD_BYTES", 120_000)
    key_expr = "if(id % 5 = 0, 0, id) AS key"
    panes = materialize(
        spark.range(40_000).selectExpr("id % 288 * 300 AS pane", key_expr)
    )

    def measure_largest_partition(**kwargs: int) -> int:
        windowed = windows.HALF_HOURS.spread_by(panes, "key", **kwargs)
        return (
            windowed.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert measure_largest_partition(window_count=293) <= measure_largest_partition()


def test_hash_and_range_partitioning_agree_on_malformed_messages(
    spark, tmp_path, monkeypatch
):
    rides = [
        make_ride((n, 9), (n % 7 + 1, 9), at(n % 9 - 4), tip_amount=n / 2)
        for n in range(1, 15)
    ]
    payloads = [
        *rides,
        *rides[::3],
        make_ride((1, 9), fare_amount=NAN),
        None,
        "",
        "not a ride",
    ]
    messages = [
        make_message(n, payload, msg_key=None) for n, payload in enumerate(payloads)
    ] * 2
    hash_partitioned = consume_batches(
        LiveRankings(spark, f"{tmp_path}/hashed"), messages
    )
    monkeypatch.setattr(windows, "FEW_WINDOWS", 0)
    range_partitioned = consume_batches(
        LiveRankings(spark, f"{tmp_path}/ranged"), messages
    )
    for ranking in (LiveRankings.top_routes, LiveRankings.top_areas):
        assert not ranking(hash_partitioned).isEmpty()
        assert_same_rows(ranking(hash_partitioned), ranking(range_partitioned))

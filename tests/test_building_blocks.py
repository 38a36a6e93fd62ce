"""Tests comparing the skew-safe operators with plain Python, using data dominated by one hot key."""

import math
import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

from pyspark.sql.functions import col

from cabgrid.functions import clock
from cabgrid.operators import quantiles, sequences
from cabgrid.operators.levels import compute_level_extremes
from cabgrid.operators.windows import Windows
from tests.support import assert_same_rows, at

SCHEMA = "key string, place bigint, value bigint"


def make_skewed_rows(count: int = 1200) -> list[tuple]:
    rng = random.Random(11)
    keys = (rng.choice(("hot", "hot", f"k{rng.randrange(40)}")) for _ in range(count))
    return sorted(
        (key, 3 * index, rng.randrange(-50, 50)) for index, key in enumerate(keys)
    )


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    return {key: list(group) for key, group in groupby(rows, lambda row: row[0])}


def test_hot_key_is_split_into_multiple_blocks(spark, many_tasks):
    df = spark.createDataFrame(make_skewed_rows(), SCHEMA)
    hot_key_df = sequences.with_blocks(df, ["key"], ["place"]).filter("key = 'hot'")
    block_sizes = [
        row["count"] for row in hot_key_df.groupBy("block").count().collect()
    ]
    assert max(block_sizes) < sum(block_sizes) / 2


def test_scans_propagate_values_across_blocks(spark, many_tasks):
    rows = make_skewed_rows()
    result_df = sequences.scan(
        spark.createDataFrame(rows, SCHEMA),
        ["key"],
        ["place"],
        total=sequences.sum_before("value"),
        record=sequences.max_before("value"),
        before=sequences.previous("value"),
        after=sequences.following("value"),
    )
    expected = []
    for group in group_by_key(rows).values():
        values = [value for *_, value in group]
        running_sums = accumulate(values, initial=0)
        running_maxes = [None, *accumulate(values, max)]
        scans = zip(running_sums, running_maxes, [None, *values], [*values[1:], None])
        expected += [(*row, *scan_values) for row, scan_values in zip(group, scans)]
    assert_same_rows(result_df, expected)


def test_quantiles_are_exact_and_skip_nulls(spark, many_tasks):
    rows = make_skewed_rows()
    with_nulls_df = spark.createDataFrame(
        [*rows, ("hot", -1, None), ("void", -2, None)], SCHEMA
    )
    percentiles = (1, 50, 90, 100)
    result_df = quantiles.summarize(
        quantiles.build_histogram(with_nulls_df, ["key"], "value"),
        ["key"],
        "value",
        *(quantiles.quantile("value", percentile) for percentile in percentiles),
    )
    expected = [("void", *[None] * len(percentiles))]
    for key, group in group_by_key(rows).items():
        values = sorted(value for *_, value in group)
        expected.append(
            (key, *(values[math.ceil(len(values) * p / 100) - 1] for p in percentiles))
        )
    assert_same_rows(result_df, expected)


def test_levels_reset_each_period_and_net_changes_with_same_timestamp(spark):
    changes = [
        (at(0), 0, 2),
        (at(1), 5, 0),
        (at(1), 0, 4),
        (at(2), 0, 1),
        (at(59), 3, 0),
        (at(60), 1, 0),
    ]
    events_df = spark.createDataFrame(changes, "at timestamp_ntz, up int, down int")
    assert_same_rows(
        compute_level_extremes(events_df, [], clock.HOUR),
        [(at(0), 8, 7, -2, at(0), 1, at(59)), (at(60), 1, 0, None, None, 1, at(60))],
    )


def test_each_pane_is_assigned_once_to_every_overlapping_window(spark):
    windows = Windows(1000, 300)
    panes_df = spark.range(-20_000, 20_000, 100).toDF("pane")
    assert_same_rows(
        windows.spread_by(panes_df.withColumn("of", col("pane"))).select(
            "of", "window"
        ),
        [
            (pane, window)
            for pane in range(-20_000, 20_000, 100)
            for window in range(-21_000, 20_000, 300)
            if window <= pane < window + 1000
        ],
    )


def test_floor_time_handles_dst_gap_and_extreme_dates(spark):
    time_in_session_dst_gap = datetime(2024, 10, 6, 2, 30)
    timestamps = [
        time_in_session_dst_gap,
        datetime(1970, 1, 1) - timedelta(microseconds=1),
        datetime(9999, 12, 31, 23, 59, 59),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp_ntz")
    expected = [(ts.replace(minute=0, second=0, microsecond=0),) for ts in timestamps]
    assert_same_rows(df.select(clock.floor_time("time", clock.HOUR)), expected)

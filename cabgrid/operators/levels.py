"""Minimum and maximum of a running total over events, such as the number of available taxis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from cabgrid.functions.clock import MINUTE, floor_time
from cabgrid.functions.values import make_struct


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], period_secs: int
) -> DataFrame:
    """Roll up consecutive intervals into longer periods, with levels relative to period start."""
    group_cols = [*keys, "longer"]
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_level = col("opening")
    low = make_struct(level=opening_level + col("lowest"), at=col("lowest_at"))
    high = make_struct(level=-(opening_level + col("highest")), at=col("highest_at"))
    return (
        intervals.withColumn("longer", floor_time("period_start", period_secs))
        .withColumn(
            "opening", zeroifnull(F.sum(col("up") - col("down")).over(preceding))
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
            F.min(when(col("down") > 0, low)).alias("low"),
            F.min(when(col("up") > 0, high)).alias("high"),
        )
        .select(
            *keys,
            col("longer").alias("period_start"),
            "up",
            "down",
            col("low.level").alias("lowest"),
            col("low.at").alias("lowest_at"),
            (-col("high.level")).alias("highest"),
            col("high.at").alias("highest_at"),
        )
    )


def compute_level_extremes(
    events: DataFrame, keys: Sequence[str], period_secs: int
) -> DataFrame:
    """Compute the extremes of the running total of `up` minus `down`, reset to 0 each period.

    Events with the same timestamp `at` are applied together. Per key and `period_start`, the
    result has the sums of `up` and `down`, the `lowest` level at a timestamp with a decrement and
    the `highest` at one with an increment, each with its earliest such timestamp. Periods must be
    a whole number of minutes.

    Events are pre-aggregated by minute, so a single task only has to merge per-minute summaries.
    """
    net, at = col("up") - col("down"), col("at")
    per_timestamp = (
        events.groupBy(*keys, "at")
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
        .withColumns(
            {
                "period_start": at,
                "lowest": net,
                "lowest_at": at,
                "highest": net,
                "highest_at": at,
            }
        )
    )
    return _merge_intervals(
        _merge_intervals(per_timestamp, keys, MINUTE), keys, period_secs
    )

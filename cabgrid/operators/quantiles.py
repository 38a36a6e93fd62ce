"""Exact quantiles from histograms.

A histogram has one row per group and distinct value, with that value's frequency `n`. Counting is
distributed and combined map-side before the shuffle, regardless of group size. Only a group's
distinct values are then sorted in a single task, which may spill. For monetary amounts and whole
seconds, cardinality levels off long before the ride count does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cabgrid.operators.windows import Windows


def build_histogram(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    value_col: Column | str,
    *extra_aggs: Column
) -> DataFrame:
    """Count the rows per group and value as `n`, along with any `extra_aggs`."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"), *extra_aggs)


def with_positions(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, n: str = "n"
) -> DataFrame:
    """Add cumulative and total counts for `quantile`. Nulls are not counted; values may repeat."""
    window_spec = Window.partitionBy(*group_cols).orderBy(value_col)
    count = F.sum(when(col(value_col).isNotNull(), col(n)))
    running_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {"position": count.over(running_frame), "positions": count.over(full_frame)}
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate `with_positions` output to the ceil(n * percent / 100)-th smallest of n values."""
    reaches_percentile = col("position") * 100 >= col("positions") * percent
    return F.min(when(reaches_percentile, col(value_col)))


def lower_median(value_col: str) -> Column:
    """Return the lower median without interpolation, or null if there are no values."""
    return quantile(value_col, 50)


def summarize(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    *aggs: Column,
    n: str = "n"
) -> DataFrame:
    """Reduce a histogram to one row per group; `aggs` may include quantiles of `value_col`."""
    return (
        with_positions(histogram, group_cols, value_col, n)
        .groupBy(*group_cols)
        .agg(*aggs)
    )


def window_medians(
    histogram: DataFrame, windows: Windows, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count `n` and lower `median` per `window` and key from a histogram by `pane`."""
    return summarize(
        windows.spread_by(histogram, *keys),
        ["window", *keys, "run"],
        value_col,
        F.sum("n").alias("n"),
        lower_median(value_col).alias("median"),
    ).drop("run")


def with_lower_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's lower median to every row of a histogram."""
    median = lower_median(value_col).over(Window.partitionBy(*group_cols))
    return (
        with_positions(histogram, group_cols, value_col)
        .withColumn(output_col, median)
        .drop("position", "positions")
    )

"""Running aggregates and lag/lead over sequences too large for one task.

A window function sends each key's rows to a single task, which does not scale to a global
ordering or to a skewed key, such as the medallion that every unconfigured meter reports. This
module splits long sequences into *blocks* of consecutive rows. Window functions run within each
block, and one summary row per block propagates their results across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cabgrid.functions.values import as_column
from cabgrid.session import materialize, shuffle_partitions


@dataclass(frozen=True)
class Scan:
    """A window computation over the rows preceding or following each row.

    `over` evaluates it over a window of either rows or block summaries. `summarize` aggregates a
    block, given the values and their sort keys. `combine` merges a row's block-local result with
    the value carried over from other blocks; either may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column | str) -> Scan:
    """Build a scan for the sum over all preceding rows; 0 for the first row."""
    return Scan(
        as_column(value),
        lambda values, window: F.sum(values).over(_preceding_rows(window)),
        lambda values, _: F.sum(values),
        lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def max_before(value: Column | str) -> Scan:
    """Build a scan for the maximum over all preceding rows; null for the first row."""
    return Scan(
        as_column(value),
        lambda values, window: F.max(values).over(_preceding_rows(window)),
        lambda values, _: F.max(values),
        greatest,
    )


def previous(value: Column | str) -> Scan:
    """Build a lag scan, which yields null for the first row. `value` must not be null."""
    return Scan(
        as_column(value),
        lambda values, window: lag(values).over(window),
        max_by,
        coalesce,
    )


def following(value: Column | str) -> Scan:
    """Build a lead scan, which yields null for the last row. `value` must not be null."""
    return Scan(
        as_column(value),
        lambda values, window: lead(values).over(window),
        min_by,
        coalesce,
    )


def with_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows evenly by `keys` and `order_cols`, adding the partition ID as `block`.

    Range partitioning adapts to skew, but picks boundaries by random sampling. The result is
    materialized so that every reader and every retried task sees the same boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def scan(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by `keys` and ordered by `order_cols`.

    `keys` and `order_cols` must not be null and must together uniquely identify a row.
    """
    return scan_blocks(
        with_blocks(df, keys, order_cols), keys, order_cols, **scans
    ).drop("block")


def scan_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Like `scan`, for rows that already have a `block` column; the result can be scanned again.

    Block IDs must increase with each key's sort order, and there should be about one per task.
    """
    block_keys = [*keys, "block"]
    row_window = Window.partitionBy("block", *keys).orderBy(*order_cols)
    block_window = Window.partitionBy(*keys).orderBy("block")
    summary_aggs, carry_cols, result_cols = [], [], []
    for name, spec in scans.items():
        summary_aggs.append(spec.summarize(spec.value, struct(*order_cols)).alias(name))
        carry_cols.append(spec.over(col(name), block_window).alias(f"carried_{name}"))
        result_cols.append(spec.combine(col(name), col(f"carried_{name}")).alias(name))
    # Only keys that span blocks need a carry, so block count, not data size, bounds the broadcast.
    spans_blocks = coalesce(
        lag("block").over(block_window), lead("block").over(block_window)
    ).isNotNull()
    carries = (
        df.groupBy(*block_keys)
        .agg(*summary_aggs)
        .select(*block_keys, *carry_cols, spans_blocks.alias("at_cut"))
        .filter("at_cut")
        .drop("at_cut")
    )
    return (
        df.repartitionById(shuffle_partitions(df.sparkSession), "block")
        .withColumns(
            {name: spec.over(spec.value, row_window) for name, spec in scans.items()}
        )
        .join(broadcast(carries), block_keys, "left")
        .select(*df.columns, *result_cols)
    )

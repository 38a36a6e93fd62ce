"""Bounded-size daily sketches per area that can be merged over any date range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from cabgrid.functions import ride
from cabgrid.operators.areas import profits

# A KLL sketch of this size has a normalized rank error below 0.4%.
QUANTILE_SKETCH_SIZE = 800
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

PERCENTS = (10, 50, 90, 99)


def build_daily_profit_sketches(rides: DataFrame) -> DataFrame:
    """Return the count and a KLL sketch of finite profits per pickup area and drop-off date."""
    return (
        profits(rides)
        .groupBy("area", ride.dropoff_date().alias("dropoff_date"))
        .agg(
            count("*").alias("pickups"),
            kll_sketch_agg_double("profit", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def estimate_profit_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Merge the daily sketches and estimate profit quantiles for each area."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    quantiles = arrays_zip(
        lit(list(percentiles)).alias("pct"),
        kll_sketch_get_quantile_double("sketch", fractions).alias("profit"),
    )
    return (
        sketches.groupBy("area")
        .agg(
            F.sum("pickups").alias("pickups"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("area", "pickups", inline(quantiles))
        .select("area", "pct", "pickups", "profit")
    )


def build_daily_taxi_sketches(rides: DataFrame) -> DataFrame:
    """Return the pickup count and an HLL sketch of medallions per pickup area and drop-off date.

    Rides with a null medallion are excluded.
    """
    # Hash first: the sketch ignores empty strings, which count as valid medallions.
    medallion_hash = xxhash64("medallion")
    return (
        rides.filter(col("medallion").isNotNull())
        .groupBy(
            col("start_cell_id").alias("area"),
            ride.dropoff_date().alias("dropoff_date"),
        )
        .agg(
            count("*").alias("pickups"),
            hll_sketch_agg(medallion_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_taxis(sketches: DataFrame) -> DataFrame:
    """Estimate distinct taxis per area and day, plus a rollup row per area with a null date."""
    all_days = sketches.groupBy("area").agg(
        F.sum("pickups").alias("pickups"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_days, allowMissingColumns=True).select(
        "area", "dropoff_date", "pickups", hll_sketch_estimate("sketch").alias("taxis")
    )

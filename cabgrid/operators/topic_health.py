"""Hourly health metrics for the partitions of a recorded topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, when, zeroifnull

from cabgrid.functions.clock import HOUR, floor_time, to_seconds
from cabgrid.operators import quantiles
from cabgrid.operators.parsing import is_accepted, validate_lines
from cabgrid.operators.top import top


def summarize_partition_health(messages: DataFrame) -> DataFrame:
    """Return message and reject counts, the top key and delivery lag per partition and hour."""
    group_cols = ["msg_partition", "hour_start"]
    hourly = messages.withColumn("hour_start", floor_time("msg_time", HOUR))
    validated = validate_lines(
        hourly.select(*group_cols, "msg_time", "msg_value"), "msg_value"
    )
    published_secs = to_seconds(floor_time("msg_time", 1))
    lag = when(is_accepted(), published_secs - to_seconds("dropoff_datetime"))
    partition_stats = quantiles.summarize(
        quantiles.build_histogram(validated, group_cols, lag.alias("lag")),
        group_cols,
        "lag",
        F.sum("n").alias("messages"),
        F.sum(when(col("lag").isNull(), col("n")).otherwise(0)).alias("rejected"),
        quantiles.lower_median("lag").alias("median_lag_secs"),
        F.max("lag").alias("max_lag_secs"),
    )
    key_counts = (
        hourly.filter(col("msg_key").isNotNull())
        .groupBy(*group_cols, "msg_key")
        .count()
    )
    top_keys = top(key_counts, group_cols, [desc("count"), asc("msg_key")], 1)
    return partition_stats.join(top_keys, group_cols, "left").select(
        *group_cols,
        "messages",
        "rejected",
        col("msg_key").alias("top_key"),
        zeroifnull("count").alias("top_key_messages"),
        "median_lag_secs",
        "max_lag_secs",
    )

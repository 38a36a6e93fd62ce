"""A topic's all-time most frequent routes (heavy hitters), using a fixed number of counters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    desc,
    explode,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cabgrid.sinks.versioned import VersionedTable
from cabgrid.streaming.consumer import Consumer, extract_grid_rides


class HeavyRoutes(Consumer):
    """Reports every route whose share of all rides exceeds `2 * error`, and none below `error`.

    The `counters` table is a Misra-Gries summary, merged with each batch as in Agarwal et al.,
    "Mergeable Summaries" (2012): add the batch's counts, then subtract the largest evicted count
    from every counter. Each total undercounts by less than `error / 2` times the number of rides.
    The row with a null route holds the total ride count.
    """

    def __init__(self, spark: SparkSession, path: str, error: float = 0.001):
        super().__init__(spark, path, error=error)
        self._error = error
        self._size = math.ceil(2 / error)
        self.counters = VersionedTable(
            spark, f"{path}/counters", "route string, total bigint"
        )

    def transform(self, validated_df: DataFrame) -> DataFrame:
        return extract_grid_rides(validated_df).select("route")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        route, total = col("route"), col("total")
        increments = batch_df.select(
            explode(array(route, lit(None))).alias("route"), lit(1)
        )
        # Rows in sort order: the grand total, the retained counters, the largest evicted counter.
        row_limit = self._size + 2
        decrement = zeroifnull(
            get(sort_array("heaviest.total", asc=False), row_limit - 1)
        )
        summary = (
            self.counters.read()
            .union(increments)
            .groupBy("route")
            .agg(F.sum("total").alias("total"))
            .orderBy(desc("total"), asc_nulls_first("route"))
            .limit(row_limit)
            .agg(collect_list(struct("route", "total")).alias("heaviest"))
            .withColumn("cut", decrement)
            .select("cut", inline("heaviest"))
            .withColumn(
                "total", when(route.isNull(), total).otherwise(total - col("cut"))
            )
            .filter(total > 0)
        )
        self.counters.replace(summary, batch_id)

    def result(self) -> DataFrame:
        counters = self.counters.read()
        return (
            counters.filter(col("route").isNotNull())
            .withColumn("all_rides", counters.agg(F.max("total")).scalar())
            .filter(col("total") >= self._error * col("all_rides"))
        )

"""Predict a ride's most likely destinations from its pickup area and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from cabgrid.functions.clock import PERIODS_PER_DAY, period_of_day
from cabgrid.models.evaluation import Metrics, report_metrics
from cabgrid.operators.top import top
from cabgrid.session import broadcast_if_small, materialize, working_tables
from cabgrid.sinks.tables import write_table

TOP_K = 5

# Weight of a ride from another period of the day, and weight, in rides, of the citywide prior
# used to smooth each start area's counts.
OTHER_PERIOD_WEIGHT = 0.05
CITY_PRIOR_RIDES = 50


def _top_destinations(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top(scores, keys, [desc("score"), asc("end_cell_id")], TOP_K)


def _collect_ranked_lists(
    ranked: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    sorted_cells = sort_array(collect_list(struct("rank", "end_cell_id")))[
        "end_cell_id"
    ]
    return ranked.groupBy(*keys).agg(sorted_cells.alias(output_col))


class DestinationModel:
    """Counts destinations per start area and period of the day, smoothed with a citywide prior.

    Saved as two lookup tables whose size is bounded by the grid: `by_area`, and `by_period` as the
    fallback for areas with no rides in a period.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @working_tables()
    def fit(self, curated: DataFrame) -> None:
        keys = ["period", "start_cell_id"]
        period = period_of_day("pickup_datetime")
        counts = materialize(
            curated.groupBy(
                period.alias("period"), "start_cell_id", "end_cell_id"
            ).count()
        )
        weight = when(col("period") == col("seen_in"), 1.0).otherwise(
            OTHER_PERIOD_WEIGHT
        )
        period_total = F.sum("rides").over(Window.partitionBy("period"))
        city_prior = materialize(
            counts.groupBy(col("period").alias("seen_in"), "end_cell_id")
            .agg(F.sum("count").alias("count"))
            .withColumn("period", explode(lit(list(range(PERIODS_PER_DAY)))))
            .groupBy("period", "end_cell_id")
            .agg(F.round(F.sum(col("count") * weight), 6).alias("rides"))
            .withColumn("score", CITY_PRIOR_RIDES * col("rides") / period_total)
        )
        by_period = write_table(
            _collect_ranked_lists(
                _top_destinations(city_prior, ["period"]), ["period"], "city_choices"
            ),
            f"{self._path}/by_period",
        )
        # A destination unseen for an area can reach its top K only if it is in the citywide top K.
        city_candidates = (
            counts.select(keys)
            .distinct()
            .join(broadcast(by_period), "period")
            .select(*keys, explode("city_choices").alias("end_cell_id"), lit(0))
        )
        scores = (
            counts.union(city_candidates)
            .groupBy(*keys, "end_cell_id")
            .agg(F.sum("count").alias("count"))
            .join(city_prior, ["period", "end_cell_id"])
            .withColumn("score", col("count") + col("score"))
        )
        write_table(
            _collect_ranked_lists(_top_destinations(scores, keys), keys, "choices"),
            f"{self._path}/by_area",
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `choices` to rides with a start cell: the top end cells, most likely first."""
        by_area = broadcast_if_small(self._spark.read.parquet(f"{self._path}/by_area"))
        by_period = broadcast(self._spark.read.parquet(f"{self._path}/by_period"))
        return (
            rides.withColumn("period", period_of_day("pickup_datetime"))
            .join(by_area, ["period", "start_cell_id"], "left")
            .join(by_period, "period", "left")
            .select(
                *rides.columns, coalesce("choices", "city_choices").alias("choices")
            )
        )

    def evaluate(self, training: DataFrame, test: DataFrame) -> Metrics:
        """Report the hit rate of the model and of a most-frequent-destinations baseline."""
        most_frequent = _top_destinations(
            training.groupBy("end_cell_id").agg(count("*").alias("score")), []
        )
        actual = col("end_cell_id")
        baseline = [row.end_cell_id for row in most_frequent.collect()]
        return report_metrics(
            self.predict(test),
            self._path,
            rides=count("*"),
            model_hit_rate=avg(array_contains("choices", actual).cast("int")),
            baseline_hit_rate=avg(actual.isin(baseline).cast("int")),
        )

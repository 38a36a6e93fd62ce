"""Forecast each area's median profit for the next half hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count

from cabgrid.functions.clock import (
    MINUTE,
    floor_time,
    from_seconds,
    period_of_day,
    to_seconds,
)
from cabgrid.models.evaluation import Metrics, report_metrics
from cabgrid.operators import quantiles
from cabgrid.operators.areas import profits
from cabgrid.session import broadcast_if_small
from cabgrid.sinks.tables import write_table

HALF_HOUR = 30 * MINUTE

# Aggregation levels, from coarsest to finest. Each has its grouping keys and the prior weight,
# in half hours, given to the coarser estimate.
LEVELS = {
    "by_period": (["period"], 0),
    "by_area": (["area"], 3),
    "by_area_and_period": (["area", "period"], 20),
}


def half_hour_medians(rides: DataFrame) -> DataFrame:
    """Return the current and next median profit per drop-off half hour and start area."""
    keys = ["period_start", "area"]
    period_start = floor_time("dropoff_datetime", HALF_HOUR).alias("period_start")
    medians = quantiles.summarize(
        quantiles.build_histogram(profits(rides), [period_start, "area"], "profit"),
        keys,
        "profit",
        quantiles.lower_median("profit").alias("medianprofit"),
    )
    area_window = Window.partitionBy("area").orderBy(to_seconds("period_start"))
    next_period_window = area_window.rangeBetween(HALF_HOUR, HALF_HOUR)
    return medians.withColumn(
        "next_median", F.max("medianprofit").over(next_period_window)
    )


def _median_of_medians(medians: DataFrame, keys: Sequence[str]) -> DataFrame:
    return quantiles.summarize(
        quantiles.build_histogram(medians, keys, "medianprofit"),
        keys,
        "medianprofit",
        F.sum("n").alias("half_hours"),
        quantiles.lower_median("medianprofit").alias("typical"),
    )


def _shrink_to_prior(prior: Column, prior_half_hours: int) -> Column:
    weight = col("half_hours") / (col("half_hours") + prior_half_hours)
    return coalesce(weight * col("typical") + (1 - weight) * prior, prior)


class AreaProfitModel:
    """Forecasts an area's typical half-hour median for the time of day.

    A single half-hour median has a small sample size and predicts the next one poorly. Medians over
    past half hours are more stable; sparse areas are shrunk toward coarser aggregation levels.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def fit(self, medians: DataFrame) -> None:
        with_period = medians.withColumn("period", period_of_day("period_start"))
        for name, (keys, _) in LEVELS.items():
            write_table(_median_of_medians(with_period, keys), f"{self._path}/{name}")

    def predict(self, medians: DataFrame) -> DataFrame:
        """Add a `forecast` for the half hour following each row's period."""
        next_period = period_of_day(
            from_seconds(to_seconds("period_start") + HALF_HOUR)
        )
        forecasts = medians.withColumns(
            {"period": next_period, "forecast": col("medianprofit")}
        )
        for name, (keys, prior_half_hours) in LEVELS.items():
            level_medians = broadcast_if_small(
                self._spark.read.parquet(f"{self._path}/{name}")
            )
            forecasts = (
                forecasts.join(level_medians, keys, "left")
                .withColumn(
                    "forecast", _shrink_to_prior(col("forecast"), prior_half_hours)
                )
                .drop("half_hours", "typical")
            )
        return forecasts.select(*medians.columns, "forecast")

    def evaluate(self, test: DataFrame) -> Metrics:
        """Report the mean absolute error of the model and of a last-value baseline."""
        actual = col("next_median")
        return report_metrics(
            self.predict(test),
            self._path,
            half_hours=count(actual),
            model_error=avg(F.abs(col("forecast") - actual)),
            baseline_error=avg(F.abs(col("medianprofit") - actual)),
        )

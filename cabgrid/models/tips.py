"""Estimate each ride's tip. Tips are only recorded for card payments."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, log1p

from cabgrid.functions import ride
from cabgrid.models.evaluation import Metrics, report_metrics
from cabgrid.models.regression import (
    Regression,
    pickup_time_features,
    piecewise_linear_features,
)
from cabgrid.operators import quantiles

# Knots of the piecewise linear fit: fares in dollars and distances in miles.
FARE_KNOTS = (0, 8, 20, 60)
DISTANCE_KNOTS = (0, 5)


def _features() -> list[Column]:
    return [
        *piecewise_linear_features(log1p("fare_amount"), map(math.log1p, FARE_KNOTS)),
        *piecewise_linear_features(
            log1p("trip_distance"), map(math.log1p, DISTANCE_KNOTS)
        ),
        *pickup_time_features(),
    ]


class TipModel:
    """Fits the tip-to-fare ratio, capped at 100% to limit the impact of data entry errors."""

    def __init__(self, path: str):
        self._path = path
        self._regression = Regression(f"{path}/regression", _features(), ridge=1e-3)

    def fit(self, curated: DataFrame) -> None:
        tip_rate = least(col("tip_amount") / col("fare_amount"), lit(1.0))
        self._regression.fit(curated.filter(ride.paid_by_card()), tip_rate)

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `estimated_tip`, regardless of payment method."""
        tip = greatest("tip_share", lit(0.0)) * col("fare_amount")
        predictions = self._regression.predict(rides, "tip_share")
        return predictions.withColumn("estimated_tip", tip).drop("tip_share")

    def evaluate(self, training: DataFrame, test: DataFrame) -> Metrics:
        """Report the mean absolute error of the model and of a median baseline on card rides."""
        tips = quantiles.build_histogram(
            training.filter(ride.paid_by_card()), [], "tip_amount"
        )
        median = quantiles.summarize(
            tips, [], "tip_amount", quantiles.lower_median("tip_amount")
        )
        actual = col("tip_amount")
        return report_metrics(
            self.predict(test.filter(ride.paid_by_card())),
            self._path,
            rides=count("*"),
            model_error=avg(F.abs(col("estimated_tip") - actual)),
            baseline_error=avg(F.abs(lit(median.first()[0]) - actual)),
        )

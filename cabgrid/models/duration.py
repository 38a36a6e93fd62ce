"""Predict ride duration at pickup from the ride's endpoints and pickup time."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    hypot,
    least,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_slope,
)

from cabgrid.functions import geo, ride
from cabgrid.models.evaluation import Metrics, report_metrics
from cabgrid.models.regression import (
    Regression,
    pickup_time_features,
    piecewise_linear_features,
)

# Knots of the piecewise linear fit, as straight-line distances in cells.
DISTANCE_KNOTS = (0, 0.5, 2, 8, 32, 64, 128)


def _features() -> list[Column]:
    dy = (
        F.abs(col("dropoff_latitude") - col("pickup_latitude")) / geo.CELL_DEGREES_SOUTH
    )
    dx = (
        F.abs(col("dropoff_longitude") - col("pickup_longitude"))
        / geo.CELL_DEGREES_EAST
    )
    log_distance = log1p(hypot(dy, dx))
    log_manhattan_ratio = log1p(dy + dx) - log_distance
    distance_features = piecewise_linear_features(
        log_distance, map(math.log1p, DISTANCE_KNOTS)
    )
    return [*distance_features, log_manhattan_ratio, *pickup_time_features()]


class DurationModel:
    """Fits log duration, so that traffic has the same multiplicative effect on all rides."""

    def __init__(self, path: str):
        self._path = path
        self._regression = Regression(f"{path}/regression", _features(), ridge=1e-4)

    def fit(self, curated: DataFrame) -> None:
        self._regression.fit(curated, log(ride.duration_secs()))

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `predicted_secs`."""
        secs = least(
            greatest(exp("predicted_secs"), lit(1)), lit(ride.MAX_DURATION_SECS)
        )
        return self._regression.predict(rides, "predicted_secs").withColumn(
            "predicted_secs", secs
        )

    def evaluate(self, training: DataFrame, test: DataFrame) -> Metrics:
        """Report the mean absolute error of the model and of a baseline linear fit on distance."""
        secs = ride.duration_secs()
        metres = ride.straight_metres()
        slope, intercept = training.agg(
            regr_slope(secs, metres), regr_intercept(secs, metres)
        ).first()
        return report_metrics(
            self.predict(test),
            self._path,
            rides=count("*"),
            model_error=avg(F.abs(col("predicted_secs") - secs)),
            baseline_error=avg(F.abs(lit(intercept) + lit(slope) * metres - secs)),
        )

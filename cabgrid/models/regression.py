"""Linear regression with features defined as column expressions."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, greatest, lit

from cabgrid.functions.clock import is_weekend


def piecewise_linear_features(value: Column, knots: Iterable[float]) -> list[Column]:
    """Return hinge features for a piecewise linear fit with the given knots."""
    return [greatest(value - knot, lit(0.0)) for knot in knots]


def pickup_time_features() -> list[Column]:
    pickup_hour = F.hour("pickup_datetime")
    return [
        is_weekend("pickup_datetime"),
        *(pickup_hour == hour for hour in range(1, 24)),
    ]


class Regression:
    """A least-squares fit with intercept, saved at `path` as a Spark ML model."""

    def __init__(self, path: str, features: Sequence[Column], ridge: float = 0.0):
        self._path = path
        self._size = len(features)
        self._features = array(*(feature.cast("double") for feature in features))
        self._ridge = ridge

    def fit(self, df: DataFrame, label: Column) -> None:
        """Fit on `df`, which is scanned more than once. If it is empty, the model predicts 0."""
        training = df.select(self._features, label.cast("double")).toDF(
            "features", "label"
        )
        if training.isEmpty():
            zero_features = array_repeat(lit(0.0), self._size).alias("features")
            training = df.sparkSession.range(1).select(
                zero_features, lit(0.0).alias("label")
            )
        estimator = LinearRegression(solver="normal", regParam=self._ridge, tol=1e-12)
        model = estimator.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        model.write().overwrite().save(self._path)

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Add the prediction as `prediction_col`. Supports streaming DataFrames."""
        model = LinearRegressionModel.load(self._path).setPredictionCol(prediction_col)
        with_features = df.withColumn("features", array_to_vector(self._features))
        return model.transform(with_features).drop("features")

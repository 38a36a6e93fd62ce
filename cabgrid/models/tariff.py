"""Estimate the tariff from historical fares: a base fare plus per-mile and per-second rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cabgrid.functions import ride
from cabgrid.models.regression import Regression
from cabgrid.session import materialize, working_tables, working_tables


class TariffModel:
    def __init__(self, path: str):
        features = [col("trip_distance"), ride.duration_secs()]
        self._regression = Regression(f"{path}/regression", features)

    @working_tables()
    @working_tables()
    def fit(self, curated: DataFrame) -> None:
        required_cols = (
            "pickup_datetime",
            "dropoff_datetime",
            "trip_distance",
            "fare_amount",
        )
        self._regression.fit(
            materialize(curated.select(*required_cols)), col("fare_amount")
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `expected_fare`."""
        return self._regression.predict(rides, "expected_fare")

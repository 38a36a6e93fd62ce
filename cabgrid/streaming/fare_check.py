"""Streaming validation of ride fares against the tariff model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cabgrid.files import Folder
from cabgrid.functions import ride
from cabgrid.functions.values import is_finite
from cabgrid.models.tariff import TariffModel
from cabgrid.operators.curation import curated_rides
from cabgrid.operators.parsing import accepted
from cabgrid.sinks.tables import BatchLog
from cabgrid.streaming.consumer import Consumer

MODEL_SUCCESS_MARKER = "tariff_model/_SUCCESS"


class FareCheck(Consumer):
    """Appends each ride of plausible length to `checked_fares`, along with its expected fare."""

    def __init__(self, spark: SparkSession, path: str, max_factor: float = 2):
        super().__init__(spark, path)
        self._tariff = TariffModel(f"{path}/tariff_model")
        self._max_factor = max_factor
        self._checked = BatchLog(
            spark,
            f"{path}/checked_fares",
            "msg_partition int, msg_offset bigint, fare_amount double, expected_fare double, "
            "overcharged boolean",
        )

    def learn(self, rides: DataFrame) -> None:
        """Fit the tariff model on historical rides and save it. Restarts reuse the saved model."""
        folder = Folder(self.spark, self.path)
        if not folder.exists(MODEL_SUCCESS_MARKER):
            self._tariff.fit(curated_rides(rides))
            folder.write_text(MODEL_SUCCESS_MARKER, "")

    def transform(self, validated_df: DataFrame) -> DataFrame:
        eligible_rides = accepted(validated_df).filter(
            ride.has_plausible_distance()
            & ride.has_plausible_duration()
            & is_finite("fare_amount")
        )
        is_overcharged = col("fare_amount") > self._max_factor * col("expected_fare")
        return self._tariff.predict(eligible_rides).select(
            "msg_partition",
            "msg_offset",
            "fare_amount",
            "expected_fare",
            is_overcharged.alias("overcharged"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._checked.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._checked.read()

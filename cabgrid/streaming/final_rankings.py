"""Streaming rankings that exclude late rides, so that windows close and state stays bounded."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.schema import RIDE_FIELDS
from cabgrid.streaming.closing import IDLE_TIMEOUT_SECS, WindowFinalizingConsumer
from cabgrid.streaming.consumer import extract_grid_rides
from cabgrid.streaming.lateness import ALLOWED_LATENESS_SECS


class FinalRankings(WindowFinalizingConsumer):
    """Ranks routes and areas using rides at most `lateness_secs` behind their partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness_secs: int = ALLOWED_LATENESS_SECS,
        windows: Windows = HALF_HOURS,
        idle_secs: int = IDLE_TIMEOUT_SECS,
    ):
        super().__init__(spark, path, windows, lateness_secs, idle_secs)

    def transform(self, validated_df: DataFrame) -> DataFrame:
        return extract_grid_rides(validated_df).select(
            "msg_partition", "msg_offset", "msg_time", *RIDE_FIELDS
        )

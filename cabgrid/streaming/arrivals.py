"""Route rankings windowed by ingestion time, so they do not depend on taxi meter clocks."""

from pyspark.sql import DataFrame, SparkSession

from cabgrid.functions.clock import MINUTE, floor_time
from cabgrid.operators.grid import is_within_grid
from cabgrid.operators.parsing import accepted
from cabgrid.operators.places import ROUTES
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.streaming.closing import IDLE_TIMEOUT_SECS, WindowFinalizingConsumer

MAX_OUT_OF_ORDER_SECS = 10 * MINUTE


class RoutesByArrival(WindowFinalizingConsumer):
    """Ranks the top routes in each publish-time window.

    A window stays open until every partition's publish time is `disorder_secs` past its end. A
    message is counted in all of its windows that are still open, regardless of how late it is.
    """

    time = "arrived"
    kinds = (ROUTES,)
    has_lateness_limit = False
    checks_times = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Windows = HALF_HOURS,
        disorder_secs: int = MAX_OUT_OF_ORDER_SECS,
        idle_secs: int = IDLE_TIMEOUT_SECS,
    ):
        super().__init__(spark, path, windows, disorder_secs, idle_secs)

    def transform(self, validated_df: DataFrame) -> DataFrame:
        # A broker may set a timestamp of -1, which must floor to the last second before the epoch.
        arrival_time = floor_time("msg_time", 1)
        return (
            accepted(validated_df)
            .filter(is_within_grid())
            .withColumn("arrived", arrival_time)
        )

    def result(self) -> DataFrame:
        columns = ("window_start", "rank", "label AS route", "bigint(score) AS total")
        return super().result().selectExpr(*columns)

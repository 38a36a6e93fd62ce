"""Unsupervised anomaly scoring for rides.

The model fits one histogram per feature on normal rides (Goldstein and Dengel, "Histogram-based
Outlier Score", 2012). A feature's score is the log ratio of the peak bin count to the count of the
value's bin, and a ride's score is the sum of its feature scores.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cabgrid.functions import geo, ride
from cabgrid.functions.clock import HOUR
from cabgrid.functions.values import finite, explode_structs, make_struct
from cabgrid.operators.grid import with_cells, with_detour
from cabgrid.session import broadcast_if_small
from cabgrid.sinks.tables import write_table

FEATURES = ("route", "detour", "speed", "fare", "tip")

ROUTE_BLOCK_CELLS = 8
BINS_PER_DOUBLING = 4
TIP_BINS = 20

HISTOGRAM_SCHEMA = "trait string, band string, bin string, rides bigint"


def _log_bin(value: Column, per_doubling: int = BINS_PER_DOUBLING) -> Column:
    return floor(finite(log2(value)) * per_doubling)


def _with_bins(rides: DataFrame) -> DataFrame:
    """Return each ride's `ride_seq` with a `bin` and a `band` (comparison group) per feature.

    Short rides are slower, less direct and more expensive per mile, so these features are
    stratified by ride length; tips are stratified by payment method. Values that cannot be
    computed get a separate bin or band.
    """
    miles = col("trip_distance")
    fare = col("fare_amount")
    cell_cols = ("start_cell_x", "start_cell_y", "end_cell_x", "end_cell_y")
    route_bin = concat_ws(
        ".", *(floor(col(name) / ROUTE_BLOCK_CELLS) for name in cell_cols)
    )
    length_band = _log_bin(col("straight_m") / geo.CELL_METRES + 1, per_doubling=1)
    log_tip_rate = log1p(try_divide("tip_amount", fare))
    features = {
        "route": (lit(None), route_bin),
        "detour": (length_band, _log_bin(col("detour"))),
        "speed": (
            length_band,
            _log_bin(try_divide(miles * HOUR, ride.duration_secs())),
        ),
        "fare": (length_band, _log_bin(try_divide(fare, miles))),
        "tip": (ride.paid_by_card(), ceil(finite(log_tip_rate) * TIP_BINS)),
    }

    def to_label(value: Column) -> Column:
        return coalesce(value.cast("string"), lit("none"))

    return with_detour(with_cells(rides)).select(
        "ride_seq",
        *(
            make_struct(trait=name, band=to_label(band), bin=to_label(value)).alias(
                name
            )
            for name, (band, value) in features.items()
        ),
    )


def _peak_bin_count(band: Column, peak_counts: dict[str, int]) -> Column:
    """Return the band's largest bin count, falling back to the overall maximum for unseen bands."""
    band_cases = (when(band == name, count) for name, count in peak_counts.items())
    return coalesce(*band_cases, lit(max(peak_counts.values(), default=0)))


class AnomalyModel:
    """Outlier model saved as the `histograms` table: ride counts per feature, band and bin."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = f"{path}/histograms"

    def fit(self, curated: DataFrame) -> None:
        bins = _with_bins(curated).select(explode_structs(*map(col, FEATURES)))
        write_table(
            bins.groupBy(bins.columns).agg(F.count("*").alias("rides")), self._path
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Return the `score`, top feature and per-feature scores for each ride, valid or not."""
        histograms = self._spark.read.schema(HISTOGRAM_SCHEMA).parquet(self._path)
        # Safe to collect: bands are payment methods or log2 length buckets bounded by the grid.
        peaks = histograms.groupBy("trait", "band").agg(F.max("rides")).collect()
        # The generator separates the generated code for binning and joining; as a single method,
        # the JVM would not compile it.
        scored = _with_bins(rides).select(explode_structs(struct("*")))
        for name in FEATURES:
            histogram = histograms.filter(col("trait") == name).drop("trait")
            peak = _peak_bin_count(
                col("band"), {band: n for feature, band, n in peaks if feature == name}
            )
            scored = (
                scored.select("*", f"{name}.band", f"{name}.bin")
                .join(broadcast_if_small(histogram), ["band", "bin"], "left")
                .withColumn(f"{name}_score", log1p(peak) - log1p(zeroifnull("rides")))
                .drop(name, "band", "bin", "rides")
            )
        scores = {name: col(f"{name}_score") for name in FEATURES}
        top_feature = greatest(
            *(make_struct(score=score, trait=name) for name, score in scores.items())
        )
        return scored.select(
            "ride_seq",
            reduce(operator.add, scores.values()).alias("score"),
            top_feature["trait"].alias("oddest"),
            *scores.values(),
        )

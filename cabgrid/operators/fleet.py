"""Track taxis across rides. Each distinct medallion is one taxi, regardless of its ride count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hour,
    lead,
    struct,
    when,
    zeroifnull,
)

from cabgrid.functions import ride
from cabgrid.functions.clock import HOUR, to_seconds
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators import quantiles, rankings
from cabgrid.operators.areas import profits
from cabgrid.operators.levels import compute_level_extremes
from cabgrid.operators.sequences import following, max_before, scan
from cabgrid.operators.top import top
from cabgrid.operators.windows import HALF_HOURS, Windows

RIDE_ORDER = ["pickup_datetime", "ride_seq"]


def _filter_known_taxis(rides: DataFrame) -> DataFrame:
    return rides.filter(col("medallion").isNotNull())


def compute_idle_gaps(rides: DataFrame) -> DataFrame:
    """Link each ride to its taxi's next one; `idle_secs` is negative where the two overlap."""
    taxi_rides = _filter_known_taxis(rides).select(
        "medallion",
        *RIDE_ORDER,
        "dropoff_datetime",
        "start_cell_id",
        "end_cell_id",
        ride.profit().alias("profit"),
    )
    next_ride = following(struct(*RIDE_ORDER, "start_cell_id", "profit"))
    idle_secs = to_seconds("next.pickup_datetime") - to_seconds("dropoff_datetime")
    return (
        scan(taxi_rides, ["medallion"], RIDE_ORDER, next=next_ride)
        .filter(col("next").isNotNull())
        .select(
            "ride_seq",
            "medallion",
            col("next.ride_seq").alias("next_ride_seq"),
            idle_secs.alias("idle_secs"),
            col("end_cell_id").alias("from_area"),
            col("next.start_cell_id").alias("to_area"),
            col("dropoff_datetime").alias("free_since"),
            col("next.profit").alias("next_profit"),
        )
    )


def summarize_fare_waits(gaps: DataFrame, max_wait_secs: int = HOUR) -> DataFrame:
    """Summarize the wait time and profit of the next fare per drop-off area and hour of day.

    Overlapping rides and gaps longer than `max_wait_secs` are excluded.
    """
    keys = ["area", "hour_of_day"]
    # Unpivot both measures into one histogram so the gaps are computed only once.
    measures = gaps.filter(col("idle_secs").between(0, max_wait_secs)).select(
        col("from_area").alias("area"),
        hour("free_since").alias("hour_of_day"),
        (col("from_area") == col("to_area")).alias("stayed"),
        explode_structs(
            make_struct(is_wait=True, value=col("idle_secs").cast("double")),
            make_struct(is_wait=False, value=col("next_profit")),
        ),
    )
    same_area_count = count_if("stayed").alias("stays")
    medians = quantiles.summarize(
        quantiles.build_histogram(
            measures, [*keys, "is_wait"], "value", same_area_count
        ),
        [*keys, "is_wait"],
        "value",
        F.sum("n").alias("gaps"),
        (F.sum("stays") / F.sum("n")).alias("stay_share"),
        quantiles.lower_median("value").alias("median"),
    )
    is_wait = col("is_wait")
    median = col("median")
    return medians.groupBy(*keys).agg(
        F.max("gaps").alias("gaps"),
        F.max(when(is_wait, median)).cast("bigint").alias("median_wait_secs"),
        F.max("stay_share").alias("stay_share"),
        F.max(when(~is_wait, median)).alias("next_median_profit"),
    )


def empty_taxis(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Count empty taxis per `window` and area. A taxi counts if the last ride it started before
    the window's end has its drop-off in that area and window.

    Only a taxi's last pickup in a pane can be its latest at a window's end, so even a heavily
    skewed medallion is pre-aggregated to one row per pane before sorting.
    """
    last_ride = F.max(
        struct(*RIDE_ORDER, windows.pane_of(), col("end_cell_id").alias("area"))
    )
    next_pickup_pane = lead("begun").over(
        Window.partitionBy("medallion").orderBy("begun")
    )
    last_rides = (
        _filter_known_taxis(rides)
        .groupBy("medallion", windows.pane_of("pickup_datetime").alias("begun"))
        .agg(last_ride.alias("last"))
        .select("begun", next_pickup_pane.alias("next_begun"), "last.pane", "last.area")
    )
    window_end = col("window") + windows.length
    return (
        windows.spread(last_rides)
        .filter(
            (col("begun") < window_end)
            & (window_end <= coalesce("next_begun", window_end))
        )
        .groupBy("window", "area")
        .agg(count("*").alias("empty_taxis"))
    )


def top_areas_by_empty_taxis(
    rides: DataFrame, windows: Windows = HALF_HOURS
) -> DataFrame:
    """Return each `window`'s top ten areas by median profit divided by the `empty_taxis` count."""
    histogram = quantiles.build_histogram(
        profits(rides), [windows.pane_of(), "area"], "profit"
    )
    medians = quantiles.window_medians(histogram, windows, ["area"], "profit")
    candidates = (
        empty_taxis(rides, windows)
        .join(medians, ["window", "area"])
        .select("window", "area", "empty_taxis", col("median").alias("medianprofit"))
        .withColumn("profitability", col("medianprofit") / col("empty_taxis"))
    )
    return top(candidates, ["window"], rankings.order_by_profitability())


def compute_peak_load(rides: DataFrame) -> DataFrame:
    """Return the peak concurrent rides at any pickup, and its time, for each hour with a pickup."""
    deltas = rides.filter(col("dropoff_datetime") > col("pickup_datetime")).select(
        explode_structs(
            make_struct(at=col("pickup_datetime"), up=1, down=0),
            make_struct(at=col("dropoff_datetime"), up=0, down=1),
        )
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    preceding_hours = Window.orderBy("period_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    active_at_start = zeroifnull(F.sum(col("up") - col("down")).over(preceding_hours))
    return (
        compute_level_extremes(deltas, [], HOUR)
        .select(
            col("period_start").alias("hour_start"),
            col("up").alias("pickups"),
            (active_at_start + col("highest")).alias("peak_rides"),
            col("highest_at").alias("peak_at"),
        )
        .filter(col("pickups") > 0)
    )


def find_overlapping_rides(curated: DataFrame) -> DataFrame:
    """Find medallions whose rides overlap in time.

    In pickup order, a ride overlaps another if and only if it starts before the latest preceding
    drop-off or ends after the next pickup, so no self-join is needed.
    """
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    taxi_rides = _filter_known_taxis(curated).select(
        "medallion", *RIDE_ORDER, dropoff, "hack_license"
    )
    scans = {"busy_until": max_before(dropoff), "next_pickup": following(pickup)}
    has_overlap = (pickup < col("busy_until")) | (col("next_pickup") < dropoff)
    return (
        scan(taxi_rides, ["medallion"], RIDE_ORDER, **scans)
        .groupBy("medallion")
        .agg(
            count("*").alias("rides"),
            count_if(has_overlap).alias("overlapping"),
            count_distinct(when(has_overlap, col("hack_license"))).alias("drivers"),
            F.min(when(has_overlap, pickup)).alias("first_pickup"),
        )
        .filter(col("overlapping") > 0)
    )

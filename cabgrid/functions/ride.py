"""Per-ride metrics and validity checks derived from trip report columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, upper, when

from cabgrid.functions.clock import is_after_epoch, to_seconds
from cabgrid.functions.geo import distance_metres
from cabgrid.functions.values import finite

# Upper bounds for the plausibility checks.
MAX_DURATION_SECS = 10_800
MAX_MILES = 100
MAX_DOLLARS = 300


def pickup_point() -> tuple[Column, Column]:
    return col("pickup_latitude"), col("pickup_longitude")


def dropoff_point() -> tuple[Column, Column]:
    return col("dropoff_latitude"), col("dropoff_longitude")


def dropoff_date() -> Column:
    return col("dropoff_datetime").cast("date")


def duration_secs() -> Column:
    """Return seconds from pickup to drop-off, which may differ from the meter-reported duration."""
    return to_seconds("dropoff_datetime") - to_seconds("pickup_datetime")


def straight_metres() -> Column:
    """Return the ride's great-circle distance, or null if any coordinate is not finite."""
    return finite(distance_metres(*pickup_point(), *dropoff_point()))


def fare_plus_tip() -> Column:
    return col("fare_amount") + col("tip_amount")


def profit() -> Column:
    """Return fare plus tip, or null if it is not finite so that medians and sums skip it."""
    return finite(fare_plus_tip())


def payment() -> Column:
    """Return the trimmed, uppercased payment type, or `UNK` if it is missing."""
    normalized = upper(trim("payment_type"))
    return when(normalized != "", normalized).otherwise("UNK")


def paid_by_card() -> Column:
    return payment() == "CRD"


def has_valid_times() -> Column:
    return is_after_epoch("pickup_datetime") & is_after_epoch("dropoff_datetime")


def has_plausible_duration() -> Column:
    return duration_secs().between(1, MAX_DURATION_SECS)


def has_plausible_distance() -> Column:
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_MILES)


def has_plausible_amounts() -> Column:
    fare = col("fare_amount")
    return (
        (fare > 0) & (fare <= MAX_DOLLARS) & col("tip_amount").between(0, MAX_DOLLARS)
    )

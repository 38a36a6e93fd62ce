"""Forecast a day's pickups per area and hour from the preceding weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_diff,
    date_sub,
    explode,
    hour,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from cabgrid.functions.clock import HOUR, from_seconds, is_weekend, midnight_secs
from cabgrid.session import materialize

HOURS = 24
DAYS_PER_WEEK = 7

# A past day's weight decays exponentially with age, and is reduced further if its day type
# (weekday or weekend) differs from the forecast day's.
HALF_LIFE_DAYS = 28
OTHER_KIND_OF_DAY_WEIGHT = 0.1

# Weight, in days, of the citywide hourly prior used to smooth each area's estimate.
CITY_PRIOR_DAYS = 2


def forecast_demand(curated: DataFrame, day: date) -> DataFrame:
    """Return the `forecast`, a flat previous-week `baseline` and the `actual` pickups per hour of
    `day` and area with earlier pickups. The forecast and baseline use only rides before `day`.

    The forecast is a weighted mean of the same hour on earlier days. Low-volume areas are too
    sparse to estimate alone, so it is shrunk toward the area's share of the citywide mean.
    """
    pickup_time = col("pickup_datetime")
    age, pickups = col("age"), col("pickups")
    is_same_day_type = is_weekend(date_sub(lit(day), age)) == is_weekend(lit(day))
    weight = when(is_same_day_type, 1.0).otherwise(OTHER_KIND_OF_DAY_WEIGHT) * F.pow(
        0.5, age / HALF_LIFE_DAYS
    )
    counts = materialize(
        curated.groupBy(
            col("start_cell_id").alias("area"),
            date_diff(lit(day), pickup_time.cast("date")).alias("age"),
            hour(pickup_time).alias("hour"),
        ).agg(count("*").alias("pickups"))
    )
    history = counts.filter(age > 0)
    city_hourly = (
        history.groupBy("age", "hour")
        .agg(F.sum(pickups).alias("pickups"))
        .groupBy("hour")
        .agg(F.sum(weight).alias("days"), F.sum(weight * pickups).alias("city_pickups"))
    )
    area_totals = (
        history.groupBy("area")
        .agg(
            F.sum(pickups).alias("pickups"),
            F.sum(when(age <= DAYS_PER_WEEK, pickups).otherwise(0)).alias("last_week"),
        )
        .withColumn("share", pickups / history.agg(F.sum(pickups)).scalar())
    )
    area_hourly = counts.groupBy("area", "hour").agg(
        F.sum(when(age > 0, weight * pickups)).alias("own_pickups"),
        F.sum(when(age == 0, pickups)).alias("actual"),
    )
    prior = col("share") * zeroifnull(try_divide("city_pickups", "days"))
    forecast = (col("own_pickups") + CITY_PRIOR_DAYS * prior) / (
        col("days") + CITY_PRIOR_DAYS
    )
    hour_start = from_seconds(midnight_secs(day) + col("hour").cast("bigint") * HOUR)
    return (
        area_totals.withColumn("hour", explode(lit(list(range(HOURS)))))
        .join(broadcast(city_hourly), "hour", "left")
        .join(area_hourly, ["area", "hour"], "left")
        .fillna(0)
        .select(
            "area",
            hour_start.alias("hour_start"),
            "actual",
            forecast.alias("forecast"),
            (col("last_week") / (DAYS_PER_WEEK * HOURS)).alias("baseline"),
        )
    )

"""DuckDB reference queries for the jobs in `fleet`."""

from cabgrid.plans import common_sql as sql
from cabgrid.plans.rankings_sql import WINDOWED_RIDES

_GAPS = f"""
SELECT ride_seq, medallion, lead(ride_seq) OVER taxi AS next_ride_seq,
    lead({sql.secs("pickup_datetime")}) OVER taxi - {sql.secs("dropoff_datetime")} AS idle_secs,
    end_cell_id AS from_area, lead(start_cell_id) OVER taxi AS to_area,
    dropoff_datetime, lead({sql.PROFIT}) OVER taxi AS next_profit
FROM ({sql.GRID_RIDES}) WHERE medallion IS NOT NULL
WINDOW taxi AS (PARTITION BY medallion ORDER BY pickup_datetime, ride_seq)
QUALIFY next_ride_seq IS NOT NULL"""

TAXI_IDLE_GAPS = f"SELECT * EXCLUDE (dropoff_datetime, next_profit) FROM ({_GAPS})"

AREA_WAIT_FOR_FARE = f"""
SELECT from_area AS area, hour(dropoff_datetime)::INT AS hour_of_day, count(*) AS gaps,
    {sql.quantile("idle_secs")} AS median_wait_secs, avg((from_area = to_area)::INT) AS stay_share,
    {sql.quantile("next_profit")} AS next_median_profit
FROM ({_GAPS}) WHERE idle_secs BETWEEN 0 AND 3600 GROUP BY ALL"""

EMPTY_TAXIS_TRACKED = f"""
WITH trips AS (
    SELECT *, lead(pickup_datetime) OVER (PARTITION BY medallion ORDER BY pickup_datetime, ride_seq)
        AS next_pickup
    FROM ({sql.GRID_RIDES}) WHERE medallion IS NOT NULL),
ended AS (SELECT *, {sql.WINDOW_END} FROM ({sql.explode_windows("FROM trips")}))
SELECT window_end, end_cell_id AS area, count(*) AS empty_taxis
FROM ended
WHERE pickup_datetime < window_end AND (next_pickup IS NULL OR next_pickup >= window_end)
GROUP BY ALL"""

_TRACKED_AREAS = f"""
SELECT window_end, area, empty_taxis, medianprofit, medianprofit / empty_taxis AS profitability
FROM ({sql.with_window_end(sql.start_areas(WINDOWED_RIDES, ["window_start"]))})
JOIN ({EMPTY_TAXIS_TRACKED}) USING (window_end, area)
WHERE medianprofit IS NOT NULL"""

PROFIT_AREAS_TRACKED = f"""
SELECT window_end, rank, area, empty_taxis, medianprofit, profitability
FROM ({sql.top_ten(_TRACKED_AREAS, ["window_end"], "profitability DESC, area")})"""

FLEET_PEAK_LOAD = f"""
WITH trips AS (FROM ({sql.GRID_RIDES}) WHERE dropoff_datetime > pickup_datetime),
events AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM trips
    UNION ALL SELECT dropoff_datetime, -1 FROM trips),
loads AS (SELECT *, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM events)
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS pickups,
    max(under_way) AS peak_rides, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM loads WHERE change = 1 GROUP BY ALL"""

TAXI_OVERLAPPING_RIDES = f"""
WITH trips AS (FROM ({sql.CURATED_RIDES}) WHERE medallion IS NOT NULL),
marked AS (
    SELECT *, EXISTS (
        FROM trips other
        WHERE other.medallion = own.medallion AND other.ride_seq <> own.ride_seq
            AND other.pickup_datetime < own.dropoff_datetime
            AND own.pickup_datetime < other.dropoff_datetime) AS doubled
    FROM trips own)
SELECT medallion, count(*) AS rides, count(*) FILTER (doubled) AS overlapping,
    count(DISTINCT hack_license) FILTER (doubled) AS drivers,
    min(pickup_datetime) FILTER (doubled) AS first_pickup
FROM marked GROUP BY medallion HAVING overlapping > 0"""

"""DuckDB reference queries for the non-approximate jobs in `live`, over the full recording."""

from cabgrid.plans import common_sql as sql

_WINDOWED_RIDES = sql.explode_windows(sql.MESSAGE_GRID_RIDES)
_LICENSED_RIDES = f"FROM ({sql.MESSAGE_GRID_RIDES}) WHERE hack_license <> ''"

STREAM_FREQ_ROUTES = sql.with_window_end(
    sql.top_routes(_WINDOWED_RIDES, ["window_start"])
)

STREAM_PROFIT_AREAS = sql.with_window_end(
    sql.top_areas(_WINDOWED_RIDES, ["window_start"])
)

SERVE_LIVE_MAPS = f"""
FROM (
    SELECT 'FreqRoutes' AS map_name, rank - 1 AS slot, window_end, route AS label,
        plat AS lat, plng AS lng, dlat AS to_lat, dlng AS to_lng
    FROM ({STREAM_FREQ_ROUTES})
    UNION ALL
    SELECT 'ProfitAreas', rank - 1, window_end, area, lat, lng, NULL, NULL
    FROM ({STREAM_PROFIT_AREAS}))
WHERE window_end = (
    SELECT time_bucket(INTERVAL 5 MINUTE, max(dropoff_datetime))
    FROM ({sql.MESSAGE_GRID_RIDES}))"""

STREAM_RESTART_RESUME = sql.combined_rankings(_WINDOWED_RIDES, ["window_start"])

_RIDES_WITH_LAG = f"""
SELECT *, {sql.secs("newest_seen")} - {sql.secs("dropoff_datetime")} AS behind_secs FROM (
    SELECT *, max(dropoff_datetime) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM ({sql.MESSAGE_GRID_RIDES}))"""

STREAM_LATE_RIDES = f"""
SELECT msg_partition, msg_offset, dropoff_datetime, newest_seen, behind_secs
FROM ({_RIDES_WITH_LAG}) WHERE behind_secs > 600"""

STREAM_RANKINGS_ON_TIME = sql.combined_rankings(
    sql.explode_windows(
        f"FROM ({_RIDES_WITH_LAG}) WHERE (behind_secs > 600) IS NOT TRUE"
    ),
    ["window_start"],
)

_MESSAGES_WITH_VALID_NUMBERS = (
    f"FROM ({sql.VALIDATED_MESSAGES}) WHERE len(pieces) >= 17 AND bad_number IS NULL"
)
_ARRIVALS = sql.explode_windows(
    f"FROM ({sql.with_cells(_MESSAGES_WITH_VALID_NUMBERS)}) WHERE {sql.is_within_grid()}",
    "msg_time",
)
_ARRIVAL_TOTALS = (
    f"SELECT window_start, route, count(*) AS total FROM ({_ARRIVALS}) GROUP BY ALL"
)

STREAM_ROUTES_BY_ARRIVAL = f"""
SELECT window_start, rank, route, total
FROM ({sql.top_ten(_ARRIVAL_TOTALS, ["window_start"], "total DESC, route")})"""

_HOURLY_PICKUPS = """SELECT start_cell_id AS area,
    date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS pickups"""

STREAM_DEMAND_SURGES = f"""
WITH live AS ({_HOURLY_PICKUPS} FROM ({sql.MESSAGE_GRID_RIDES}) GROUP BY ALL),
past AS ({_HOURLY_PICKUPS} FROM ({sql.GRID_RIDES}) GROUP BY ALL),
norms AS (
    SELECT area, hour(hour_start) AS hour_of_day, {sql.quantile("pickups")} AS norm
    FROM past GROUP BY ALL)
SELECT live.*, coalesce(norm, 0) AS usual
FROM live LEFT JOIN norms ON norms.area = live.area AND hour_of_day = hour(hour_start)
WHERE pickups >= 5 AND pickups > 3 * usual"""

STREAM_LAST_POSITIONS = f"""
SELECT medallion, hack_license, dropoff_datetime AS free_since, end_cell_id AS area,
    dropoff_latitude AS lat, dropoff_longitude AS lng,
    count(*) OVER (PARTITION BY medallion) AS rides
FROM ({sql.MESSAGE_GRID_RIDES})
QUALIFY row_number() OVER (
    PARTITION BY medallion ORDER BY dropoff_datetime DESC, msg_partition DESC, msg_offset DESC) = 1
"""

STREAM_DRIVER_SHIFTS = f"""
WITH marked AS (
    SELECT *, dropoff_datetime - INTERVAL 2 HOUR
        > lag(dropoff_datetime) OVER (PARTITION BY hack_license ORDER BY dropoff_datetime) AS rested
    FROM ({_LICENSED_RIDES})),
numbered AS (
    SELECT *, count(*) FILTER (rested) OVER (PARTITION BY hack_license ORDER BY dropoff_datetime)
        AS shift
    FROM marked)
SELECT hack_license, min(dropoff_datetime) AS first_dropoff, max(dropoff_datetime) AS last_dropoff,
    min(pickup_datetime) AS first_pickup, count(*) AS rides, sum({sql.PROFIT}) AS profit
FROM numbered GROUP BY hack_license, shift"""

STREAM_QUICK_TURNAROUNDS = f"""
WITH trips AS (FROM ({_LICENSED_RIDES}) WHERE dropoff_datetime > pickup_datetime),
marked AS (
    SELECT *, EXISTS (
        FROM trips other
        WHERE other.hack_license = own.hack_license AND other.pickup_datetime
            BETWEEN own.dropoff_datetime AND own.dropoff_datetime + INTERVAL 900 SECOND) AS quick
    FROM trips own)
SELECT end_cell_id AS area, date_trunc('hour', dropoff_datetime) AS hour_start,
    count(*) AS dropoffs, count(*) FILTER (quick) AS rehired
FROM marked GROUP BY ALL"""

STREAM_ARCHIVE_RIDES = f"""
SELECT {sql.FIELDS}, count(*) OVER trip AS reports
FROM ({sql.MESSAGE_RIDES})
WINDOW trip AS (PARTITION BY medallion, hack_license, pickup_datetime)
QUALIFY row_number() OVER (trip ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

STREAM_START_AT_LATEST = f"""
WITH consumed AS (
    FROM ({sql.with_cells(sql.VALIDATED_MESSAGES)})
    QUALIFY (msg_offset <= max(msg_offset) FILTER (msg_time < TIMESTAMP '2025-06-06')
        OVER (PARTITION BY msg_partition)) IS NOT TRUE)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS messages, count(*) FILTER (verdict = 'accepted' AND {sql.is_within_grid()}) AS grid_rides
FROM consumed GROUP BY ALL"""

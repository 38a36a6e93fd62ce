"""DuckDB reference queries for the jobs in `rides`."""

from cabgrid.plans import common_sql as sql
from cabgrid.schema import RIDE_FIELDS

_CELL_COLUMNS = (
    "start_cell_id, start_cell_x, start_cell_y, end_cell_id, end_cell_x, end_cell_y"
)
_FIELDS_IF_ACCEPTED = ", ".join(
    f"if(verdict = 'accepted', {name}, NULL) AS {name}" for name in RIDE_FIELDS
)

RIDES_PARSE = f"""
SELECT line_id, verdict,
    CASE verdict WHEN 'bad_time' THEN bad_time WHEN 'bad_number' THEN bad_number END AS bad_field,
    {_FIELDS_IF_ACCEPTED}
FROM ({sql.validate_lines("ride_lines", "line_text")})"""

RIDE_CELLS = f"SELECT ride_seq, {_CELL_COLUMNS} FROM ({sql.with_cells('FROM rides')})"

RIDES_IN_GRID = f"""
SELECT ride_seq, {sql.FIELDS}, {_CELL_COLUMNS}, route, fare_plus_tip FROM ({sql.GRID_RIDES})"""

RIDES_CURATED = f"SELECT ride_seq, verdict FROM ({sql.RIDE_VERDICTS})"

_HAVERSINE = """pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
    * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)"""

GEO_DISTANCE = f"""
SELECT ride_seq,
    CASE WHEN isfinite(pickup_latitude + pickup_longitude + dropoff_latitude + dropoff_longitude)
        THEN {sql.arc_length(_HAVERSINE)} END AS straight_m,
    CASE WHEN straight_m >= 1 AND isfinite(trip_distance)
        THEN trip_distance * 1609.344 / straight_m END AS detour
FROM ({sql.GRID_RIDES})"""

CELL_HEAT_MAP = f"""
WITH sized AS (SELECT *, unnest([1, 2, 4]) AS block_size FROM ({sql.GRID_RIDES})),
ends AS (
    SELECT block_size, start_cell_x AS east, start_cell_y AS south, true AS starts FROM sized
    UNION ALL SELECT block_size, end_cell_x, end_cell_y, false FROM sized),
blocks AS (
    SELECT block_size, east // block_size * block_size AS x, south // block_size * block_size AS y,
        count(*) FILTER (starts) AS pickups, count(*) FILTER (NOT starts) AS dropoffs
    FROM ends GROUP BY ALL)
SELECT block_size, x, y, 41.474937 - y * 0.004491556::DOUBLE AS lat,
    -74.913585 + x * 0.005986::DOUBLE AS lng, pickups, dropoffs
FROM blocks"""

GRID_COVERAGE_AUDIT = f"""
WITH located AS (
    SELECT dropoff_datetime, 'pickup' AS side,
        pickup_latitude AS latitude, pickup_longitude AS longitude FROM rides
    UNION ALL SELECT dropoff_datetime, 'dropoff', dropoff_latitude, dropoff_longitude FROM rides),
findings AS (
    SELECT dropoff_datetime::DATE AS dropoff_date, side,
        CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
            WHEN NOT (isfinite(latitude) AND isfinite(longitude)) THEN 'not_finite'
            WHEN latitude = 0 AND longitude = 0 THEN 'no_fix'
            WHEN {sql.cell_x("")} > 300 OR {sql.cell_y("")} > 300 THEN 'outside'
            WHEN longitude < -74.913585 OR latitude > 41.474937 THEN 'mirrored'
            ELSE 'inside' END AS finding,
        count(*) AS points
    FROM located GROUP BY ALL)
SELECT *, points / sum(points) OVER (PARTITION BY dropoff_date, side) AS share FROM findings"""

_FARE_COMPONENTS = ("fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount")
_TOTAL_DISCREPANCY = (
    f"{sql.finite('total_amount')} - ({' + '.join(map(sql.finite, _FARE_COMPONENTS))})"
)

REVENUE_ROLLUP = f"""
WITH bills AS (
    SELECT *, dropoff_datetime::DATE AS dropoff_date,
        coalesce(nullif(upper(trim(payment_type, ' ')), ''), 'UNK') AS payment
    FROM rides WHERE {sql.VALID_TIMES})
SELECT dropoff_date, payment, count(*) AS rides, sum({sql.finite("fare_amount")}) AS fares,
    sum({sql.finite("tip_amount")}) AS tips, sum({sql.finite("total_amount")}) AS totals,
    count(*) FILTER (abs({_TOTAL_DISCREPANCY}) > 0.005) AS mismatches
FROM bills GROUP BY CUBE (dropoff_date, payment)"""

TOPIC_PARTITION_HEALTH = f"""
WITH hourly AS (
    SELECT msg_partition, date_trunc('hour', msg_time) AS hour_start, msg_key, verdict,
        if(verdict = 'accepted', {sql.secs("msg_time")} - {sql.secs("dropoff_datetime")}, NULL)
            AS delay
    FROM ({sql.VALIDATED_MESSAGES})),
loads AS (
    SELECT msg_partition, hour_start, count(*) AS messages,
        count(*) FILTER (verdict <> 'accepted') AS rejected,
        {sql.quantile("delay")} AS median_lag_secs, max(delay) AS max_lag_secs
    FROM hourly GROUP BY ALL),
heaviest AS (
    SELECT DISTINCT ON (msg_partition, hour_start) msg_partition, hour_start, msg_key, count(*) AS n
    FROM hourly WHERE msg_key IS NOT NULL GROUP BY ALL ORDER BY n DESC, msg_key)
SELECT msg_partition, hour_start, messages, rejected, msg_key AS top_key,
    coalesce(n, 0) AS top_key_messages, median_lag_secs, max_lag_secs
FROM loads LEFT JOIN heaviest USING (msg_partition, hour_start)"""

_ALL_FIELDS_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in RIDE_FIELDS)
_EXPORTABLE = rf"""FROM rides WHERE {_ALL_FIELDS_NOT_NULL}
    AND least(pickup_datetime, dropoff_datetime) >= TIMESTAMP '1970-01-01 00:00:01'
    AND NOT regexp_matches(medallion || hack_license || payment_type, '[,\r\n]')"""

RIDES_CSV_EXPORT = f"SELECT ride_seq, {sql.RIDE_LINE} AS line_text {_EXPORTABLE}"

RIDES_CSV_ROUNDTRIP = f"""
SELECT 'accepted' AS verdict, * EXCLUDE (ride_seq) REPLACE (
    date_trunc('second', pickup_datetime) AS pickup_datetime,
    date_trunc('second', dropoff_datetime) AS dropoff_datetime)
FROM ({_EXPORTABLE})"""

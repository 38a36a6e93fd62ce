"""DuckDB SQL equivalents of the jobs in `routes`."""

from cabgrid.plans import common_sql as sql

_TOTALS_BY_CELL_SIZE = f"""
SELECT cell_m, dropoff_datetime::DATE AS dropoff_date,
    {sql.cell_x("pickup_", "cell_m")} || '.' || {sql.cell_y("pickup_", "cell_m")} || ';'
        || {sql.cell_x("dropoff_", "cell_m")} || '.' || {sql.cell_y("dropoff_", "cell_m")} AS route,
    count(*) AS total
FROM (SELECT * EXCLUDE (route), unnest([250, 500, 1000, 2000]) AS cell_m FROM ({sql.GRID_RIDES}))
GROUP BY ALL"""

FREQ_ROUTES_BY_CELL_SIZE = f"""
SELECT cell_m, dropoff_date, rank, route, total
FROM ({sql.top_ten(_TOTALS_BY_CELL_SIZE, ["cell_m", "dropoff_date"], "total DESC, route")})"""

ROUTE_TRAVEL_TIMES = f"""
SELECT route, (hour(pickup_datetime) // 4)::INT AS period, count(*) AS rides,
    {sql.quantile(sql.DURATION)} AS median_secs, {sql.quantile(sql.DURATION, 90)} AS p90_secs,
    3600 * sum(trip_distance) / sum({sql.DURATION}) AS mph
FROM ({sql.CURATED_RIDES}) GROUP BY ALL"""

ROUTE_FLOW_IMBALANCE = f"""
SELECT *, (a_to_b - b_to_a) / (a_to_b + b_to_a) AS imbalance FROM (
    SELECT least(start_cell_id, end_cell_id) AS area_a,
        greatest(start_cell_id, end_cell_id) AS area_b,
        count(*) FILTER (start_cell_id < end_cell_id) AS a_to_b,
        count(*) FILTER (start_cell_id > end_cell_id) AS b_to_a
    FROM ({sql.GRID_RIDES}) WHERE start_cell_id <> end_cell_id GROUP BY ALL)"""

ROUTE_FARE_OUTLIERS = f"""
WITH fares AS (
    SELECT ride_seq, route, fare_amount FROM ({sql.GRID_RIDES}) WHERE isfinite(fare_amount)),
medians AS (
    SELECT route, {sql.quantile("fare_amount")} AS median_fare
    FROM fares GROUP BY route HAVING count(*) >= 5),
spreads AS (
    SELECT route, median_fare, {sql.quantile("abs(fare_amount - median_fare)")} AS spread
    FROM fares JOIN medians USING (route) GROUP BY ALL)
SELECT ride_seq, route, fare_amount, median_fare, spread
FROM fares JOIN spreads USING (route)
WHERE abs(fare_amount - median_fare) > 5 * greatest(spread, 1)"""

SHAREABLE_RIDES = f"""
WITH pickups AS (
    SELECT ride_seq, route, {sql.secs("pickup_datetime")} AS secs FROM ({sql.CURATED_RIDES}))
SELECT own.ride_seq, own.route, count(*) AS partners,
    first(other.ride_seq ORDER BY abs(other.secs - own.secs), other.ride_seq) AS nearest_ride_seq,
    min(abs(other.secs - own.secs)) AS gap_secs
FROM pickups own JOIN pickups other
    ON other.route = own.route AND other.ride_seq <> own.ride_seq
    AND other.secs BETWEEN own.secs - 300 AND own.secs + 300
GROUP BY ALL"""

CELL_THROUGH_TRAFFIC = f"""
WITH trips AS (
    SELECT *, start_cell_x AS x1, start_cell_y AS y1, end_cell_x AS x2, end_cell_y AS y2
    FROM ({sql.CURATED_RIDES})),
boxes AS (
    SELECT *, unnest(generate_series(least(y1, y2), greatest(y1, y2))) AS y
    FROM (SELECT *, unnest(generate_series(least(x1, x2), greatest(x1, x2))) AS x FROM trips)),
crossed AS (
    SELECT *, count(*) OVER (PARTITION BY ride_seq) AS cells FROM boxes
    WHERE 2 * abs((x - x1) * (y2 - y1) - (y - y1) * (x2 - x1)) < abs(x2 - x1) + abs(y2 - y1)
        OR start_cell_id = end_cell_id)
SELECT x || '.' || y AS area, hour(pickup_datetime)::INT AS hour_of_day, count(*) AS rides,
    count(*) FILTER (x || '.' || y NOT IN (start_cell_id, end_cell_id)) AS passing,
    sum(trip_distance / cells) AS miles, 3600 * miles / sum({sql.DURATION} / cells) AS mph
FROM crossed GROUP BY 1, 2"""

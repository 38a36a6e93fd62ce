"""DuckDB reference queries for the jobs in `areas` that produce exact results."""

from cabgrid.plans import common_sql as sql
from cabgrid.plans.rankings_sql import WINDOWED_RIDES

_BALANCE_COLUMNS = (
    "area, dropoffs AS tota, coalesce(pickups, 0) AS totb, tota - totb AS ntaxis"
)

AREA_MEDIAN_PROFIT = sql.start_areas(sql.GRID_RIDES)

AREA_DROPOFFS = f"SELECT area, dropoffs AS tota FROM ({sql.end_areas(sql.GRID_RIDES)})"

AREA_PICKUPS = f"SELECT area, pickups AS totb FROM ({AREA_MEDIAN_PROFIT})"

AREA_EMPTY_TAXIS = f"""
SELECT {_BALANCE_COLUMNS}
FROM ({sql.end_areas(sql.GRID_RIDES)}) LEFT JOIN ({AREA_MEDIAN_PROFIT}) USING (area)"""

AREA_TAXI_BALANCE = f"""
SELECT window_start, {_BALANCE_COLUMNS}
FROM ({sql.end_areas(WINDOWED_RIDES, ["window_start"])})
LEFT JOIN ({sql.start_areas(WINDOWED_RIDES, ["window_start"])}) USING (window_start, area)"""

AREA_RUNNING_BALANCE = f"""
WITH grid AS ({sql.GRID_RIDES}),
events AS (
    SELECT start_cell_id AS area, pickup_datetime AS instant, -1 AS change FROM grid
    UNION ALL SELECT end_cell_id, dropoff_datetime, 1 FROM grid),
balances AS (
    SELECT *, instant::DATE AS service_date,
        sum(change) OVER (PARTITION BY area, instant::DATE ORDER BY instant)::BIGINT AS balance
    FROM events)
SELECT area, service_date, sum(change)::BIGINT AS closing, greatest(-min(balance), 0) AS shortfall,
    greatest(max(balance), 0) AS surplus,
    first(instant ORDER BY balance, instant) FILTER (balance < 0) AS shortest_at
FROM balances GROUP BY ALL"""

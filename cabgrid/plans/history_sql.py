"""DuckDB reference queries for the jobs in `history`."""

from cabgrid.plans import common_sql as sql
from cabgrid.plans.rankings_sql import (
    FREQ_ROUTES_WINDOWED,
    PROFIT_AREAS_WINDOWED,
    WINDOWED_RIDES,
)

WINDOW_CONTENTS = f"""
SELECT window_start, {sql.WINDOW_END}, count(*) AS rides, count(DISTINCT medallion) AS taxis,
    count(DISTINCT route) AS routes, sum({sql.PROFIT}) AS profit
FROM ({WINDOWED_RIDES}) GROUP BY window_start"""

_GAINS = f"""
WITH totals AS (SELECT window_start, route, count(*) AS total FROM ({WINDOWED_RIDES}) GROUP BY ALL)
SELECT later.*, coalesce(earlier.total, 0) AS previous_total, later.total - previous_total AS gain
FROM totals later LEFT JOIN totals earlier
    ON earlier.route = later.route
    AND earlier.window_start = later.window_start - INTERVAL 30 MINUTE
WHERE gain > 0"""

TRENDING_ROUTES = f"""
SELECT window_start, rank, route, total, previous_total, gain
FROM ({sql.top_ten(_GAINS, ["window_start"], "gain DESC, route")})"""

TOP_ROUTES_CHANGES = f"""
WITH lists AS (
    SELECT window_start, list(route ORDER BY rank) AS routes
    FROM ({FREQ_ROUTES_WINDOWED}) GROUP BY ALL),
compared AS (
    SELECT window_start, coalesce(lists.routes, []) AS later, coalesce(past.routes, []) AS earlier
    FROM lists
    FULL JOIN (SELECT window_start + INTERVAL 5 MINUTE AS window_start, routes FROM lists) past
    USING (window_start))
SELECT window_start, coalesce(array_to_string(later, '|'), '') AS routes,
    len([route FOR route IN later IF route NOT IN earlier])::INT AS entered,
    len([route FOR route IN earlier IF route NOT IN later])::INT AS dropped
FROM compared WHERE later <> earlier"""

TOP_AREA_STREAKS = f"""
WITH marked AS (
    SELECT *, lag(window_start) OVER (PARTITION BY area ORDER BY window_start)
        IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS begins
    FROM ({PROFIT_AREAS_WINDOWED}) WHERE profitability > 0),
streaks AS (
    SELECT *, max(if(begins, window_start, NULL)) OVER (PARTITION BY area ORDER BY window_start)
        AS first_start
    FROM marked)
SELECT area, first_start, max(window_start) AS last_start, count(*) AS windows,
    min(rank) AS best_rank, max(profitability) AS peak_profitability
FROM streaks GROUP BY ALL"""

PROFIT_AREAS_BACKTEST = f"""
WITH later AS (
    SELECT window_start AS window_end, start_cell_id AS area, {sql.PROFIT} AS profit
    FROM ({sql.explode_windows(sql.GRID_RIDES, "pickup_datetime")})),
in_area AS (
    SELECT window_end, area, count(*) AS pickups, {sql.quantile("profit")} AS next_median
    FROM later GROUP BY ALL),
in_city AS (SELECT window_end, {sql.quantile("profit")} AS city_median FROM later GROUP BY ALL)
SELECT window_end, rank, area, medianprofit, coalesce(pickups, 0) AS next_pickups,
    next_median, city_median
FROM ({PROFIT_AREAS_WINDOWED})
LEFT JOIN in_area USING (window_end, area) LEFT JOIN in_city USING (window_end)"""

NEAREST_PROFIT_AREA = f"""
WITH dropoffs AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, dropoff_datetime) AS window_end
    FROM ({sql.GRID_RIDES})),
candidates AS (FROM ({PROFIT_AREAS_WINDOWED}) WHERE profitability > 0)
SELECT ride_seq, window_end, area, rank,
    500 * sqrt(pow(split_part(area, '.', 1)::INT - end_cell_x, 2)
        + pow(split_part(area, '.', 2)::INT - end_cell_y, 2)) AS distance_m
FROM dropoffs LEFT JOIN candidates USING (window_end)
QUALIFY row_number() OVER (PARTITION BY ride_seq ORDER BY distance_m, rank) = 1"""

"""DuckDB reference queries for the jobs in `rankings`."""

from cabgrid.plans import common_sql as sql

WINDOWED_RIDES = sql.explode_windows(sql.GRID_RIDES)

ROUTE_COUNTS = sql.route_totals(sql.GRID_RIDES)

FREQ_ROUTES_TOP10 = sql.top_routes(sql.GRID_RIDES)

PROFIT_AREAS = sql.profitability(sql.GRID_RIDES)

PROFIT_AREAS_TOP10 = sql.top_areas(sql.GRID_RIDES)

PROFIT_AREAS_TOP10_JOINED = PROFIT_AREAS_TOP10

FREQ_ROUTES_WINDOWED = sql.with_window_end(
    sql.top_routes(WINDOWED_RIDES, ["window_start"])
)

PROFIT_AREAS_WINDOWED = sql.with_window_end(
    sql.top_areas(WINDOWED_RIDES, ["window_start"])
)

RANKINGS_BY_TIME_OF_DAY = sql.combined_rankings(
    f"""SELECT *, if(isodow(dropoff_datetime) >= 6, 'weekend', 'weekday') AS day_type,
        hour(dropoff_datetime)::INT AS hour_of_day FROM ({sql.GRID_RIDES})""",
    ["day_type", "hour_of_day"],
)

_LATEST_WINDOW = f"""
WITH grid AS ({sql.GRID_RIDES}),
newest AS (SELECT time_bucket(INTERVAL 5 MINUTE, max(dropoff_datetime)) FROM grid),
held AS (
    FROM grid WHERE dropoff_datetime >= (FROM newest) - INTERVAL 30 MINUTE
        AND dropoff_datetime < (FROM newest))"""

CURRENT_WINDOW_VIEWS = f"""{_LATEST_WINDOW}
SELECT view_name, (FROM newest) AS window_end, row_count FROM (
    SELECT 'RddView' AS view_name, count(*) AS row_count FROM held
    UNION ALL SELECT 'FirstQueryView', count(*) FROM ({sql.top_routes("FROM held")})
    UNION ALL SELECT 'AreaProfitView', count(DISTINCT start_cell_id) FROM held
    UNION ALL SELECT 'TaxiEndCells', count(DISTINCT end_cell_id) FROM held
    UNION ALL SELECT 'TaxiStartCells', count(DISTINCT start_cell_id) FROM held
    UNION ALL SELECT 'AreaTaxisView', count(DISTINCT end_cell_id) FROM held
    UNION ALL SELECT 'EmptyTaxisView', count(DISTINCT end_cell_id) FROM held
    UNION ALL SELECT 'SecondQueryView', count(*) FROM ({sql.top_areas("FROM held")}))"""

LATEST_WINDOW_FREQ_ROUTES = f"""{_LATEST_WINDOW}
SELECT (FROM newest) AS window_end, * FROM ({sql.top_routes("FROM held")})"""

LATEST_WINDOW_PROFIT_AREAS = f"""{_LATEST_WINDOW}
SELECT (FROM newest) AS window_end, * FROM ({sql.top_areas("FROM held")})"""

MAP_ROUTE_LINES = f"""
SELECT rank - 1 AS slot, route AS label, plat AS lat, plng AS lng, dlat AS to_lat, dlng AS to_lng
FROM ({FREQ_ROUTES_TOP10})"""

MAP_AREA_MARKERS = (
    f"SELECT rank - 1 AS slot, area AS label, lat, lng FROM ({PROFIT_AREAS_TOP10})"
)

MAP_FRAMES_EXPORT = f"""
SELECT window_end, 'FreqRoutes' AS map_name, rank - 1 AS slot,
    plat AS lat, plng AS lng, dlat AS to_lat, dlng AS to_lng
FROM ({FREQ_ROUTES_WINDOWED})
UNION ALL
SELECT window_end, 'ProfitAreas', rank - 1, lat, lng, NULL, NULL FROM ({PROFIT_AREAS_WINDOWED})"""

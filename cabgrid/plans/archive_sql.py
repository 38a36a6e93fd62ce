"""DuckDB reference queries for the jobs in `archive`."""

from cabgrid.plans import common_sql as sql

RIDES_APPLY_CORRECTIONS = f"""
WITH winners AS (
    FROM ride_corrections
    QUALIFY row_number() OVER (
        PARTITION BY ride_seq ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT ride_seq, 'original' AS origin, {sql.FIELDS} FROM rides ANTI JOIN winners USING (ride_seq)
UNION ALL
SELECT ride_seq, if(ride_seq IN (SELECT ride_seq FROM rides), 'corrected', 'added'), {sql.FIELDS}
FROM winners WHERE NOT voided"""


def _window_rankings_sql(rides_sql: str) -> str:
    return sql.combined_rankings(
        sql.explode_windows(sql.grid_rides(rides_sql)), ["window_start"]
    )


WINDOW_RANKINGS_REPAIR = f"""
WITH earlier AS ({_window_rankings_sql("FROM rides")}), later AS ({_window_rankings_sql(RIDES_APPLY_CORRECTIONS)})
SELECT window_start, ranking, rank, earlier.label AS old_label, earlier.score AS old_score,
    later.label AS new_label, later.score AS new_score
FROM earlier FULL JOIN later USING (window_start, ranking, rank)
WHERE old_label IS DISTINCT FROM new_label OR old_score IS DISTINCT FROM new_score"""

ROUTE_TOTALS_MERGE = f"""
SELECT route, count(*) AS total, count(*) FILTER (delivered) AS added,
    min(dropoff_datetime) AS first_dropoff, max(dropoff_datetime) AS last_dropoff
FROM (
    SELECT route, dropoff_datetime, false AS delivered FROM ({sql.GRID_RIDES})
    UNION ALL SELECT route, dropoff_datetime, true FROM ({sql.grid_rides(sql.LINE_RIDES)}))
GROUP BY route"""

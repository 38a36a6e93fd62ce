"""DuckDB reference queries for the jobs in `replay`."""

from cabgrid.plans import common_sql as sql


def _compress_time(time_col: str) -> str:
    anchor_secs = f"first({sql.secs(time_col)}) OVER (ORDER BY line_id)"
    compressed_secs = (
        f"{anchor_secs} + floor(({sql.secs(time_col)} - {anchor_secs}) / 60)::BIGINT"
    )
    return f"make_timestamp(({compressed_secs}) * 1000000) AS {time_col}"


REPLAY_COMPRESSED = f"""
SELECT * REPLACE ({_compress_time("pickup_datetime")}, {_compress_time("dropoff_datetime")})
FROM (SELECT line_id, {sql.FIELDS} FROM ({sql.LINE_RIDES}))
QUALIFY row_number() OVER (ORDER BY line_id) > 1"""

REPLAY_SCHEDULE = f"""
WITH delays AS (
    SELECT line_id, dropoff_datetime, row_number() OVER (ORDER BY line_id) - 2 AS send_no,
        epoch_ms(dropoff_datetime) - lag(epoch_ms(dropoff_datetime)) OVER (ORDER BY line_id) AS gap
    FROM ({sql.LINE_RIDES}))
SELECT line_id, send_no, dropoff_datetime, greatest(gap, 0) // 60 AS delay_ms,
    sum(greatest(gap, 0) // 60) OVER (ORDER BY line_id)::BIGINT AS due_ms
FROM delays WHERE send_no >= 0"""

REPLAY_PROGRESS = f"""
SELECT replay_second, count(*) AS messages,
    sum(count(*)) OVER (ORDER BY replay_second)::BIGINT AS messages_so_far,
    last(dropoff_datetime ORDER BY line_id) AS last_dropoff
FROM (SELECT *, due_ms // 1000 AS replay_second FROM ({REPLAY_SCHEDULE})) GROUP BY replay_second"""

REPLAY_MESSAGES = f"""
SELECT line_id, medallion[1:4] AS msg_key, {sql.RIDE_LINE} AS msg_value
FROM ({REPLAY_COMPRESSED})"""

_REPLAYED_RIDES = sql.grid_rides(
    f"SELECT *, line_id AS ride_seq FROM ({REPLAY_COMPRESSED})"
)

REPLAY_TO_RANKINGS = sql.combined_rankings(
    sql.explode_windows(_REPLAYED_RIDES, length=30, slide=5), ["window_start"]
)

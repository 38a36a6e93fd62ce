"""Shared DuckDB SQL fragments for the reference queries, written for clarity rather than scale."""

from collections.abc import Sequence

from cabgrid.schema import RIDE_FIELDS, fields_of_type

FIELDS = ", ".join(RIDE_FIELDS)
VALID_TIMES = "pickup_datetime > TIMESTAMP '1970-01-01' AND dropoff_datetime > TIMESTAMP '1970-01-01'"
CELL_INDICES = ("start_cell_x", "start_cell_y", "end_cell_x", "end_cell_y")
WINDOW_END = "window_start + INTERVAL 30 MINUTE AS window_end"


def finite(number: str) -> str:
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def secs(time_col: str) -> str:
    return f"(epoch_us(date_trunc('second', {time_col})) // 1000000)"


def quantile(value: str, percentile: int = 50) -> str:
    """Build an aggregate for the ceil(n * percentile / 100)-th smallest of n non-null values."""
    return f"list({value} ORDER BY {value} NULLS LAST)[(count({value}) * {percentile} + 99) // 100]"


def arc_length(haversine: str) -> str:
    return f"2 * 6371000 * atan2(sqrt({haversine}), sqrt(1 - ({haversine})))"


def cell_x(prefix: str, cell_size_m: str = "500") -> str:
    lat = f"{prefix}latitude"
    lng = f"{prefix}longitude"
    lng_haversine = f"pow(sin(radians({lng} + 74.913585) / 2), 2)"
    a = f"cos(radians(41.474937)) * cos(radians({lat})) * {lng_haversine}"
    return f"""CASE WHEN {lat} IS NULL OR {lng} IS NULL THEN NULL
        WHEN NOT (isfinite({lat}) AND isfinite({lng})) THEN 0
        WHEN {a} < 0 THEN 0
        ELSE floor({arc_length(a)} / {cell_size_m})::INT + 1 END"""


def cell_y(prefix: str, cell_size_m: str = "500") -> str:
    lat = f"{prefix}latitude"
    lng = f"{prefix}longitude"
    a = f"pow(sin(radians({lat} - 41.474937) / 2), 2)"
    return f"""CASE WHEN {lat} IS NULL OR {lng} IS NULL THEN NULL
        WHEN NOT isfinite({lat}) THEN 0
        ELSE floor({arc_length(a)} / {cell_size_m})::INT + 1 END"""


PROFIT = finite("fare_amount + tip_amount")
DURATION = f"({secs('dropoff_datetime')} - {secs('pickup_datetime')})"


def with_cells(rides_sql: str) -> str:
    return f"""SELECT *, start_cell_x || '.' || start_cell_y AS start_cell_id,
            end_cell_x || '.' || end_cell_y AS end_cell_id,
            start_cell_id || ';' || end_cell_id AS route,
            fare_amount + tip_amount AS fare_plus_tip
        FROM (SELECT *, {cell_x("pickup_")} AS start_cell_x, {cell_y("pickup_")} AS start_cell_y,
                {cell_x("dropoff_")} AS end_cell_x, {cell_y("dropoff_")} AS end_cell_y
            FROM ({rides_sql}))"""


def is_within_grid(least: int = 0) -> str:
    return " AND ".join(f"{index} BETWEEN {least} AND 300" for index in CELL_INDICES)


def grid_rides(rides_sql: str) -> str:
    return f"SELECT * FROM ({with_cells(rides_sql)}) WHERE {VALID_TIMES} AND {is_within_grid()}"


def explode_windows(
    rides_sql: str,
    time_col: str = "dropoff_datetime",
    length: int = 1800,
    slide: int = 300,
) -> str:
    """Build a query that repeats each ride for every window that contains it."""
    start = f"make_timestamp((floor({secs(time_col)} / {slide})::BIGINT - back) * {slide} * 1000000)"
    return f"""SELECT *, {start} AS window_start
        FROM (SELECT *, unnest(range({length // slide + 1})) AS back FROM ({rides_sql}))
        WHERE {time_col} < {start} + INTERVAL {length} SECOND"""


def _parse_field(text_expr: str, data_type: str) -> str:
    patterns = {
        "timestamp_ntz": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
        "int": r"[+-]?\d+",
        "double": r" *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *",
    }
    if data_type not in patterns:
        return text_expr
    is_valid = f"regexp_full_match({text_expr}, '{patterns[data_type]}')"
    if data_type == "timestamp_ntz":
        is_valid += f" AND {text_expr} > '1970-01-01 00:00:00'"
    return f"CASE WHEN {is_valid} THEN try_cast({text_expr} AS {data_type.removesuffix('_ntz')}) END"


def _first_null_field(names: Sequence[str]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in names)
        + " END"
    )


def validate_lines(table: str, text_col: str) -> str:
    parsed_fields = ", ".join(
        f"{_parse_field(f'pieces[{position}]', data_type)} AS {name}"
        for position, (name, data_type) in enumerate(RIDE_FIELDS.items(), start=1)
    )
    return f"""SELECT *, {_first_null_field(fields_of_type("timestamp_ntz"))} AS bad_time,
            {_first_null_field(fields_of_type("int", "double"))} AS bad_number,
            CASE WHEN {text_col} IS NULL OR length({text_col}) <= 4 THEN 'short'
                WHEN len(pieces) < 17 THEN 'few_fields'
                WHEN bad_time IS NOT NULL THEN 'bad_time'
                WHEN bad_number IS NOT NULL THEN 'bad_number'
                ELSE 'accepted' END AS verdict
        FROM (SELECT *, {parsed_fields}
            FROM (SELECT *, string_split({text_col}, ',') AS pieces FROM {table}))"""


def _format_field(name: str, data_type: str) -> str:
    if data_type == "timestamp_ntz":
        return f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
    if data_type != "double":
        return f"{name}::VARCHAR"
    candidates = f"[printf('%.' || digits || 'E', {name}) FOR digits IN range(1, 17)]"
    shortest = (
        f"[text FOR text IN {candidates} IF try_cast(text AS DOUBLE) = {name}][1]"
    )
    # Avoid `isnan`: DuckDB would evaluate it from Parquet statistics, which exclude NaN.
    return rf"""CASE WHEN {name}::VARCHAR LIKE '%nan' THEN 'NaN'
        WHEN {name}::VARCHAR LIKE '%inf' THEN replace({name}::VARCHAR, 'inf', 'Infinity')
        WHEN {name} = 0 OR (abs({name}) >= 0.001 AND abs({name}) < 1e7) THEN {name}::VARCHAR
        ELSE regexp_replace({shortest}, 'E\+?(-?)0*', 'E\1') END"""


RIDE_LINE = " || ',' || ".join(
    _format_field(name, data_type) for name, data_type in RIDE_FIELDS.items()
)

GRID_RIDES = grid_rides("FROM rides")
LINE_RIDES = (
    f"FROM ({validate_lines('ride_lines', 'line_text')}) WHERE verdict = 'accepted'"
)
VALIDATED_MESSAGES = validate_lines("ride_messages", "msg_value")
MESSAGE_RIDES = f"""SELECT *, row_number() OVER (ORDER BY msg_partition, msg_offset) AS ride_seq
    FROM ({VALIDATED_MESSAGES}) WHERE verdict = 'accepted'"""
MESSAGE_GRID_RIDES = grid_rides(MESSAGE_RIDES)

RIDE_VERDICTS = f"""SELECT *, CASE
        WHEN ({VALID_TIMES}) IS NOT TRUE THEN 'bad_time'
        WHEN ({is_within_grid(least=1)}) IS NOT TRUE THEN 'bad_place'
        WHEN {DURATION} NOT BETWEEN 1 AND 10800 THEN 'bad_duration'
        WHEN (trip_distance > 0 AND trip_distance <= 100) IS NOT TRUE THEN 'bad_distance'
        WHEN (fare_amount > 0 AND fare_amount <= 300 AND tip_amount BETWEEN 0 AND 300)
            IS NOT TRUE THEN 'bad_amount'
        WHEN ride_seq > min(ride_seq) OVER (PARTITION BY {FIELDS}) THEN 'repeat'
        ELSE 'kept' END AS verdict
    FROM ({with_cells("FROM rides")})"""
CURATED_RIDES = f"FROM ({RIDE_VERDICTS}) WHERE verdict = 'kept'"


def _leading_columns(group_cols: Sequence[str]) -> str:
    return "".join(f"{name}, " for name in group_cols)


def top_ten(source_sql: str, group_cols: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    return f"""SELECT row_number() OVER ({partition_clause} ORDER BY {order_by})::INT AS rank, *
        FROM ({source_sql}) QUALIFY rank <= 10"""


def route_totals(rides_sql: str, group_cols: Sequence[str] = ()) -> str:
    return f"""SELECT {_leading_columns(group_cols)} route, count(*) AS total,
            arg_min(pickup_latitude, ride_seq) AS plat,
            arg_min(pickup_longitude, ride_seq) AS plng,
            arg_min(dropoff_latitude, ride_seq) AS dlat,
            arg_min(dropoff_longitude, ride_seq) AS dlng
        FROM ({rides_sql}) GROUP BY ALL"""


def start_areas(rides_sql: str, group_cols: Sequence[str] = ()) -> str:
    return f"""SELECT {_leading_columns(group_cols)} start_cell_id AS area, count(*) AS pickups,
            arg_min(pickup_latitude, ride_seq) AS lat, arg_min(pickup_longitude, ride_seq) AS lng,
            {quantile(PROFIT)} AS medianprofit
        FROM ({rides_sql}) GROUP BY ALL"""


def end_areas(rides_sql: str, group_cols: Sequence[str] = ()) -> str:
    return f"""SELECT {_leading_columns(group_cols)} end_cell_id AS area, count(*) AS dropoffs
        FROM ({rides_sql}) GROUP BY ALL"""


def profitability(rides_sql: str, group_cols: Sequence[str] = ()) -> str:
    return f"""WITH counted AS ({rides_sql})
        SELECT {_leading_columns(group_cols)} area, lat, lng, dropoffs - pickups AS ntaxis, medianprofit,
            medianprofit / nullif(ntaxis, 0) AS profitability
        FROM ({start_areas("FROM counted", group_cols)})
        JOIN ({end_areas("FROM counted", group_cols)}) USING ({_leading_columns(group_cols)} area)"""


def top_routes(rides_sql: str, group_cols: Sequence[str] = ()) -> str:
    return top_ten(route_totals(rides_sql, group_cols), group_cols, "total DESC, route")


def top_areas(rides_sql: str, group_cols: Sequence[str] = ()) -> str:
    return top_ten(
        profitability(rides_sql, group_cols),
        group_cols,
        "profitability DESC NULLS LAST, area",
    )


def combined_rankings(rides_sql: str, group_cols: Sequence[str]) -> str:
    return f"""WITH ranked_rides AS ({rides_sql})
        SELECT {_leading_columns(group_cols)} 'routes' AS ranking, rank, route AS label, total::DOUBLE AS score
        FROM ({top_routes("FROM ranked_rides", group_cols)})
        UNION ALL
        SELECT {_leading_columns(group_cols)} 'areas', rank, area, profitability
        FROM ({top_areas("FROM ranked_rides", group_cols)})"""


def with_window_end(ranked_sql: str) -> str:
    return f"SELECT window_start, {WINDOW_END}, * EXCLUDE (window_start) FROM ({ranked_sql})"

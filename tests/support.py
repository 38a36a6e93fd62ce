"""Test data builders and assertion helpers."""

import gzip
import json
import math
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cabgrid.schema import RIDE_FIELDS
from cabgrid.session import build_session
from cabgrid.sources.tables import TABLE_SCHEMAS, table_path
from cabgrid.sources.topics import FolderTopic
from cabgrid.streaming.consumer import Consumer

NOON = datetime(2025, 6, 5, 12)
NAN = float("nan")
INFINITY = float("inf")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

# Disable AQE coalescing so even tiny shuffles keep multiple partitions, as on a cluster.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Jobs on small inputs finish long before full JIT optimization would pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a Spark session in a time zone with DST, which must not affect any result."""
    spark = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample {scale}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def centre(cell: tuple[int, int]) -> tuple[float, float]:
    """Return the latitude and longitude of a grid cell's centre."""
    x, y = cell
    lat = 41.474937 - math.degrees((y - 0.5) * 500 / 6_371_000)
    lng_scale = math.sqrt(
        math.cos(math.radians(41.474937)) * math.cos(math.radians(lat))
    )
    lng = -74.913585 + math.degrees((x - 0.5) * 500 / 6_371_000) / lng_scale
    return round(lat, 6), round(lng, 6)


def make_ride(
    start: tuple[int, int] = (150, 160),
    end: tuple[int, int] = (152, 161),
    dropoff: datetime = NOON,
    secs: float = 600,
    **overrides: object,
) -> dict:
    """Build a synthetic trip report with plausible defaults."""
    (pickup_lat, pickup_lng), (dropoff_lat, dropoff_lng) = centre(start), centre(end)
    return {
        "medallion": "TAXI1",
        "hack_license": "LICENSE1",
        "pickup_datetime": dropoff - timedelta(seconds=secs),
        "dropoff_datetime": dropoff,
        "trip_time_in_secs": int(secs),
        "trip_distance": 1.5,
        "pickup_longitude": pickup_lng,
        "pickup_latitude": pickup_lat,
        "dropoff_longitude": dropoff_lng,
        "dropoff_latitude": dropoff_lat,
        "payment_type": "CRD",
        "fare_amount": 8.0,
        "surcharge": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 11.0,
    } | overrides


def line(report: dict) -> str:
    csv_literals = {"None": "", "nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    values = (str(report[name]) for name in RIDE_FIELDS)
    return ",".join(csv_literals.get(value, value) for value in values)


def add_ride_seq(rides: Iterable[dict]) -> list[dict]:
    return [
        {"ride_seq": 10 * index} | report for index, report in enumerate(rides, start=1)
    ]


def make_line_rows(
    texts: Iterable[str], file_name: str = "trips.csv.gz", first: int = 1
) -> list[dict]:
    return [
        {"line_id": line_id, "file_name": file_name, "line_text": text}
        for line_id, text in enumerate(texts, start=first)
    ]


def make_message(
    offset: int, report: dict | str | None, partition: int = 0, **overrides: object
) -> dict:
    value = line(report) if isinstance(report, dict) else report
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "msg_time": at(seconds=offset),
        "msg_key": value and value[:4],
        "msg_value": value,
    } | overrides


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table].split(","))
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def publish_to_topic(
    spark: SparkSession, path: Path, messages: Sequence[dict]
) -> FolderTopic:
    """Publish messages to the topic at `path` and return the topic."""
    topic = FolderTopic(spark, str(path))
    topic.publish(make_df(spark, "ride_messages", messages))
    return topic


def consume_batches(consumer: Consumer, *batches: Sequence[dict]) -> Consumer:
    """Consume each list of messages as one batch, restarting the consumer between batches."""
    for messages in batches:
        consumer.run(
            publish_to_topic(consumer.spark, Path(consumer.path, "topic"), messages)
        )
    return consumer


def read_map_payloads(maps_dir: Path) -> dict:
    """Read the current map payloads as a front end would, keyed by name."""

    def reject_constant(constant: str):
        raise AssertionError(f"{constant} is not JSON")

    current_dir = (
        maps_dir / json.loads((maps_dir / "current.json").read_text())["folder"]
    )
    files = current_dir.glob("*.json")
    return {
        file.stem: json.loads(file.read_text(), parse_constant=reject_constant)
        for file in files
    }


def write_gzip(path: Path, texts: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{text}\n" for text in texts).encode()))


def write_data(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def connect(data_dir: str):
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = table_path(data_dir, table)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE TABLE {table} AS FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).sql(query).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row} of {len(actual_rows)} rows, wanted {expected_row} of {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `actual` has the same columns, types and rows as DuckDB returns for `query`."""
    connection = connect(data_dir)
    duckdb_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    expected_dtypes = [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(actual, connection.sql(query).fetchall())

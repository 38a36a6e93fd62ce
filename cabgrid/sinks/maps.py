"""Sinks for the map front end: a live payload per map, and time-lapse frames."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    get,
    inline,
    posexplode,
    sort_array,
    to_json,
    transform,
    when,
)

from cabgrid.files import Folder
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators.places import AREAS, ROUTES
from cabgrid.operators.top import TOP_N
from cabgrid.session import empty_dataframe

# Map name for each ranking.
MAP_NAMES = {ROUTES: "FreqRoutes", AREAS: "ProfitAreas"}

POINTER_FILE = "current.json"
# Triple buffering keeps the previous payloads intact for slow readers during a refresh.
NEXT_BUFFER = {"a": "b", "b": "c", "c": "a"}

ITEM_FIELDS = (
    "slot int, label string, lat double, lng double, to_lat double, to_lng double"
)
PAYLOAD_SCHEMA = (
    f"map_name string, window_end timestamp_ntz, items array<struct<{ITEM_FIELDS}>>"
)
SLOT_SCHEMA = (
    "map_name string, slot int, window_end timestamp_ntz, label string, "
    "lat double, lng double, to_lat double, to_lng double"
)
FRAME_SCHEMA = "window_end timestamp_ntz, lines array<array<array<double>>>, markers array<array<double>>"


def route_lines(routes: DataFrame) -> DataFrame:
    """Convert ranked routes to lines from pickup to drop-off, with a zero-based `slot`."""
    return routes.select(
        (col("rank") - 1).alias("slot"),
        col("route").alias("label"),
        col("plat").alias("lat"),
        col("plng").alias("lng"),
        col("dlat").alias("to_lat"),
        col("dlng").alias("to_lng"),
    )


def area_markers(areas: DataFrame) -> DataFrame:
    """Convert ranked areas to markers, with a zero-based `slot`."""
    slot = (col("rank") - 1).alias("slot")
    return areas.select(slot, col("area").alias("label"), "lat", "lng")


class LiveMaps:
    """One JSON payload per map, in the subfolder that the file `current.json` names.

    A refresh overwrites the payloads of another subfolder and then replaces that one file. A front
    end that polls it thus always gets two payloads of the same window, whatever fails and when.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def _current(self) -> str | None:
        if not self._folder.exists(POINTER_FILE):
            return None
        return json.loads(self._folder.read_text(POINTER_FILE))["folder"]

    def show(self, window_end: str, places: DataFrame) -> None:
        """Atomically replace both payloads with one window's ranked routes and areas."""
        is_route = col("ranking") == ROUTES
        item = make_struct(
            slot=col("rank") - 1,
            label=col("label"),
            lat=col("plat"),
            lng=col("plng"),
            to_lat=when(is_route, col("dlat")),
            to_lng=when(is_route, col("dlng")),
        )
        top_places = places.orderBy("rank").limit(TOP_N * len(MAP_NAMES))
        # Spark serializes NaN as a string, which keeps the payload valid JSON.
        rows = top_places.select("ranking", to_json(item).alias("item")).collect()
        buffer = NEXT_BUFFER.get(self._current(), "a")
        payload_folder = Folder(self._spark, f"{self._folder.path}/{buffer}")
        for ranking, name in MAP_NAMES.items():
            items = [json.loads(row.item) for row in rows if row.ranking == ranking]
            payload = {"map_name": name, "window_end": window_end, "items": items}
            payload_folder.write_text(f"{name}.json", json.dumps(payload) + "\n")
        self._folder.write_text(
            POINTER_FILE, json.dumps({"folder": buffer, "window_end": window_end})
        )

    def read(self) -> DataFrame:
        """Read the current payloads as one row per map and slot."""
        reader = self._spark.read.schema(PAYLOAD_SCHEMA)
        payloads = (
            reader.json(f"{self._folder.path}/{current_buffer}", mode="FAILFAST")
            if (current_buffer := self._current())
            else empty_dataframe(self._spark, PAYLOAD_SCHEMA)
        )
        return payloads.select("map_name", "window_end", inline("items")).select(
            "map_name", "slot", "window_end", "label", "lat", "lng", "to_lat", "to_lng"
        )


def _collect_in_rank_order(ranking: str, shape: Column) -> Column:
    ranked = when(col("ranking") == ranking, make_struct(rank=col("rank"), shape=shape))
    return sort_array(collect_list(ranked))["shape"]


def write_frames(places: DataFrame, path: str) -> None:
    """Write one JSON line of ranked routes and areas per `window_end`, partitioned by day."""
    pickup = array("plat", "plng")
    dropoff = array("dlat", "dlng")
    frames = places.groupBy("window_end").agg(
        _collect_in_rank_order(ROUTES, array(pickup, dropoff)).alias("lines"),
        _collect_in_rank_order(AREAS, pickup).alias("markers"),
    )
    (
        frames.withColumn("day", col("window_end").cast("date"))
        .hint("rebalance", "day")
        .sortWithinPartitions("day", "window_end")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("day")
        .json(path)
    )


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).json(path, mode="FAILFAST")


def explode_frame_items(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per line or marker."""
    marker_shapes = transform("markers", lambda point: array(point))
    maps = explode_structs(
        make_struct(map_name=MAP_NAMES[ROUTES], shapes=col("lines")),
        make_struct(map_name=MAP_NAMES[AREAS], shapes=marker_shapes),
    )
    start = get("points", 0)
    end = get("points", 1)
    return (
        frames.select("window_end", maps)
        .select("window_end", "map_name", posexplode("shapes").alias("slot", "points"))
        .withColumns(
            {"lat": start[0], "lng": start[1], "to_lat": end[0], "to_lng": end[1]}
        )
        .drop("points")
    )

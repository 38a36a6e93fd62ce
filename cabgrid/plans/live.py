"""Jobs that replay the recorded topic through a streaming consumer and return its result.

The recording is published in batches of offset ranges while the consumer is running. The consumer
stores its tables and checkpoints in `output`. Rerunning a job with the same `output` processes
only new messages.
"""

from collections.abc import Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabgrid.functions.clock import HOUR, from_seconds, timestamp_literal, to_seconds
from cabgrid.operators.areas import MEDIAN_ACCURACY
from cabgrid.operators.places import AREAS, ROUTES
from cabgrid.operators.replay import with_delivery_batch
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.session import new_scratch_path, working_tables
from cabgrid.sinks.maps import SLOT_SCHEMA
from cabgrid.sinks.tables import BatchLog
from cabgrid.sources.tables import read_messages, read_rides
from cabgrid.sources.topics import (
    MESSAGE_ID_COLUMNS,
    FolderTopic,
    StartingOffsets,
    offset_range_id,
    open_topic,
    filter_unpublished,
)
from cabgrid.streaming.areas import AreaMedians, DemandSurges
from cabgrid.streaming.arrivals import MAX_OUT_OF_ORDER_SECS, RoutesByArrival
from cabgrid.streaming.closing import WindowFinalizingConsumer
from cabgrid.streaming.consumer import REFRESH_SECS, Consumer
from cabgrid.streaming.fare_check import FareCheck
from cabgrid.streaming.final_rankings import FinalRankings
from cabgrid.streaming.fleet import LastPositions, QuickTurnarounds, Shifts
from cabgrid.streaming.heavy_routes import HeavyRoutes
from cabgrid.streaming.lateness import ALLOWED_LATENESS_SECS, LateRides
from cabgrid.streaming.rankings import LiveRankings, MapRefresher
from cabgrid.streaming.recorders import MessageRecorder, PartitionPositions, TripArchive

ATTACH_AT = "2025-06-06 00:00:00"


def _resolve_consumer_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "consumer")


def _get_consumer_topic(consumer: Consumer) -> FolderTopic:
    return FolderTopic(consumer.spark, f"{consumer.path}/topic")


def _consume_deliveries(
    consumer: Consumer,
    deliveries: Iterable[int],
    quarantine: bool,
    interval_secs: float = 0,
) -> DataFrame:
    with consumer.following(
        _get_consumer_topic(consumer), "earliest", interval_secs, quarantine
    ) as refresh:
        for _ in deliveries:
            refresh()
    return consumer.result()


def _replay_recording(
    data_dir: str,
    consumer: Consumer,
    quarantine: bool = False,
    interval_secs: float = 0,
) -> DataFrame:
    messages = read_messages(consumer.spark, data_dir)
    batch_id = offset_range_id(messages)
    if isinstance(consumer, WindowFinalizingConsumer):
        consumer.expect(messages, batch_id)
    deliveries = _get_consumer_topic(consumer).deliveries(messages, batch_id)
    return _consume_deliveries(consumer, deliveries, quarantine, interval_secs)


def _publish_all(topic: FolderTopic, messages: DataFrame) -> None:
    list(topic.deliveries(messages, lit(0)))


def stream_freq_routes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = HALF_HOURS,
) -> DataFrame:
    """Compute the ten most frequent routes per sliding window from raw messages."""
    consumer = LiveRankings(
        spark, _resolve_consumer_path(spark, output), windows, [ROUTES]
    )
    _replay_recording(data_dir, consumer, quarantine=True)
    return windows.with_bounds(consumer.top_routes())


def stream_profit_areas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = HALF_HOURS,
) -> DataFrame:
    """Compute the ten most profitable areas per sliding window from raw messages."""
    consumer = LiveRankings(
        spark, _resolve_consumer_path(spark, output), windows, [AREAS]
    )
    _replay_recording(data_dir, consumer, quarantine=True)
    return windows.with_bounds(consumer.top_areas())


def serve_live_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval_secs: float = REFRESH_SECS,
) -> DataFrame:
    """Keep both maps updated with the latest complete window and return the final payloads."""
    consumer = MapRefresher(spark, _resolve_consumer_path(spark, output))
    _replay_recording(data_dir, consumer, quarantine=True, interval_secs=interval_secs)
    return consumer.maps.read()


@working_tables()
def follow_live_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    attach_at: str = ATTACH_AT,
    delivery_secs: int = 6 * HOUR,
    interval_secs: float = REFRESH_SECS,
) -> DataFrame:
    """Return per-batch map snapshots from a long-running consumer that subscribes at `attach_at`.

    The consumer skips the existing backlog. Later messages are published while it runs, in batches
    with a `cutoff` every `delivery_secs`. The payloads are saved to `map_records` after each batch.
    """
    consumer = MapRefresher(spark, _resolve_consumer_path(spark, output))
    schema = f"cutoff timestamp_ntz, {SLOT_SCHEMA}"
    snapshots = BatchLog(spark, f"{consumer.path}/map_records", schema)

    def write_snapshot(batch_id: int) -> None:
        cutoff = from_seconds(
            to_seconds(timestamp_literal(attach_at)) + batch_id * delivery_secs
        )
        snapshots.add(consumer.maps.read().withColumn("cutoff", cutoff), batch_id)

    topic = _get_consumer_topic(consumer)
    messages = with_delivery_batch(
        read_messages(spark, data_dir), attach_at, delivery_secs
    )
    published = messages.join(topic.published_ids(), MESSAGE_ID_COLUMNS, "left_semi")
    last_published_batch_id = published.agg(F.max("delivery")).first()[0]
    _publish_all(topic, messages.filter("delivery = 0"))
    with consumer.following(topic, "latest", interval_secs) as refresh:
        if last_published_batch_id:
            write_snapshot(last_published_batch_id)
        for batch_id in topic.deliveries(
            messages.filter("delivery > 0"), col("delivery")
        ):
            refresh()
            write_snapshot(batch_id)
    return snapshots.read()


def stream_refresh_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval_secs: float = REFRESH_SECS,
) -> DataFrame:
    """Return metrics per map refresh: messages read and rejected, latest drop-off and duration."""
    consumer = MapRefresher(spark, _resolve_consumer_path(spark, output))
    _replay_recording(data_dir, consumer, interval_secs=interval_secs)
    return consumer.refreshes.read()


def stream_restart_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a consumer mid-stream, resume from its checkpoint and return both rankings."""
    output = _resolve_consumer_path(spark, output)
    messages = read_messages(spark, data_dir)
    first_run = LiveRankings(spark, output)
    second_run = LiveRankings(spark, output)
    deliveries = _get_consumer_topic(first_run).deliveries(
        messages, offset_range_id(messages)
    )
    _consume_deliveries(first_run, islice(deliveries, 1), quarantine=True)
    return _consume_deliveries(second_run, deliveries, quarantine=True)


def stream_late_rides(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness_secs: int = ALLOWED_LATENESS_SECS,
) -> DataFrame:
    """Return the late rides that a per-partition watermark would drop."""
    return _replay_recording(
        data_dir, LateRides(spark, _resolve_consumer_path(spark, output), lateness_secs)
    )


def stream_rankings_on_time(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lateness_secs: int = ALLOWED_LATENESS_SECS,
) -> DataFrame:
    """Rank routes and areas, excluding late rides and writing each finalized window once."""
    return _replay_recording(
        data_dir,
        FinalRankings(spark, _resolve_consumer_path(spark, output), lateness_secs),
    )


def stream_routes_by_arrival(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    disorder_secs: int = MAX_OUT_OF_ORDER_SECS,
) -> DataFrame:
    """Return the top routes per half-hour window, using publish time rather than event time."""
    return _replay_recording(
        data_dir,
        RoutesByArrival(
            spark, _resolve_consumer_path(spark, output), HALF_HOURS, disorder_secs
        ),
    )


def stream_area_median_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    accuracy: int = MEDIAN_ACCURACY,
) -> DataFrame:
    """Compute the approximate median profit per area and sliding window in bounded memory."""
    return _replay_recording(
        data_dir, AreaMedians(spark, _resolve_consumer_path(spark, output), accuracy)
    )


def stream_demand_surges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find areas and hours where live pickups far exceed the historical baseline for that hour."""
    consumer = DemandSurges(spark, _resolve_consumer_path(spark, output))
    consumer.learn(read_rides(spark, data_dir))
    return _replay_recording(data_dir, consumer)


def stream_fare_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score live fares with a tariff fitted on the archive; flag any above twice the prediction."""
    consumer = FareCheck(spark, _resolve_consumer_path(spark, output))
    consumer.learn(read_rides(spark, data_dir))
    return _replay_recording(data_dir, consumer)


def stream_heavy_routes_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the topic's all-time heavy-hitter routes without keeping a counter per route."""
    return _replay_recording(
        data_dir, HeavyRoutes(spark, _resolve_consumer_path(spark, output))
    )


def stream_last_positions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the location and time of each taxi's latest drop-off."""
    return _replay_recording(
        data_dir, LastPositions(spark, _resolve_consumer_path(spark, output))
    )


def stream_driver_shifts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize rides into shifts per licence, with ride counts and earnings."""
    return _replay_recording(
        data_dir, Shifts(spark, _resolve_consumer_path(spark, output))
    )


def stream_quick_turnarounds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the drop-offs followed by a new pickup within 15 minutes, per area and hour."""
    return _replay_recording(
        data_dir, QuickTurnarounds(spark, _resolve_consumer_path(spark, output))
    )


def stream_archive_rides(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the topic's messages into a typed table, keeping the latest record for each trip."""
    return _replay_recording(
        data_dir,
        TripArchive(spark, _resolve_consumer_path(spark, output)),
        quarantine=True,
    )


@working_tables()
def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    attach_at: str = ATTACH_AT,
    start: StartingOffsets = "latest",
) -> DataFrame:
    """Summarize the offsets read per partition by a consumer that first subscribes at `attach_at`.

    The initial backlog ends at each partition's last message published before that time. The
    remaining messages arrive while the consumer is stopped and are read after it restarts.
    """
    messages = with_delivery_batch(read_messages(spark, data_dir), attach_at, HOUR)
    consumer = PartitionPositions(spark, _resolve_consumer_path(spark, output))
    topic = _get_consumer_topic(consumer)
    for predicate in ("delivery = 0", "delivery > 0"):
        _publish_all(topic, messages.filter(predicate))
        consumer.run(topic, start, quarantine=False)
    return consumer.result()


def broker_publish_subscribe(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    address: str | None = None,
) -> DataFrame:
    """Subscribe at the latest offsets, publish the recording and return the consumed messages.

    `address` is `kafka://servers/name` for a broker. If omitted, a folder-backed topic is used.
    """
    consumer = MessageRecorder(spark, _resolve_consumer_path(spark, output))
    topic = open_topic(spark, address) if address else _get_consumer_topic(consumer)
    consumer.run(topic, "latest", quarantine=False)
    topic.publish(filter_unpublished(read_messages(spark, data_dir), topic))
    return consumer.run(topic, "latest", quarantine=False).result()

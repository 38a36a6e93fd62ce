"""Tests for folder topics and for Kafka topic logic that does not require a broker."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cabgrid.plans import live, live_sql
from cabgrid.sources import topics
from cabgrid.sources.tables import read_messages
from cabgrid.streaming.arrivals import RoutesByArrival
from cabgrid.streaming.recorders import MessageRecorder
from tests.support import (
    assert_same_rows,
    at,
    publish_to_topic,
    make_df,
    make_message,
    make_ride,
    fetch_sql_rows,
)


def collect_consumed_offsets(consumer) -> list[int]:
    return sorted(row.msg_offset for row in consumer.result().collect())


def test_latest_offset_skips_backlog_only_on_first_subscription(spark, tmp_path):
    topic = topics.FolderTopic(spark, f"{tmp_path}/topic")
    backlog_df = make_df(
        spark,
        "ride_messages",
        [make_message(offset, make_ride()) for offset in range(8)],
    )
    assert list(topic.deliveries(backlog_df, col("msg_offset"))) == list(range(8))
    consumer = MessageRecorder(spark, f"{tmp_path}/consumer").run(topic, "latest")
    assert consumer.refreshes.read().isEmpty()
    for offset in (8, 9, 10):
        publish_to_topic(spark, tmp_path / "topic", [make_message(offset, None)])
    assert collect_consumed_offsets(consumer.run(topic, "latest")) == [8, 9, 10]
    other_consumer = MessageRecorder(spark, f"{tmp_path}/other")
    assert collect_consumed_offsets(other_consumer.run(topic, "earliest")) == list(
        range(11)
    )


def test_subscriber_receives_each_message_unchanged_exactly_once(spark, odd, tmp_path):
    for _ in range(2):
        received_df = live.broker_publish_subscribe(spark, odd, str(tmp_path))
        assert_same_rows(received_df, read_messages(spark, odd))


@pytest.mark.parametrize("files", [1, 20])
def test_batching_is_lossless_and_independent_of_file_count(
    spark, odd, tmp_path, files
):
    messages = pq.read_table(f"{odd}/ride_messages.parquet")
    messages_dir = tmp_path / "ride_messages.parquet"
    messages_dir.mkdir()
    for part in range(files):
        pq.write_table(messages[part::files], messages_dir / f"part-{part}.parquet")
    ranked_df = live.stream_routes_by_arrival(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(ranked_df, fetch_sql_rows(odd, live_sql.STREAM_ROUTES_BY_ARRIVAL))
    consumer = RoutesByArrival(spark, f"{tmp_path}/out")
    assert consumer.refreshes.read().count() == topics.MIN_BATCHES
    assert (
        consumer.left_out.read().isEmpty()
        and not consumer.final.read(up_to=1).isEmpty()
    )


def test_offset_range_ids_are_monotonic_and_scale_with_message_count(spark):
    messages = [
        make_message(offset * step, None, step)
        for offset in range(100)
        for step in (1, 1000)
    ]
    messages_df = make_df(spark, "ride_messages", messages)
    range_ids = [
        row[0]
        for row in messages_df.select(topics.offset_range_id(messages_df, 20)).collect()
    ]
    assert range_ids == [range_id for range_id in range(10) for _ in range(20)]


def test_subscribe_rejects_non_topic_directory(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="is no topic"):
        topics.FolderTopic(spark, odd).subscribe(str(tmp_path))


def test_messages_round_trip_through_kafka_records(spark):
    messages = [
        make_message(7, make_ride(medallion="出租车🚕x")),
        make_message(9, None),
    ]
    messages_df = make_df(spark, "ride_messages", messages)
    records_df = topics.to_kafka_records(messages_df)
    assert dict(records_df.dtypes) == {
        "key": "binary",
        "value": "binary",
        "headers": "array<struct<key:string,value:binary>>",
    }
    assert_same_rows(topics.extract_publisher_ids(records_df), [(0, 7), (0, 9)])

    broker_metadata = {
        "offset": lit(0).cast("bigint"),
        "partition": lit(3),
        "timestamp": lit("2025-06-05 12:00:00.125Z").cast("timestamp"),
    }
    received_df = topics.from_kafka_records(records_df.withColumns(broker_metadata))
    assert received_df.dtypes == messages_df.dtypes
    expected = [
        (0, 3, at(seconds=0.125), row["msg_key"], row["msg_value"]) for row in messages
    ]
    assert_same_rows(received_df, expected)


def test_open_topic_resolves_kafka_urls_and_folder_paths(spark, tmp_path):
    # The broker addresses are placeholders and are never contacted.
    topic = topics.open_topic(
        spark, "kafka://one.invalid:9092,two.invalid:9092/rides/maps"
    )
    assert topic.source_options("latest").items() >= {
        ("kafka.bootstrap.servers", "one.invalid:9092,two.invalid:9092"),
        ("subscribe", "rides"),
        ("groupIdPrefix", "maps"),
        ("startingOffsets", "latest"),
    }
    assert isinstance(topics.open_topic(spark, str(tmp_path)), topics.FolderTopic)
    with pytest.raises(ValueError):
        topics.open_topic(spark, "kafka://one.invalid:9092")

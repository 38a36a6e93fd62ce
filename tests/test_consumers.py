"""Tests for streaming consumers under crashes, restarts and late messages."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cabgrid.files import Folder
from cabgrid.operators.parsing import validate_lines, rejected
from cabgrid.operators.windows import HALF_HOURS, Windows
from cabgrid.plans import live, live_sql
from cabgrid.sources.tables import read_messages, read_rides
from cabgrid.sources.topics import FolderTopic, offset_range_id
from cabgrid.streaming.areas import DemandSurges
from cabgrid.streaming.arrivals import RoutesByArrival
from cabgrid.streaming.fare_check import FareCheck
from cabgrid.streaming.final_rankings import FinalRankings
from cabgrid.streaming.fleet import LastPositions, QuickTurnarounds, Shifts
from cabgrid.streaming.heavy_routes import HeavyRoutes
from cabgrid.streaming.lateness import LateRides
from cabgrid.streaming.rankings import LiveRankings, MapRefresher
from cabgrid.streaming.recorders import MessageRecorder, PartitionPositions, TripArchive
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    at,
    publish_to_topic,
    consume_batches,
    make_message,
    make_ride,
    read_map_payloads,
    fetch_sql_rows,
    write_data,
)

CRASH_MESSAGE = "crashed for the test"

# Maps each consumer to the reference SQL or job that gives its expected result for a full recording.
CONSUMERS = {
    LiveRankings: live_sql.STREAM_RESTART_RESUME,
    FinalRankings: live_sql.STREAM_RANKINGS_ON_TIME,
    RoutesByArrival: live_sql.STREAM_ROUTES_BY_ARRIVAL,
    LateRides: live_sql.STREAM_LATE_RIDES,
    LastPositions: live_sql.STREAM_LAST_POSITIONS,
    Shifts: live_sql.STREAM_DRIVER_SHIFTS,
    QuickTurnarounds: live_sql.STREAM_QUICK_TURNAROUNDS,
    TripArchive: live_sql.STREAM_ARCHIVE_RIDES,
    DemandSurges: live_sql.STREAM_DEMAND_SURGES,
    FareCheck: live.stream_fare_check,
    HeavyRoutes: live.stream_heavy_routes_approx,
}


def crash_after_storing(consumer, failing_batch_id: int):
    """Patch a consumer to fail after writing a batch, before Spark commits it to the checkpoint."""
    write_batch = consumer.write_batch

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise OSError(CRASH_MESSAGE)

    consumer.write_batch = write_and_crash
    return consumer


def crash_and_restart(
    spark, data_dir, base_dir: str, consumer_cls, inject_failure
) -> None:
    """Consume one batch, fail the second via `inject_failure`, then restart and check the result."""
    messages_df = read_messages(spark, data_dir)
    topic = FolderTopic(spark, f"{base_dir}/topic")
    batch_col = offset_range_id(messages_df)

    def create_consumer():
        consumer = consumer_cls(spark, base_dir)
        if hasattr(consumer, "learn"):
            consumer.learn(read_rides(spark, data_dir))
        if hasattr(consumer, "expect"):
            consumer.expect(messages_df, batch_col)
        return consumer

    deliveries = topic.deliveries(messages_df, batch_col)
    next(deliveries)
    consumer = create_consumer().run(topic, quarantine=False)
    assert list(deliveries)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match=CRASH_MESSAGE
    ):
        inject_failure(consumer, patch)
        consumer.run(topic, quarantine=False)
    result_df = create_consumer().run(topic, quarantine=False).result()
    expected = CONSUMERS[consumer_cls]
    if isinstance(expected, str):
        assert_matches_sql(result_df, data_dir, expected)
    else:
        assert_same_rows(result_df, expected(spark, data_dir))


def count_rows_written(table_path: Path, version: int) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in table_path.glob(f"v{version}-*/*/*.parquet")
    )


def read_final_scores(consumer):
    return HALF_HOURS.with_start(consumer.final.read()).select("window_start", "score")


def expected_noon_scores(score: float) -> list[tuple]:
    return [(at(minute), score) for minute in range(-25, 5, 5)]


@pytest.mark.parametrize("kind", CONSUMERS, ids=lambda kind: kind.__name__)
def test_batch_replayed_after_crash_is_counted_once(spark, odd, tmp_path, kind):
    base_dir = f"{tmp_path}/with a space"
    crash_and_restart(
        spark, odd, base_dir, kind, lambda consumer, _: crash_after_storing(consumer, 1)
    )


@pytest.mark.parametrize(
    ("kind", "last_table"),
    [
        (LiveRankings, "standings"),
        (FinalRankings, "open_tallies"),
        (QuickTurnarounds, "events"),
    ],
)
def test_recovers_from_crash_between_table_commits(
    spark, odd, tmp_path, kind, last_table
):
    original_rename = Folder.rename

    def failing_rename(folder, name, new_name):
        if folder.path.endswith(last_table):
            raise OSError(CRASH_MESSAGE)
        original_rename(folder, name, new_name)

    crash_and_restart(
        spark,
        odd,
        str(tmp_path),
        kind,
        lambda _, patch: patch.setattr(Folder, "rename", failing_rename),
    )


def test_restart_rejects_settings_incompatible_with_saved_state(spark, tmp_path):
    consume_batches(LiveRankings(spark, str(tmp_path)), [])
    for incompatible in (
        LiveRankings(spark, str(tmp_path), Windows(30, 5)),
        Shifts(spark, str(tmp_path)),
    ):
        with pytest.raises(ValueError, match="holds the progress of LiveRankings"):
            consume_batches(incompatible, [])


@pytest.mark.parametrize("kind", [MessageRecorder, PartitionPositions])
def test_quarantines_invalid_messages_and_reads_each_message_once(
    spark, odd, tmp_path, kind
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    messages_df = read_messages(spark, odd)
    for _ in topic.deliveries(messages_df, offset_range_id(messages_df)):
        kind(spark, str(tmp_path)).run(topic)
    consumer = kind(spark, str(tmp_path)).run(topic)
    invalid_df = rejected(validate_lines(messages_df, "msg_value"))
    assert_same_rows(consumer.quarantine.read(), invalid_df)
    refreshes = consumer.refreshes.read().collect()
    assert sorted(row.refresh for row in refreshes) == [0, 1, 2]
    assert sum(row.messages for row in refreshes) == messages_df.count()
    assert sum(row.rejected for row in refreshes) == invalid_df.count() > 0


def test_refreshes_follow_trigger_interval_and_log_metrics(spark, odd, tmp_path):
    rows = live.stream_refresh_metrics(
        spark, odd, str(tmp_path), interval_secs=6
    ).collect()
    assert (
        len(rows) > 1
        and sum(row.messages for row in rows) == read_messages(spark, odd).count()
    )
    assert all(
        row.in_time == (0 < row.duration_ms <= 6000) and row.newest_dropoff
        for row in rows
    )
    trigger_slots = sorted(
        file.stat().st_mtime // 6 for file in tmp_path.glob("progress/*/offsets/[0-9]")
    )
    assert len(set(trigger_slots)) == len(rows)


def test_running_consumer_processes_messages_as_they_arrive(spark, tmp_path):
    topic = publish_to_topic(spark, tmp_path / "topic", [make_message(1, make_ride())])
    consumer = PartitionPositions(spark, f"{tmp_path}/consumer")
    pending_batches = [[make_message(2, None)]]

    def publish_pending_and_check_done() -> bool:
        refresh_count = consumer.refreshes.read().count()
        if refresh_count and pending_batches:
            publish_to_topic(spark, tmp_path / "topic", pending_batches.pop())
        return refresh_count == 2

    consumer.run(
        topic, until=publish_pending_and_check_done, interval_secs=0.5, quarantine=False
    )
    assert_same_rows(consumer.result(), [(0, 1, 2, 2, 1)])


def test_live_snapshots_reflect_messages_delivered_by_each_cutoff(spark, tmp_path):
    def make_timed_message(offset: int, minute: int, partition: int = 0) -> dict:
        record = make_ride((offset, 5), (offset, 5), at(minute // 20))
        return make_message(offset, record, partition, msg_time=at(minute))

    backlog = [make_timed_message(1, 10), make_timed_message(2, -1)]
    deliveries = {
        60: [
            make_timed_message(3, 0),
            make_timed_message(4, 130),
            make_timed_message(5, 59),
        ],
        240: [make_timed_message(6, 180), make_timed_message(1, 200, 1)],
    }
    data_dir = write_data(
        tmp_path / "data", ride_messages=sum(deliveries.values(), backlog)
    )
    expected, delivered_messages = [], []
    for minute, messages in deliveries.items():
        delivered_messages += messages
        snapshot_dir = write_data(
            tmp_path / f"until{minute}", ride_messages=delivered_messages
        )
        expected += [
            (at(minute), *row)
            for row in fetch_sql_rows(snapshot_dir, live_sql.SERVE_LIVE_MAPS)
        ]
    assert Counter(row[0] for row in expected) == {at(60): 4, at(240): 8}
    for _ in range(2):
        snapshots_df = live.follow_live_topic(
            spark, data_dir, f"{tmp_path}/out", str(at(0)), 3600, 0.2
        )
        assert_same_rows(snapshots_df, expected)
    assert MapRefresher(spark, f"{tmp_path}/out").refreshes.read().count() == len(
        deliveries
    )


def test_maps_update_atomically_and_never_revert_to_older_window(spark, tmp_path):
    first_batch = [
        make_message(1, make_ride(pickup_longitude=NAN)),
        make_message(2, make_ride(dropoff=at(7))),
    ]
    consumer = consume_batches(MapRefresher(spark, str(tmp_path)), first_batch)
    before = read_map_payloads(tmp_path / "maps")
    assert [item["label"] for item in before["FreqRoutes"]["items"]] == [
        "0.160;152.161"
    ]
    assert before["ProfitAreas"]["items"] == []

    late_batch = [
        make_message(3, make_ride((5, 5), (5, 5), at(-20))),
        make_message(4, make_ride(dropoff=at(-600))),
    ]
    topic = publish_to_topic(spark, tmp_path / "topic", late_batch)
    original_rename = Folder.rename
    for failing_file in ("FreqRoutes.json", "ProfitAreas.json", "current.json"):

        def failing_rename(folder, name, new_name, failing_file=failing_file):
            if new_name == failing_file:
                raise OSError(CRASH_MESSAGE)
            original_rename(folder, name, new_name)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Folder, "rename", failing_rename)
            consumer.run(topic)
        assert read_map_payloads(tmp_path / "maps") == before

    consumer.run(topic)
    after = read_map_payloads(tmp_path / "maps")
    assert {payload["window_end"] for payload in after.values()} == {at(5).isoformat()}
    assert [item["label"] for item in after["FreqRoutes"]["items"]] == [
        "0.160;152.161",
        "5.5;5.5",
    ]
    assert [item["label"] for item in after["ProfitAreas"]["items"]] == ["5.5"]


def test_late_message_is_counted_and_rewrites_only_nearby_hours(spark, tmp_path):
    full_day_batch = [
        make_message(n, make_ride(dropoff=at(5 * n - 720))) for n in range(288)
    ]
    late_message = make_message(999, make_ride(dropoff=at(60)))
    consumer = consume_batches(
        LiveRankings(spark, str(tmp_path)), full_day_batch, [late_message]
    )
    updated_windows_df = consumer.result().filter("score = 7").select("window_start")
    assert_same_rows(updated_windows_df, [(at(minute),) for minute in range(35, 65, 5)])
    assert [
        count_rows_written(tmp_path / "standings", version) for version in (0, 1)
    ] == [293, 24]
    assert count_rows_written(tmp_path / "tallies", 1) == 3 * 24


def test_window_is_finalized_only_after_slowest_partition_passes_it(spark, tmp_path):
    leading_message = make_message(2, make_ride(dropoff=at(600)))
    consumer = FinalRankings(spark, str(tmp_path))
    consume_batches(
        consumer,
        [
            make_message(1, make_ride()),
            leading_message,
            make_message(1, make_ride(), partition=1),
        ],
    )
    assert read_final_scores(consumer).isEmpty() and consumer.holding_partition() == 1

    late_message = make_message(3, make_ride())
    consume_batches(
        consumer,
        [
            late_message,
            make_message(2, make_ride(), 1),
            make_message(3, make_ride(dropoff=at(600)), 1),
        ],
    )
    assert_same_rows(read_final_scores(consumer), expected_noon_scores(3.0))
    assert consumer.open_tallies.read().select("pane").distinct().count() == 1
    assert_same_rows(
        consumer.left_out.read().select("msg_offset", "reason"), [(3, "late")]
    )


def test_watermark_ignores_invalid_and_idle_partitions_and_late_data_is_recorded(
    spark, tmp_path
):
    next_day_message = make_message(2, make_ride(dropoff=at(1500)), msg_time=at(1500))
    first_batch = [
        make_message(1, make_ride()),
        next_day_message,
        make_message(1, "junk", 1),
        make_message(1, make_ride(), 2),
    ]
    consumer = consume_batches(
        FinalRankings(spark, str(tmp_path)),
        first_batch,
        [make_message(2, make_ride(), 2)],
    )
    assert_same_rows(read_final_scores(consumer), expected_noon_scores(2.0))
    assert_same_rows(
        consumer.left_out.read().select("msg_partition", "reason"), [(2, "closed")]
    )


def test_arrival_time_window_waits_for_lagging_partition_and_is_written_once(
    spark, tmp_path
):
    def make_arrival(offset: int, minute: int, partition: int) -> dict:
        return make_message(
            offset, make_ride(dropoff_datetime=""), partition, msg_time=at(minute)
        )

    consumer = consume_batches(
        RoutesByArrival(spark, str(tmp_path)),
        [make_arrival(1, 0, 0), make_arrival(2, 45, 0), make_arrival(1, 0, 1)],
        [make_arrival(2, 1, 1), make_arrival(3, 45, 1)],
        [make_arrival(4, 2, 1)],
    )
    assert_same_rows(read_final_scores(consumer), expected_noon_scores(3.0))
    assert consumer.result().count() == 12
    assert_same_rows(
        consumer.left_out.read().select("msg_offset", "reason"), [(4, "closed")]
    )


def test_allowed_lateness_of_ten_minutes_is_inclusive(spark, tmp_path):
    lag_secs = (0, 600, 601)
    first_message, *delayed_messages = (
        make_message(n, make_ride(dropoff=at(seconds=-secs)))
        for n, secs in enumerate(lag_secs)
    )
    other_partition_message = make_message(9, make_ride(dropoff=at(-999)), partition=1)
    consumer = consume_batches(
        LateRides(spark, str(tmp_path)),
        [first_message],
        [*delayed_messages, other_partition_message],
    )
    assert_same_rows(consumer.result(), [(0, 2, at(seconds=-601), at(0), 601)])
    assert consumer.timely.read().count() == 3


def test_late_ride_merges_shifts_across_midnight_without_rewriting_others(
    spark, tmp_path
):
    first, middle, last = (
        make_message(n, make_ride(dropoff=at(660 + 120 * n))) for n in range(3)
    )
    later_messages = [
        make_message(10 + day, make_ride(dropoff=at(1440 * day))) for day in range(1, 6)
    ]
    consumer = consume_batches(
        Shifts(spark, str(tmp_path)), [first, last, *later_messages]
    )
    assert consumer.result().count() == 7
    shifts_df = consume_batches(consumer, [middle]).result()
    assert_same_rows(
        shifts_df.filter("rides > 1"),
        [("LICENSE1", at(660), at(900), at(650), 3, 30.0)],
    )
    assert shifts_df.count() == 6 and count_rows_written(tmp_path / "shifts", 1) == 1


def test_out_of_order_pickups_count_one_turnaround_per_dropoff(spark, tmp_path):
    pickups = [
        make_message(n, make_ride((9, 9), (8, 8), at(25 - n), secs=600)) for n in (0, 1)
    ]
    consumer = QuickTurnarounds(spark, str(tmp_path))
    counts_df = consume_batches(
        consumer, pickups[:1], [make_message(5, make_ride()), pickups[1]]
    ).result()
    assert_same_rows(counts_df, [("152.161", at(0), 1, 1), ("8.8", at(0), 2, 0)])


def test_late_ride_rewrites_only_turnaround_events_in_its_hour(spark, tmp_path):
    hourly_messages = [
        make_message(hour, make_ride(dropoff=at(60 * hour + 40))) for hour in range(10)
    ]
    consume_batches(
        QuickTurnarounds(spark, str(tmp_path)),
        hourly_messages,
        [make_message(99, make_ride(dropoff=at(40)))],
    )
    assert [count_rows_written(tmp_path / "events", version) for version in (0, 1)] == [
        30,
        3,
    ]

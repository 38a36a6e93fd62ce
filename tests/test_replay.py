"""Tests for replay time compression, scheduling and publishing. Malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from cabgrid.operators import replay
from cabgrid.operators.parsing import accepted, validate_lines
from cabgrid.sources.topics import FolderTopic
from cabgrid.sources.trip_files import read_trip_files
from cabgrid.streaming.publisher import publish_lines
from tests.support import (
    make_line_rows,
    assert_same_rows,
    at,
    make_df,
    line,
    make_ride,
    write_gzip,
)


def make_lines_df(spark, lines):
    return make_df(spark, "ride_lines", make_line_rows(lines))


def make_lines_with_dropoffs(*seconds: int) -> list[str]:
    return [line(make_ride(dropoff=at(seconds=second))) for second in seconds]


def test_timestamps_are_scaled_relative_to_anchor_and_rounded_down(spark, tmp_path):
    lines = [
        "not a ride",
        *make_lines_with_dropoffs(0, 119, -1),
        line(make_ride(medallion="ab", secs=1200)),
    ]
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publish_lines(make_lines_df(spark, lines), topic, str(tmp_path), speed=60)
    assert_same_rows(
        topic.read().select("msg_offset", "msg_key", "msg_value"),
        [
            (3, "TAXI", *make_lines_with_dropoffs(1)),
            (4, "TAXI", *make_lines_with_dropoffs(-1)),
            (
                5,
                "ab",
                line(make_ride(medallion="ab", secs=610, trip_time_in_secs=1200)),
            ),
        ],
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/malformed_lines")
    assert_same_rows(
        quarantined_df, [(1, "trips.csv.gz", "not a ride", "few_fields", None)]
    )


def test_keep_anchor_publishes_anchor_ride(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publish_lines(
        make_lines_df(spark, make_lines_with_dropoffs(0, 200)),
        topic,
        str(tmp_path),
        keep_anchor=True,
    )
    assert_same_rows(
        topic.read().select("msg_time"), [(at(seconds=0),), (at(seconds=2),)]
    )


def test_find_anchor_skips_any_number_of_malformed_lines(spark):
    malformed_lines = ["not a ride"] * (2 * replay.ANCHOR_SEARCH_LINE_IDS)
    assert replay.find_anchor(make_lines_df(spark, malformed_lines)) is None
    assert (
        replay.find_anchor(
            make_lines_df(spark, malformed_lines + make_lines_with_dropoffs(5, 0))
        ).line_id
        == len(malformed_lines) + 1
    )


def test_malformed_lines_are_quarantined_even_without_valid_rides(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publish_lines(make_lines_df(spark, ["not a ride", ""]), topic, str(tmp_path))
    assert topic.read().count() == 0
    assert spark.read.parquet(f"{tmp_path}/malformed_lines").count() == 1


def test_late_ride_has_zero_delay_and_next_delay_is_relative_to_it(spark, many_tasks):
    rides_df = accepted(
        validate_lines(
            make_lines_df(spark, make_lines_with_dropoffs(0, 61, 1, 121)), "line_text"
        )
    )
    schedule_df = replay.schedule(rides_df, speed=60).drop("dropoff_datetime")
    assert_same_rows(
        schedule_df, [(2, 0, 1016, 1016), (3, 1, 0, 1016), (4, 2, 2000, 3016)]
    )


def test_schedule_rejects_zero_speed(spark):
    with pytest.raises(ValueError, match="speed"):
        replay.schedule(make_lines_df(spark, []), speed=0)


def test_publisher_resumes_after_failure_in_order_without_duplicates(
    spark, tmp_path, monkeypatch
):
    lines_df = make_lines_df(spark, make_lines_with_dropoffs(*range(200)))
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    publish_lines(lines_df.filter("line_id <= 50"), topic, str(tmp_path))

    def simulate_failure(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderTopic, "_release", simulate_failure)
        publish_lines(lines_df, topic, str(tmp_path))
    assert topic.read().count() == 49

    publish_lines(lines_df, topic, str(tmp_path))
    publish_lines(lines_df, topic, str(tmp_path))
    files = sorted(tmp_path.glob("topic/publication-*/*.parquet"))
    offsets = [
        offset
        for file in files
        for offset in pq.read_table(file)["msg_offset"].to_pylist()
    ]
    assert offsets == list(range(2, 201))


def test_out_of_order_files_are_published_once_using_original_anchor(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    initial_files = {"a1.gz": (0, 60), "b1.gz": (120,)}
    late_files = {"a0.gz": (600,), "a2.gz": (180, 240)}
    for batch in (initial_files, late_files, {}):
        for name, seconds in batch.items():
            write_gzip(tmp_path / "in" / name, make_lines_with_dropoffs(*seconds))
        publish_lines(
            read_trip_files(spark, f"{tmp_path}/in"), topic, str(tmp_path), speed=60
        )
    published = [row.msg_value for row in topic.read().orderBy("msg_offset").collect()]
    assert published == make_lines_with_dropoffs(1, 2, 10, 3, 4)


def test_line_ids_are_ordered_by_file_name_and_line_number(spark, tmp_path):
    contents = {
        "b 100%+.gz": [f"b{n}" for n in range(500)],
        "a.gz": ["a0", "", "é"],
        "c.gz": ["c"],
    }
    for name, lines in contents.items():
        write_gzip(tmp_path / name, lines)
    ordered_lines = [
        (name, text) for name in sorted(contents) for text in contents[name]
    ]
    expected = [(line_id, *row) for line_id, row in enumerate(ordered_lines)]
    assert_same_rows(read_trip_files(spark, str(tmp_path)), expected)

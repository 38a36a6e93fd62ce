"""Jobs that replay the trip lines, by default at 60x speed (one minute per second)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, max_by

from cabgrid.operators import replay
from cabgrid.operators.parsing import accepted, validate_lines
from cabgrid.operators.replay import MINUTE_PER_SECOND
from cabgrid.operators.windows import Windows
from cabgrid.schema import RIDE_FIELDS
from cabgrid.session import new_scratch_path
from cabgrid.sources.tables import read_lines
from cabgrid.sources.topics import FolderTopic
from cabgrid.streaming.publisher import publish_lines
from cabgrid.streaming.rankings import MapRefresher

# Equivalent to a 30-minute window with a 5-minute slide at 60x replay speed.
COMPRESSED_WINDOWS = Windows(length=30, slide=5)


def _publish(
    spark: SparkSession, data_dir: str, output: str, speed: int
) -> FolderTopic:
    topic = FolderTopic(spark, f"{output}/topic")
    publish_lines(read_lines(spark, data_dir), topic, output, speed)
    return topic


def replay_compressed(
    spark: SparkSession, data_dir: str, speed: int = MINUTE_PER_SECOND
) -> DataFrame:
    """Return the replay's parsed rides with timestamps compressed relative to the first ride."""
    lines = read_lines(spark, data_dir)
    rides = accepted(validate_lines(lines, "line_text")).select("line_id", *RIDE_FIELDS)
    return replay.compress_time(rides, replay.find_anchor(lines), speed)


def replay_schedule(
    spark: SparkSession, data_dir: str, speed: int = MINUTE_PER_SECOND
) -> DataFrame:
    """Return the sequence number, preceding delay and scheduled send time of each message."""
    lines = read_lines(spark, data_dir).drop("file_name")
    return replay.schedule(accepted(validate_lines(lines, "line_text")), speed)


def replay_progress(
    spark: SparkSession, data_dir: str, speed: int = MINUTE_PER_SECOND
) -> DataFrame:
    """Return the message count, running total and event time reached for each replay second
    with messages. Shows the throughput that a topic must sustain."""
    return (
        replay_schedule(spark, data_dir, speed)
        .groupBy(floor(col("due_ms") / 1000).alias("replay_second"))
        .agg(
            count("*").alias("messages"),
            (F.max("send_no") + 1).alias("messages_so_far"),
            max_by("dropoff_datetime", "send_no").alias("last_dropoff"),
        )
    )


def replay_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    speed: int = MINUTE_PER_SECOND,
) -> DataFrame:
    """Publish the trip lines to a folder-backed topic and return all messages in the topic."""
    topic = _publish(
        spark, data_dir, output or new_scratch_path(spark, "replay"), speed
    )
    return topic.read().select(
        col("msg_offset").alias("line_id"), "msg_key", "msg_value"
    )


def replay_to_rankings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    speed: int = MINUTE_PER_SECOND,
    windows: Windows = COMPRESSED_WINDOWS,
) -> DataFrame:
    """Run the publisher and consumer end to end, write both maps and return per-window rankings."""
    output = output or new_scratch_path(spark, "replay")
    topic = _publish(spark, data_dir, output, speed)
    return MapRefresher(spark, f"{output}/consumer", windows).run(topic).result()

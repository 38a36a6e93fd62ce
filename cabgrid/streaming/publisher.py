"""Publish trip lines to a topic as an accelerated replay."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cabgrid.files import Folder
from cabgrid.operators import replay
from cabgrid.operators.parsing import validate_lines, split_valid_and_malformed
from cabgrid.session import broadcast_if_small, materialize, working_tables
from cabgrid.sinks.tables import write_table
from cabgrid.sinks.versioned import VersionedTable
from cabgrid.sources.topics import Topic, filter_unpublished

# Wide enough to hold the difference of any two line IDs without overflow.
WIDE_DECIMAL_TYPE = "decimal(24, 0)"
LINE_RANGE_SCHEMA = f"file_name string, first_place {WIDE_DECIMAL_TYPE}, last_place {WIDE_DECIMAL_TYPE}, base {WIDE_DECIMAL_TYPE}"


def _with_stable_line_ids(lines: DataFrame, range_table: VersionedTable) -> DataFrame:
    """Assign each line a `line_id` that stays stable across runs.

    A line is identified by its file name and its offset from that file's first line. `range_table`
    stores the offset ranges that already have IDs, computed as `base` plus the offset. New ranges
    keep their IDs if these exceed all assigned IDs, and are shifted past them otherwise.
    """
    line_id = col("line_id").cast(WIDE_DECIMAL_TYPE)
    existing_ranges = range_table.read()
    bounds = F.min(line_id).alias("first_id"), (F.max(line_id) - F.min(line_id)).alias(
        "last_place"
    )
    file_bounds = materialize(lines.groupBy("file_name").agg(*bounds))
    next_offsets = existing_ranges.groupBy("file_name").agg(
        (F.max("last_place") + 1).alias("first_place")
    )
    new_ranges = (
        file_bounds.join(next_offsets, "file_name", "left")
        .fillna(0)
        .filter("first_place <= last_place")
    )
    if (
        min_new_id := new_ranges.agg(expr("min(first_id + first_place)")).first()[0]
    ) is not None:
        next_free_id = existing_ranges.agg(expr("max(base + last_place) + 1")).first()[
            0
        ]
        shift = 0 if next_free_id is None else max(next_free_id - min_new_id, 0)
        shifted_ranges = new_ranges.withColumn("base", col("first_id") + shift)
        all_ranges = existing_ranges.union(
            shifted_ranges.select(range_table.columns)
        ).to(existing_ranges.schema)
        range_table.replace(all_ranges, range_table.version + 1)

    range_lookup = materialize(
        range_table.read().join(
            file_bounds.select("file_name", "first_id"), "file_name"
        )
    )
    offset = line_id - col("first_id")
    return (
        lines.join(broadcast_if_small(range_lookup), "file_name")
        .filter(offset.between(col("first_place"), col("last_place")))
        .select(
            (col("base") + offset).cast("bigint").alias("line_id"),
            "file_name",
            "line_text",
        )
    )


def _get_or_create_anchor(lines: DataFrame, output: Folder) -> replay.Anchor | None:
    if output.exists("anchor.json"):
        return replay.Anchor(**json.loads(output.read_text("anchor.json")))
    if anchor := replay.find_anchor(lines):
        output.write_text("anchor.json", json.dumps(anchor._asdict()))
    return anchor


@working_tables()
def publish_lines(
    lines: DataFrame,
    topic: Topic,
    output: str,
    speed: int = replay.DEFAULT_SPEED,
    keep_anchor: bool = False,
) -> None:
    """Publish valid lines as keyed messages, with event time compressed by a factor of `speed`.

    Malformed lines are written to the `malformed_lines` table under `output`. A rerun with the same
    `output` reuses the first run's time anchor and publishes only lines missing from the topic.
    Files may be appended to, deleted or added under any name between runs.
    """
    spark = lines.sparkSession
    lines = _with_stable_line_ids(
        lines, VersionedTable(spark, f"{output}/line_ids", LINE_RANGE_SCHEMA)
    )
    anchor = _get_or_create_anchor(lines, Folder(spark, output))
    validated = replay.compress_time(
        validate_lines(lines, "line_text"), anchor, speed, keep_anchor
    )
    messages, malformed = split_valid_and_malformed(validated, replay.build_message())
    write_table(malformed, f"{output}/malformed_lines")
    topic.publish(filter_unpublished(messages, topic))

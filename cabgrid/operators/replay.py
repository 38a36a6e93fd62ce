"""Replay trip lines faster than real time.

The first accepted line is the *anchor*: it is the origin for time compression and is not published.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    try_add,
)

from cabgrid.functions.clock import from_seconds, timestamp_literal, to_seconds
from cabgrid.functions.text import format_ride_line
from cabgrid.functions.values import make_struct
from cabgrid.operators.parsing import accepted, validate_lines
from cabgrid.operators.sequences import previous, scan_blocks, sum_before, with_blocks
from cabgrid.session import broadcast_if_small, materialize, tidy

# The default speedup over real time, the speedup that replays one minute per second, and the
# length of the medallion prefix used as the message key.
DEFAULT_SPEED = 100
MINUTE_PER_SECOND = 60
KEY_CHARS = 4

TOPIC_PARTITIONS = 12
ANCHOR_SEARCH_LINE_IDS = 1024


class Anchor(NamedTuple):
    line_id: int
    pickup_secs: int
    dropoff_secs: int


def _check_speed(speed: int) -> None:
    if speed < 1:
        raise ValueError(f"the speed must be at least 1, not {speed}")


def find_anchor(lines: DataFrame) -> Anchor | None:
    """Find the first accepted line, parsing all lines only if the leading ones are all rejected."""
    first_id = lines.agg(F.min("line_id")).first()[0]
    if first_id is None:
        return None
    head = lines.filter(
        col("line_id") <= try_add(lit(first_id), lit(ANCHOR_SEARCH_LINE_IDS))
    )
    anchor_key = struct(
        "line_id", to_seconds("pickup_datetime"), to_seconds("dropoff_datetime")
    )
    for candidates in (head, lines):
        first = (
            accepted(validate_lines(candidates, "line_text"))
            .agg(F.min(anchor_key))
            .first()[0]
        )
        if first is not None:
            return Anchor(*first)
    return None


def compress_time(
    rides: DataFrame, anchor: Anchor | None, speed: int, keep_anchor: bool = False
) -> DataFrame:
    """Divide pickup and drop-off time offsets from the anchor by `speed`, flooring to seconds.

    Metered time and distance are unchanged. With no anchor, there are no rides to adjust.
    """
    _check_speed(speed)
    if anchor is None:
        return rides

    def scale_timestamp(time_col: str, origin_secs: int) -> Column:
        return from_seconds(
            origin_secs + floor((to_seconds(time_col) - origin_secs) / speed)
        )

    to_publish = (
        rides if keep_anchor else rides.filter(col("line_id") != anchor.line_id)
    )
    return to_publish.withColumns(
        {
            "pickup_datetime": scale_timestamp("pickup_datetime", anchor.pickup_secs),
            "dropoff_datetime": scale_timestamp(
                "dropoff_datetime", anchor.dropoff_secs
            ),
        }
    )


def build_message(num_partitions: int = TOPIC_PARTITIONS) -> Column:
    """Build a keyed message with the ride's line ID as offset and drop-off time as timestamp."""
    key = substring("medallion", 1, KEY_CHARS)
    return make_struct(
        msg_offset=col("line_id"),
        msg_partition=pmod(F.hash(key), lit(num_partitions)),
        msg_time=col("dropoff_datetime"),
        msg_key=key,
        msg_value=format_ride_line(),
    )


@tidy
def schedule(rides: DataFrame, speed: int) -> DataFrame:
    """Compute the send schedule (`send_no`, `delay_ms`, `due_ms`) for rides after the anchor.

    The delay is the compressed time since the previous line's drop-off, or 0 for a late ride.
    """
    _check_speed(speed)
    order_cols = ["line_id"]
    lines = with_blocks(
        materialize(rides.select("line_id", "dropoff_datetime")), [], order_cols
    )
    gap_secs = to_seconds("dropoff_datetime") - to_seconds("previous_dropoff")
    delays = (
        scan_blocks(
            lines, [], order_cols, previous_dropoff=previous("dropoff_datetime")
        )
        .filter(col("previous_dropoff").isNotNull())
        .withColumn("delay_ms", greatest(floor(gap_secs * 1000 / speed), lit(0)))
    )
    scans = {"send_no": sum_before(lit(1)), "waited_ms": sum_before("delay_ms")}
    return scan_blocks(delays, [], order_cols, **scans).select(
        "line_id",
        "send_no",
        "dropoff_datetime",
        "delay_ms",
        (col("waited_ms") + col("delay_ms")).alias("due_ms"),
    )


def with_delivery_batch(
    messages: DataFrame, first_cutoff: str, step_secs: int
) -> DataFrame:
    """Add `delivery`, the index of the first cutoff by which a recorded message must be published.

    Cutoff 0 is at `first_cutoff`, and another follows every `step_secs`. To preserve partition
    order, a message is also due if a later one in its partition has a `msg_time` before the cutoff.
    """
    elapsed_secs = to_seconds("msg_time") - to_seconds(timestamp_literal(first_cutoff))
    cutoff = greatest(floor(elapsed_secs / step_secs) + 1, lit(0)).alias("cutoff")
    end_offsets = materialize(
        messages.groupBy("msg_partition", cutoff)
        .agg(F.max("msg_offset").alias("offset"))
        .groupBy("msg_partition")
        .agg(collect_list(struct("cutoff", "offset")).alias("ends"))
    )
    eligible_batches = F.filter(
        "ends", lambda batch: batch["offset"] >= col("msg_offset")
    )
    return messages.join(broadcast_if_small(end_offsets), "msg_partition").select(
        *messages.columns, array_min(eligible_batches["cutoff"]).alias("delivery")
    )

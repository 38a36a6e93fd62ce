"""Build chains of rides that one vehicle could serve back to back.

Rides that end, or start, in the same cell and second are interchangeable, so matching works on
counts per such *slot*. Space and time are partitioned into tiles that are matched independently,
each with a bounded number of slots regardless of ride volume. A candidate link may cross a tile
boundary, so unmatched rides are retried on shifted tiles. Each of the three axes separates a
link's endpoints in at most one of the four shifts, so the final matching is maximal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    struct,
    when,
)

from cabgrid.functions.clock import to_seconds
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.operators.sequences import scan, sum_before
from cabgrid.session import (
    IterationCheckpointer,
    materialize,
    ship_modules_with_tasks,
    working_tables,
)

NUM_TILE_SHIFTS = 4
SLOT_COLUMNS = ["x", "y", "second", "is_pickup"]

# A run is `rides` consecutive rides in a slot, starting at index `first`. A matched drop-off run
# also stores the slot and start index of the pickups that follow it.
RUN_COLUMNS = [*SLOT_COLUMNS, "first", "rides"]
SUCCESSOR_COLUMNS = ["next_x", "next_y", "next_second", "next_first"]
MAX_MATCHED_RUN = 50_000

JUMPS_PER_STATE = 3


@dataclass(frozen=True)
class HandoverRule:
    """Limits on the wait time and the per-axis cell distance between consecutive rides."""

    min_secs: int = 60
    max_secs: int = 900
    max_cells: int = 1

    @property
    def tile_cells(self) -> int:
        """Tile offset per shift, in cells."""
        return 4 * max(self.max_cells, 1)

    @property
    def tile_secs(self) -> int:
        """Tile offset per shift, in seconds."""
        return self.max_secs - self.min_secs + 1


def _cumulative_clamp(lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return a running value clamped to each pair of bounds in turn, lower bound first.

    Two clamps compose into one, so a prefix scan needs only a logarithmic number of passes.
    """
    lows, step = np.minimum(lows, highs), 1
    while (lows[step:] < highs[step:]).any():
        lows[step:], highs[step:] = [
            np.clip(bounds[:-step], lows[step:], highs[step:])
            for bounds in (lows, highs)
        ]
        step *= 2
    return lows


def _match_fifo(
    available_at: np.ndarray,
    vehicle_counts: np.ndarray,
    pickup_at: np.ndarray,
    pickup_counts: np.ndarray,
    wait: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match pickups to vehicles in FIFO order, skipping vehicles idle for longer than `wait`.

    Both sets of runs must be sorted by time. Returns the vehicle run index, pickup run index and
    ride count of each match.
    """
    # Vehicles are indexed sequentially; each pickup run is assigned a range of these indices.
    vehicle_offsets = np.append(0, np.cumsum(vehicle_counts))
    cum_demand = np.cumsum(pickup_counts)
    num_expired = vehicle_offsets[available_at.searchsorted(pickup_at - wait)]
    num_arrived = vehicle_offsets[available_at.searchsorted(pickup_at, "right")]
    ends = (
        _cumulative_clamp(
            num_expired - cum_demand + pickup_counts, num_arrived - cum_demand
        )
        + cum_demand
    )
    starts = np.maximum(np.append(0, ends[:-1]), num_expired)
    chunk_starts = np.arange(0, ends[-1], MAX_MATCHED_RUN)
    splits = np.unique(np.concatenate([vehicle_offsets, starts, ends, chunk_starts]))
    pickup_idx = np.minimum(ends.searchsorted(splits[:-1], "right"), len(ends) - 1)
    is_matched = (starts[pickup_idx] <= splits[:-1]) & (splits[:-1] < ends[pickup_idx])
    return (
        vehicle_offsets.searchsorted(splits[:-1][is_matched], "right") - 1,
        pickup_idx[is_matched],
        np.diff(splits)[is_matched],
    )


def _consume_runs(
    run_starts: np.ndarray,
    run_lengths: np.ndarray,
    run_idx: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Remove rides from the front of runs in place and return each removed range's start index.

    `run_idx` must be sorted and may contain duplicates.
    """
    offsets = np.cumsum(counts) - counts
    range_starts = (
        run_starts[run_idx] + offsets - offsets[run_idx.searchsorted(run_idx)]
    )
    np.add.at(run_starts, run_idx, counts)
    np.subtract.at(run_lengths, run_idx, counts)
    return range_starts


def _match_runs(columns: np.ndarray, rule: HandoverRule) -> Iterator[pa.RecordBatch]:
    """Match the runs of complete tiles, vectorized across cells, nearest neighbours first.

    `columns` holds `RUN_COLUMNS` followed by the tile columns, sorted by tile, cell and second.
    Yields the matched runs, then the unmatched remainder.
    """
    x, y, second, is_pickup, run_starts, run_lengths = columns[: len(RUN_COLUMNS)]
    wait = rule.max_secs - rule.min_secs
    cell_deltas = range(-rule.max_cells, rule.max_cells + 1)
    # Encode tile, cell and time as one key, spaced so that no wait spans two cells or tiles.
    is_tile_start = np.append(True, np.diff(columns[len(RUN_COLUMNS) :]).any(axis=0))
    tile_idx = np.cumsum(is_tile_start) - 1
    cell_span = 4 * NUM_TILE_SHIFTS * rule.tile_cells
    time_span = 4 * NUM_TILE_SHIFTS * rule.tile_secs
    offsets = columns[:3] - columns[:3, is_tile_start][:, tile_idx]
    keys = (
        (tile_idx * cell_span + offsets[0]) * cell_span + offsets[1]
    ) * time_span + offsets[2]
    for dx, dy in sorted(
        product(cell_deltas, cell_deltas),
        key=lambda delta: abs(delta[0]) + abs(delta[1]),
    ):
        dropoff_idx, pickup_idx = (
            ((is_pickup == flag) & (run_lengths > 0)).nonzero()[0] for flag in (0, 1)
        )
        if len(pickup_idx):
            pickup_keys = keys[pickup_idx] + (dx * cell_span + dy) * time_span
            dropoff_pos, pickup_pos, counts = _match_fifo(
                keys[dropoff_idx],
                run_lengths[dropoff_idx],
                pickup_keys,
                run_lengths[pickup_idx],
                wait,
            )
            dropoff_idx = dropoff_idx[dropoff_pos]
            pickup_idx = pickup_idx[pickup_pos]
            matched_runs = [
                *columns[: len(SLOT_COLUMNS), dropoff_idx],
                _consume_runs(run_starts, run_lengths, dropoff_idx, counts),
                counts,
            ]
            successors = [
                x[pickup_idx],
                y[pickup_idx],
                second[pickup_idx],
                _consume_runs(run_starts, run_lengths, pickup_idx, counts),
            ]
            yield pa.record_batch(
                matched_runs + successors, [*RUN_COLUMNS, *SUCCESSOR_COLUMNS]
            )
    unmatched_runs = columns[: len(RUN_COLUMNS), run_lengths > 0]
    null_successors = [pa.nulls(unmatched_runs.shape[1], pa.int64())] * len(
        SUCCESSOR_COLUMNS
    )
    yield pa.record_batch(
        [*unmatched_runs, *null_successors], [*RUN_COLUMNS, *SUCCESSOR_COLUMNS]
    )


def _match_tiles(runs: DataFrame, rule: HandoverRule, shift: int) -> DataFrame:
    steps = {"x": rule.tile_cells, "y": rule.tile_cells, "second": rule.tile_secs}
    tile_columns = {
        f"tile_{axis}": floor((col(axis) + shift * step) / (NUM_TILE_SHIFTS * step))
        for axis, step in steps.items()
    }

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((len(RUN_COLUMNS) + len(steps), 0), np.int64)
        for batch in batches:
            buffer = np.hstack([buffer, [column.to_numpy() for column in batch]])
            # Keep the last tile buffered, as it may continue in the next batch.
            last_tile_start = (
                (buffer[len(RUN_COLUMNS) :] != buffer[len(RUN_COLUMNS) :, -1:])
                .any(axis=0)
                .sum()
            )
            if last_tile_start:
                yield from _match_runs(buffer[:, :last_tile_start], rule)
            buffer = buffer[:, last_tile_start:]
        if buffer.size:
            yield from _match_runs(buffer, rule)

    return (
        runs.select(RUN_COLUMNS)
        .withColumns(tile_columns)
        .repartition(*tile_columns)
        .sortWithinPartitions(*tile_columns, "x", "y", "second")
        .mapInArrow(
            match_partition,
            ", ".join(f"{name} bigint" for name in (*RUN_COLUMNS, *SUCCESSOR_COLUMNS)),
        )
    )


def _ride_events(rides: DataFrame, rule: HandoverRule) -> DataFrame:
    """Explode rides into pickup and drop-off events, delaying drop-offs by the minimum wait."""
    available_at = to_seconds("dropoff_datetime") + rule.min_secs
    pickup_at = to_seconds("pickup_datetime")
    events = explode_structs(
        make_struct(
            x=col("end_cell_x"), y=col("end_cell_y"), second=available_at, is_pickup=0
        ),
        make_struct(
            x=col("start_cell_x"), y=col("start_cell_y"), second=pickup_at, is_pickup=1
        ),
    )
    return rides.select("ride_seq", events)


def link_rides(rides: DataFrame, rule: HandoverRule) -> DataFrame:
    """Return each ride's `previous_ride_seq` and `next_ride_seq` in its chain, null if none."""
    ship_modules_with_tasks(__name__)
    events = materialize(_ride_events(rides, rule))
    runs = events.groupBy(SLOT_COLUMNS).agg(
        lit(0).alias("first"), count("*").alias("rides")
    )
    matched = []
    for shift in range(NUM_TILE_SHIFTS):
        results = materialize(_match_tiles(runs, rule, shift))
        matched.append(results.filter(col("next_first").isNotNull()))
        runs = results.filter(col("next_first").isNull())

    # A handover is keyed by the slot and index of its drop-off. Join that key onto the pickups,
    # then group by it to pair the two rides.
    run_offset = col("place")
    handovers = (
        reduce(DataFrame.union, matched)
        .withColumn("place", explode(sequence(lit(0), col("rides") - 1)))
        .select(
            *(col(f"next_{axis}").alias(axis) for axis in ("x", "y", "second")),
            lit(1).alias("is_pickup"),
            (col("next_first") + run_offset).alias("number"),
            array(*SLOT_COLUMNS, col("first") + run_offset).alias("handover"),
        )
    )
    is_pickup = col("is_pickup") == 1
    ride_seq = col("ride_seq")
    previous_seq = col("before")
    next_seq = col("after")
    return (
        scan(events, SLOT_COLUMNS, ["ride_seq"], number=sum_before(lit(1)))
        .join(handovers, [*SLOT_COLUMNS, "number"], "left")
        .groupBy(coalesce("handover", array(*SLOT_COLUMNS, "number")))
        .agg(
            F.max(when(~is_pickup, ride_seq)).alias("before"),
            F.max(when(is_pickup, ride_seq)).alias("after"),
        )
        .select(
            explode_structs(
                make_struct(ride_seq=previous_seq, previous=None, next=next_seq),
                make_struct(ride_seq=next_seq, previous=previous_seq, next=None),
            )
        )
        .filter(ride_seq.isNotNull())
        .groupBy("ride_seq")
        .agg(
            F.max("previous").alias("previous_ride_seq"),
            F.max("next").alias("next_ride_seq"),
        )
    )


def number_legs(linked_rides: DataFrame) -> DataFrame:
    """Add `chain_id` and `leg` to a materialized table of linked rides using pointer jumping.

    Each ride points to an ancestor in its chain and repeatedly advances to that ancestor's pointer,
    so the number of iterations is logarithmic in the length of the longest chain.
    """
    checkpointer = IterationCheckpointer()
    is_first = col("previous_ride_seq").isNull()
    state = linked_rides.select(
        "ride_seq",
        "next_ride_seq",
        coalesce("previous_ride_seq", "ride_seq").alias("chain_id"),
        when(is_first, 0).otherwise(1).alias("back"),
        is_first.alias("done"),
    )
    while not (pending := state.filter(~col("done"))).isEmpty():
        ancestors = state.select(
            col("ride_seq").alias("chain_id"),
            struct("chain_id", "back", "done").alias("onward"),
        )
        for _ in range(JUMPS_PER_STATE):
            pending = pending.join(ancestors, "chain_id").select(
                "ride_seq",
                "next_ride_seq",
                "onward.chain_id",
                (col("back") + col("onward.back")).alias("back"),
                "onward.done",
            )
        state = checkpointer.save(state.filter("done").unionByName(pending))
    return state.select(
        "ride_seq", "next_ride_seq", "chain_id", (col("back") + 1).alias("leg")
    )


def ride_chains(curated: DataFrame, rule: HandoverRule = HandoverRule()) -> DataFrame:
    """Return each ride's `next_ride_seq`, `chain_id` (the chain's first ride) and 1-based `leg`."""
    with working_tables() as keep:
        linked_rides = keep(link_rides(curated, rule))
    return number_legs(linked_rides)

"""Streaming tables for taxis and drivers: last positions, shifts and turnarounds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cabgrid.functions import ride
from cabgrid.functions.clock import HOUR, MINUTE, from_seconds, round_down, to_seconds
from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.session import materialize
from cabgrid.sinks.versioned import UpsertTable, VersionedTable
from cabgrid.streaming.consumer import (
    AggregatingConsumer,
    Consumer,
    latest_by,
    extract_grid_rides,
)


def _extract_licensed_rides(validated_df: DataFrame) -> DataFrame:
    return extract_grid_rides(validated_df).filter(col("hack_license") != "")


class LastPositions(AggregatingConsumer):
    """Maintains the `positions` table: the location and time of each taxi's latest drop-off."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._positions = UpsertTable(
            spark,
            f"{path}/positions",
            "medallion string, hack_license string, free_since timestamp_ntz, area string, "
            "lat double, lng double, rides bigint",
            latest_by("rides", "medallion"),
        )

    def transform(self, validated_df: DataFrame) -> DataFrame:
        position = make_struct(
            free_since=col("dropoff_datetime"),
            msg_partition=col("msg_partition"),
            msg_offset=col("msg_offset"),
            hack_license=col("hack_license"),
            area=col("end_cell_id"),
            lat=col("dropoff_latitude"),
            lng=col("dropoff_longitude"),
        )
        return (
            extract_grid_rides(validated_df)
            .groupBy("medallion")
            .agg(F.max(position).alias("last"), count("*").alias("rides"))
            .select("medallion", "last.*", "rides")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._positions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._positions.read()


def _merge_sessions(sessions: DataFrame, session_key: Column) -> DataFrame:
    return (
        sessions.withColumn("group", session_key)
        .groupBy("hack_license", "group")
        .agg(
            F.min("first_dropoff").alias("first_dropoff"),
            F.max("last_dropoff").alias("last_dropoff"),
            F.min("first_pickup").alias("first_pickup"),
            F.sum("rides").alias("rides"),
            F.sum("profit").alias("profit"),
        )
        .drop("group")
    )


class Shifts(Consumer):
    """Maintains the `shifts` table: per-license sessions of drop-offs at most `break_secs` apart.

    Spark's session windows must either drop late rides or rewrite all sessions in every batch.
    Instead, each batch is merged with only the stored shifts within the session gap, so a late ride
    can merge two shifts. Only the hourly partitions in which the affected shifts end are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, break_secs: int = 2 * HOUR):
        super().__init__(spark, path, break_secs=break_secs)
        self._break_secs = break_secs
        self._shifts = VersionedTable(
            spark,
            f"{path}/shifts",
            "hack_license string, first_dropoff timestamp_ntz, last_dropoff timestamp_ntz, "
            "first_pickup timestamp_ntz, rides bigint, profit double",
            round_down(to_seconds("last_dropoff"), HOUR),
        )

    def transform(self, validated_df: DataFrame) -> DataFrame:
        return _extract_licensed_rides(validated_df).select(
            "hack_license",
            col("dropoff_datetime").alias("first_dropoff"),
            col("dropoff_datetime").alias("last_dropoff"),
            col("pickup_datetime").alias("first_pickup"),
            lit(1).alias("rides"),
            ride.profit().alias("profit"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self._shifts.version:
            return
        # Drop-offs in the same `break_secs` bucket always share a session. Pre-aggregating by
        # bucket reduces even the busiest license to a few rows per day before sorting.
        start_secs = to_seconds("first_dropoff")
        end_secs = to_seconds("last_dropoff")
        new_sessions = materialize(
            _merge_sessions(batch_df, round_down(start_secs, self._break_secs))
        )
        merge_ranges = new_sessions.select(
            col("hack_license").alias("licence"),
            (start_secs - self._break_secs).alias("since"),
            (end_secs + self._break_secs).alias("until"),
        )
        range_start, range_end = merge_ranges.agg(
            F.min("since"), F.max("until")
        ).first()
        if range_start is None:
            return
        join_condition = col("hack_license") == col("licence")
        join_condition &= (start_secs <= col("until")) & (end_secs >= col("since"))
        candidate_hours = [
            hour for hour in self._shifts.partitions() if int(hour) + HOUR > range_start
        ]
        candidate_shifts = self._shifts.read(candidate_hours).filter(
            col("first_dropoff") <= from_seconds(lit(range_end))
        )
        matched_shifts = materialize(
            candidate_shifts.join(merge_ranges, join_condition, "left_semi")
        )
        sessions = matched_shifts.unionByName(new_sessions)
        affected_hours = self._shifts.partitions_of(sessions)
        unchanged_shifts = self._shifts.read(affected_hours).join(
            matched_shifts, ["hack_license", "first_dropoff"], "anti"
        )
        self._shifts.replace(
            unchanged_shifts.unionByName(self._joined(sessions)),
            batch_id,
            affected_hours,
        )

    def _joined(self, sessions: DataFrame) -> DataFrame:
        license_window = Window.partitionBy("hack_license").orderBy("first_dropoff")
        preceding_rows = license_window.rowsBetween(Window.unboundedPreceding, -1)
        prev_end = F.max("last_dropoff").over(preceding_rows)
        is_session_start = (
            to_seconds("first_dropoff") - to_seconds(prev_end) > self._break_secs
        )
        session_id = count_if("after_break").over(license_window)
        return _merge_sessions(
            sessions.withColumn("after_break", is_session_start), session_id
        )

    def result(self) -> DataFrame:
        return self._shifts.read()


def _merge_events(events: DataFrame) -> DataFrame:
    return events.groupBy("hack_license", "stretch", "second", "area").agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.max("last_pickup").alias("last_pickup"),
        F.min("next_pickup").alias("next_pickup"),
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("area", "hour_start").agg(
        F.sum("dropoffs").alias("dropoffs"), F.sum("rehired").alias("rehired")
    )


class QuickTurnarounds(Consumer):
    """Maintains the `turnarounds` table: drop-off counts per area and hour, and how many were
    followed within `wait_secs` by a pickup under the same license.

    Events are grouped into time buckets of `wait_secs` (the `stretch` column). Classifying a
    drop-off then needs only the license's last pickup in the same bucket and its first in the next,
    which avoids a self-join on rides. The `events` table stores these pickups along with the
    drop-offs, and each batch applies only its deltas to the counts.
    """

    def __init__(self, spark: SparkSession, path: str, wait_secs: int = 15 * MINUTE):
        super().__init__(spark, path, wait_secs=wait_secs)
        self._wait_secs = wait_secs
        self._events = UpsertTable(
            spark,
            f"{path}/events",
            "hack_license string, stretch bigint, second bigint, area string, dropoffs bigint, "
            "last_pickup bigint, next_pickup bigint",
            _merge_events,
            round_down("stretch", HOUR),
        )
        self._counts = UpsertTable(
            spark,
            f"{path}/turnarounds",
            "area string, hour_start timestamp_ntz, dropoffs bigint, rehired bigint",
            _merge_counts,
        )

    def transform(self, validated_df: DataFrame) -> DataFrame:
        wait_secs = self._wait_secs
        pickup = col("pickup")
        dropoff = col("dropoff")

        def make_event(time_secs: Column, **fields: object) -> Column:
            null_fields = dict.fromkeys(
                ("second", "area", "dropoffs", "last_pickup", "next_pickup")
            )
            return make_struct(
                stretch=round_down(time_secs, wait_secs), **(null_fields | fields)
            )

        events = explode_structs(
            make_event(dropoff, second=dropoff, area=col("end_cell_id"), dropoffs=1),
            make_event(pickup, last_pickup=pickup),
            make_event(pickup - wait_secs, next_pickup=pickup),
        )
        epoch_cols = {
            prefix: to_seconds(f"{prefix}_datetime") for prefix in ("pickup", "dropoff")
        }
        rides = (
            _extract_licensed_rides(validated_df)
            .withColumns(epoch_cols)
            .filter(dropoff > pickup)
        )
        return rides.select("hack_license", events)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket_keys = ["hack_license", "stretch"]
        new_events = materialize(_merge_events(batch_df))
        candidate_events = self._events.read(self._events.partitions_of(new_events))
        existing_events = candidate_events.join(new_events, bucket_keys, "left_semi")
        events = existing_events.withColumn("is_known", lit(True)).unionByName(
            new_events.withColumn("is_known", lit(False))
        )

        def count_rehired(is_included: Column) -> Column:
            bucket_window = Window.partitionBy(*bucket_keys)
            last_pickup = F.max(when(is_included, col("last_pickup"))).over(
                bucket_window
            )
            next_pickup = F.min(when(is_included, col("next_pickup"))).over(
                bucket_window
            )
            is_rehired = (last_pickup >= col("second")) | (
                next_pickup <= col("second") + self._wait_secs
            )
            return when(is_included & is_rehired, col("dropoffs")).otherwise(0)

        is_known = col("is_known")
        deltas = events.select(
            "area",
            from_seconds(round_down("second", HOUR)).alias("hour_start"),
            when(is_known, 0).otherwise(col("dropoffs")).alias("dropoffs"),
            (count_rehired(lit(True)) - count_rehired(is_known)).alias("rehired"),
        ).filter(col("dropoffs") + col("rehired") > 0)
        # The deltas are computed against the stored events, so write them before updating `events`.
        self._counts.upsert(deltas, batch_id)
        self._events.upsert(new_events, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()

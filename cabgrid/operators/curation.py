"""Validation and deduplication of the archive, for analytics and model training."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    when,
)

from cabgrid.functions import ride
from cabgrid.operators.grid import is_within_grid, with_route
from cabgrid.schema import RIDE_FIELDS


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicates keyed by rejection reason, in order of precedence."""
    return {
        "bad_time": ride.has_valid_times(),
        "bad_place": is_within_grid(allow_index_zero=False),
        "bad_duration": ride.has_plausible_duration(),
        "bad_distance": ride.has_plausible_distance(),
        "bad_amount": ride.has_plausible_amounts(),
    }


def _is_plausible() -> Column:
    return reduce(operator.and_, _validation_rules().values())


def deduplicate_valid_rides(rides: DataFrame) -> DataFrame:
    """Return the first record of each valid ride, with cells, route, profit and `reports` count.

    Partial aggregation merges duplicates before the shuffle, so they cannot cause skew.
    """
    first_seq = F.min("ride_seq").alias("ride_seq")
    record_count = count("*").alias("reports")
    deduplicated = (
        rides.filter(_is_plausible()).groupBy(*RIDE_FIELDS).agg(first_seq, record_count)
    )
    return with_route(deduplicated.select("ride_seq", *RIDE_FIELDS, "reports"))


def curated_rides(rides: DataFrame) -> DataFrame:
    """Return the first record of each valid ride, with cells, route and profit."""
    return deduplicate_valid_rides(rides).drop("reports")


def _content_hash() -> Column:
    """Hash the ride fields to identify duplicates. Adding zero normalizes -0.0 to 0.0."""
    fields = (
        col(name) + 0 if dtype == "double" else name
        for name, dtype in RIDE_FIELDS.items()
    )
    serialized = to_json(
        struct(*fields), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    return unhex(md5(serialized)).alias("content")


def rejected_rides(rides: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return rides missing from the stored `deduplicate_valid_rides` output, with a `verdict`.

    Validation failures need no join. Duplicates take their fields from the first record, so only
    the sequence number and content hash are shuffled for all other rides.
    """
    reasons = (
        when(rule, None).otherwise(reason)
        for reason, rule in _validation_rules().items()
    )
    invalid = rides.withColumn("verdict", coalesce(*reasons)).dropna(subset="verdict")
    originals = deduplicated.filter("reports > 1").withColumnRenamed(
        "ride_seq", "first_seq"
    )
    duplicates = (
        rides.select("ride_seq", _content_hash())
        .join(originals.select("first_seq", _content_hash(), *RIDE_FIELDS), "content")
        .filter("ride_seq != first_seq")
        .select("ride_seq", *RIDE_FIELDS, lit("repeat").alias("verdict"))
    )
    return invalid.select(duplicates.columns).union(duplicates)

"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Ride timestamps are wall-clock times interpreted as UTC. Spark's `date_trunc`, `date_format` and
`unix_timestamp` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, lit, pmod, weekday

from cabgrid.functions.values import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
PERIODS_PER_DAY = 6

EPOCH = "1970-01-01 00:00:00"


def timestamp_literal(text: str) -> Column:
    """Build a timestamp literal from a string such as `2025-06-02` or `2025-06-02 08:30:00`."""
    return lit(text).cast("timestamp_ntz")


def to_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, truncating fractional seconds."""
    return (as_column(time) - timestamp_literal(EPOCH)).cast("bigint")


def from_seconds(seconds: Column | str) -> Column:
    return timestamp_literal(EPOCH) + as_column(seconds).cast("interval second")


def round_down(number: Column | str, step: Column | int) -> Column:
    """Round `number` toward negative infinity to a multiple of `step`."""
    number = as_column(number)
    return number - pmod(number, lit(step))


def floor_time(time: Column | str, step_secs: int) -> Column:
    """Floor `time` to the start of its `step_secs`-second interval."""
    time = as_column(time)
    seconds = to_seconds(time)
    # Before the epoch, truncation rounds up instead of down.
    rounded_up = (time < timestamp_literal(EPOCH)) & (from_seconds(seconds) > time)
    return from_seconds(round_down(seconds - rounded_up.cast("int"), step_secs))


def midnight_secs(day: date) -> int:
    """Return the start of `day` in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def iso_time(seconds: int) -> str:
    return (datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat()


def is_after_epoch(time: Column | str) -> Column:
    """Check that `time` is after the epoch, which rules out meters with an unset clock."""
    return as_column(time) > timestamp_literal(EPOCH)


def is_weekend(time: Column | str) -> Column:
    return weekday(time) >= 5


def period_of_day(time: Column | str) -> Column:
    """Return the zero-based index of the four-hour period of the day that contains `time`."""
    return floor(hour(time) * PERIODS_PER_DAY / 24).cast("int")

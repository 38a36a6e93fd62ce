"""Strict parsers and round-trip-safe formatters for ride fields."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    length,
    regexp_replace,
    substring_index,
    transform,
    when,
)

from cabgrid.functions.clock import EPOCH
from cabgrid.schema import RIDE_FIELDS

SEPARATOR = ","

# Field formats allowed in a trip line. Spark's casts alone are much more permissive.
TIME_PATTERN = r"\A\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"
DOUBLE_PATTERN = (
    r"\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity) *+\z"
)


def parse_field(text: Column, dtype: str) -> Column:
    """Parse `text` as `dtype`, returning null if invalid. Timestamps must be after the epoch."""
    if dtype == "timestamp_ntz":
        return when(text.rlike(TIME_PATTERN) & (text > EPOCH), text.try_cast(dtype))
    if dtype == "int":
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))
    if dtype == "double":
        return when(text.rlike(DOUBLE_PATTERN), text.try_cast(dtype))
    return text


def _format_double(value: Column) -> Column:
    """Format `value` as the shortest string that round-trips.

    Before Java 19, casting some very large or very small numbers produces extra digits, such as
    1.9999999999999998E23 for 2.0E23. These are rounded to the lowest precision that is lossless.
    """
    default = value.cast("string")
    is_fixed_notation = (value == 0) | ((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7))
    shortest = when(is_fixed_notation | (length(default) < 18), default)
    for precision in (14, 15, 16):
        rounded = format_string(f"%.{precision}E", value)
        trimmed = regexp_replace(rounded, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
        shortest = shortest.when(rounded.try_cast("double") == value, trimmed)
    return shortest.otherwise(default)


def _format_fields(names: Sequence[str], dtype: str) -> Column:
    """Format consecutive fields of the same type as an array of strings."""
    if dtype == "double":
        # A higher-order function avoids generating code for this large expression once per field.
        return transform(array(*names), _format_double)
    strings = [col(name).cast("string") for name in names]
    if dtype == "timestamp_ntz":
        strings = [substring_index(text, ".", 1) for text in strings]
    return array(*strings)


def format_ride_line() -> Column:
    """Serialize a ride with no null fields as a trip line, truncating fractional seconds."""
    runs = groupby(RIDE_FIELDS, key=RIDE_FIELDS.get)
    return concat_ws(
        SEPARATOR, *(_format_fields(list(names), dtype) for dtype, names in runs)
    )

"""Tests for parsing and formatting trip lines. All malformed lines are synthetic."""

import random
import struct
from decimal import Decimal

import pytest

from cabgrid.functions.text import format_ride_line
from cabgrid.operators.parsing import validate_lines, filter_malformed, parse_lines
from cabgrid.schema import RIDE_FIELDS
from tests.support import (
    INFINITY,
    NAN,
    make_line_rows,
    assert_same_rows,
    at,
    make_df,
    line,
    add_ride_seq,
    make_ride,
)

VALID_LINE = line(make_ride())


def make_ride_line(**fields: str) -> str:
    return line(make_ride(**fields))


PARSE_CASES = {
    "plain": (VALID_LINE, "accepted", None),
    "extra fields": (VALID_LINE + ",x" * 20_000, "accepted", None),
    "padded double": (make_ride_line(fare_amount="  +1.5e1 "), "accepted", None),
    "bare points": (
        make_ride_line(fare_amount="8.", tip_amount=".5"),
        "accepted",
        None,
    ),
    "not finite": (
        make_ride_line(fare_amount="NaN", tip_amount="-Infinity"),
        "accepted",
        None,
    ),
    "least integer": (
        make_ride_line(trip_time_in_secs="-2147483648"),
        "accepted",
        None,
    ),
    "leap day": (
        make_ride_line(pickup_datetime="2024-02-29 23:59:59"),
        "accepted",
        None,
    ),
    "null": (None, "short", None),
    "blank": ("", "short", None),
    "four wide characters": ("🚕🚕🚕🚕", "short", None),
    "five characters": ("a,b,c", "few_fields", None),
    "semicolons": (VALID_LINE.replace(",", ";"), "few_fields", None),
    "cut off": (VALID_LINE.rpartition(",")[0], "few_fields", None),
    "header": (",".join(RIDE_FIELDS), "bad_time", "pickup_datetime"),
    "only commas": ("," * 16, "bad_time", "pickup_datetime"),
    "no leap day": (
        make_ride_line(pickup_datetime="2025-02-29 10:00:00"),
        "bad_time",
        "pickup_datetime",
    ),
    "epoch": (
        make_ride_line(dropoff_datetime="1970-01-01 00:00:00"),
        "bad_time",
        "dropoff_datetime",
    ),
    "hour 24": (
        make_ride_line(dropoff_datetime="2025-06-05 24:00:00"),
        "bad_time",
        "dropoff_datetime",
    ),
    "fraction": (
        make_ride_line(dropoff_datetime="2025-06-05 10:00:00.5"),
        "bad_time",
        "dropoff_datetime",
    ),
    "time before number": (
        make_ride_line(pickup_datetime="", mta_tax="x"),
        "bad_time",
        "pickup_datetime",
    ),
    "padded integer": (
        make_ride_line(trip_time_in_secs=" 60"),
        "bad_number",
        "trip_time_in_secs",
    ),
    "wide integer": (
        make_ride_line(trip_time_in_secs="2147483648"),
        "bad_number",
        "trip_time_in_secs",
    ),
    "other digits": (
        make_ride_line(trip_time_in_secs="６０"),
        "bad_number",
        "trip_time_in_secs",
    ),
    "short infinity": (make_ride_line(surcharge="Inf"), "bad_number", "surcharge"),
    "leftmost number": (
        make_ride_line(surcharge="$1", tip_amount="?"),
        "bad_number",
        "surcharge",
    ),
    "last field empty": (make_ride_line(total_amount=""), "bad_number", "total_amount"),
}


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    lines_df = make_df(
        spark, "ride_lines", make_line_rows(text for text, *_ in PARSE_CASES.values())
    )
    return dict(
        zip(
            PARSE_CASES, parse_lines(lines_df, "line_text").orderBy("line_id").collect()
        )
    )


@pytest.mark.parametrize("case", PARSE_CASES)
def test_parse_lines_returns_expected_verdict(parsed, case):
    row = parsed[case]
    assert (row.line_text, row.verdict, row.bad_field) == PARSE_CASES[case]
    assert {row[name] is not None for name in RIDE_FIELDS} == {
        row.verdict == "accepted"
    }


def test_string_fields_are_preserved_verbatim(spark):
    record = make_ride(medallion=" 出租车 ", hack_license="", payment_type='"crd')
    lines_df = make_df(spark, "ride_lines", make_line_rows([line(record)]))
    assert (
        parse_lines(lines_df, "line_text").select(*RIDE_FIELDS).first().asDict()
        == record
    )


def test_timestamp_validation_can_be_disabled(spark):
    lines = [
        make_ride_line(pickup_datetime="soon"),
        make_ride_line(pickup_datetime="soon", mta_tax=""),
    ]
    validated_df = validate_lines(
        make_df(spark, "ride_lines", make_line_rows(lines)), "line_text", False
    )
    assert_same_rows(
        validated_df.select("line_id", "verdict"), [(1, "accepted"), (2, "bad_number")]
    )


def test_short_lines_are_not_quarantined(spark):
    validated_df = validate_lines(
        make_df(spark, "ride_lines", make_line_rows([VALID_LINE, "", "a,b,c"])),
        "line_text",
    )
    assert_same_rows(
        filter_malformed(validated_df),
        [(3, "trips.csv.gz", "a,b,c", "few_fields", None)],
    )


def test_numbers_and_timestamps_use_canonical_format(spark):
    record = make_ride(
        dropoff=at(seconds=0.999),
        trip_distance=46.0,
        fare_amount=5e-4,
        surcharge=1.25e7,
        mta_tax=-0.0,
        tip_amount=NAN,
        tolls_amount=-INFINITY,
        total_amount=2e23,
    )
    text = (
        make_df(spark, "rides", add_ride_seq([record]))
        .select(format_ride_line())
        .first()[0]
    )
    assert text.startswith(
        "TAXI1,LICENSE1,2025-06-05 11:50:00,2025-06-05 12:00:00,600,46.0,"
    )
    assert text.endswith(",CRD,5.0E-4,1.25E7,-0.0,NaN,-Infinity,2.0E23")


def test_doubles_round_trip_with_shortest_representation(spark):
    rng = random.Random(3)
    fares = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(500)]
    fares += [
        float(f"{rng.randrange(11, 9999)}e{rng.randrange(-30, 30)}")
        for _ in range(1500)
    ]
    fares = [fare for fare in fares if abs(fare) < INFINITY]
    rides_df = make_df(
        spark, "rides", add_ride_seq(make_ride(fare_amount=fare) for fare in fares)
    )
    lines_df = rides_df.select("ride_seq", format_ride_line().alias("text"))
    rows = parse_lines(lines_df, "text").orderBy("ride_seq").collect()
    assert [row.fare_amount for row in rows] == fares

    def count_significant_digits(text: str) -> int:
        return len(Decimal(text).normalize().as_tuple().digits)

    fare_index = list(RIDE_FIELDS).index("fare_amount")
    digit_counts = [
        count_significant_digits(row.text.split(",")[fare_index]) for row in rows
    ]
    assert digit_counts == [count_significant_digits(repr(fare)) for fare in fares]

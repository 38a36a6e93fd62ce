"""From trip lines to typed rides. No line fails a job: each one gets a verdict instead."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, length, lit, size, struct, when

from cabgrid.functions.text import SEPARATOR, parse_field
from cabgrid.functions.values import explode_structs
from cabgrid.schema import RIDE_FIELDS, fields_of_type
from cabgrid.session import materialize

ACCEPTED = "accepted"
SHORT = "short"
SHORT_LINE_CHARS = 4


def _first_null_field(names: Sequence[str]) -> Column:
    named = (when(col(name).isNull(), name) for name in names)
    return coalesce(*named, lit(None).cast("string"))


def _add_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """The same rows, behind a generator.

    Filters are not pushed through a generator. Through a projection they would be, and each test
    of a field would then split and convert the line once more.
    """
    return rows.select(explode_structs(struct("*")))


def validate_lines(lines: DataFrame, text: str, check_times: bool = True) -> DataFrame:
    """Add `verdict`, `bad_field` and as many ride fields as the column `text` spells properly.

    The verdict is the first that applies of `short` (null, or too short to be meant as a ride),
    `few_fields`, `bad_time`, `bad_number` and `accepted`. `bad_field` names the leftmost field
    behind a bad time or number. Fields beyond those of a ride are ignored.
    """
    values = (
        parse_field(get("pieces", place), kind).alias(name)
        for place, (name, kind) in enumerate(RIDE_FIELDS.items())
    )
    split = lines.withColumn("pieces", F.split(text, SEPARATOR, len(RIDE_FIELDS) + 1))
    typed = _add_pushdown_barrier(
        split.select(*lines.columns, size("pieces").alias("field_count"), *values)
    )
    bad_time = _first_null_field(fields_of_type("timestamp_ntz") if check_times else [])
    bad_number = _first_null_field(fields_of_type("int", "double"))
    complete = col("field_count") >= len(RIDE_FIELDS)
    verdict = (
        when(complete & bad_time.isNotNull(), "bad_time")
        .when(complete & bad_number.isNotNull(), "bad_number")
        .when(complete, ACCEPTED)
        .when(length(text) > SHORT_LINE_CHARS, "few_fields")
        .otherwise(SHORT)
    )
    return typed.select(
        *lines.columns,
        verdict.alias("verdict"),
        when(complete, coalesce(bad_time, bad_number)).alias("bad_field"),
        *RIDE_FIELDS,
    )


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def is_malformed() -> Column:
    """Whether a file's line is rejected and worth a look, as blank and short ones are not."""
    return ~col("verdict").isin(ACCEPTED, SHORT)


def parse_lines(lines: DataFrame, text: str) -> DataFrame:
    """Like `judge_lines`, but only accepted lines have any ride fields."""
    return validate_lines(lines, text).withColumns(
        {name: when(is_accepted(), col(name)) for name in RIDE_FIELDS}
    )


def accepted(judged: DataFrame) -> DataFrame:
    """The rides among judged lines."""
    return judged.filter(is_accepted()).drop("verdict", "bad_field")


def rejected(judged: DataFrame) -> DataFrame:
    """The other lines, as they came, with their `reason` and `bad_field`."""
    return (
        judged.filter(~is_accepted())
        .drop(*RIDE_FIELDS)
        .withColumnRenamed("verdict", "reason")
    )


def filter_malformed(judged: DataFrame) -> DataFrame:
    """The rejected lines of a file that belong in its quarantine."""
    return rejected(judged.filter(is_malformed()))


def split_valid_and_malformed(
    judged: DataFrame, product: Column
) -> tuple[DataFrame, DataFrame]:
    """The fields of each accepted line's non-null struct `product`, and the `malformed` lines.

    Parsing costs far more than storing, so both come from one pass into a working table.
    """
    complaint = struct(*judged.drop(*RIDE_FIELDS).columns)
    outcomes = materialize(
        judged.select(
            when(is_accepted(), product).alias("product"),
            when(is_malformed(), complaint).alias("complaint"),
        )
    )
    products, complaints = (
        outcomes.filter(col(name).isNotNull()).select(f"{name}.*")
        for name in outcomes.columns
    )
    return products, complaints.withColumnRenamed("verdict", "reason")

"""DataFrame helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    struct,
    substring,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from cabgrid.session import default_settings, materialize, working_tables

STEP_SETTINGS = {
    # Each step materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope materialized tables; only those passed to the yielded callback are retained on exit."""
    with default_settings(spark, STEP_SETTINGS), working_tables() as keep:
        yield keep


def text_bytes(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def digest(content: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a string or binary column."""
    return unhex(substring(sha2(content, 256), 1, 32))


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace; return 0 for null text."""
    return zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("long")


class _PickleByValue:
    """Serializes a value with its class definition, so executors don't need the class installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def shared(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def nondeterministic_arrow_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Mark an expensive Arrow UDF nondeterministic so the optimizer won't inline it in filters."""
    return arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    fields = [StructField(f"c{i}", field.dataType) for i, field in enumerate(df.schema)]
    return struct("*").cast(StructType(fields)).alias("row")


def packed_field(df: DataFrame, name: str) -> Column:
    """Return the struct field in which `pack_row` stores column `name` of `df`."""
    return col(f"row.c{[column.lower() for column in df.columns].index(name.lower())}")


def unpack_row(df: DataFrame, columns: Sequence[str], *result_cols: str) -> DataFrame:
    """Restore `columns` packed by `pack_row` and append `result_cols`, replacing same-named ones."""
    passthrough_cols = [
        col(f"row.c{i}").alias(name)
        for i, name in enumerate(columns)
        if name.lower() not in result_cols
    ]
    return df.select(*passthrough_cols, *result_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    packed_df = df.select(pack_row(df), struct_col.alias("result")).select(
        "row", "result.*"
    )
    return unpack_row(packed_df, df.columns, *packed_df.columns[1:])


def skew_join_aggregate(df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Join a DataFrame to its own aggregate on a potentially skewed `join_key`.

    Spark splits skewed partitions only when both join sides read directly from a shuffle, which an
    aggregate on the same key does not. Materializing the aggregate first enables the split.
    """
    return df.join(materialize(agg_df), join_key)


def materialize_with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Materialize a DataFrame with a unique row ID that distinguishes even duplicate rows."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))

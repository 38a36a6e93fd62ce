"""General-purpose column helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, inline, lit, struct, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(number: Column | str) -> Column:
    """Check that `number` is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(number), as_column(number))


def make_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(*structs: Column) -> Column:
    """Explode each input row into one row per struct, with the struct fields as columns."""
    return inline(array(*structs))


def map_lookup(mapping: Mapping[int, float], key_col: str, dtype: str) -> Column:
    """Look up `key_col` in a small mapping, returning the value as `dtype` or null if absent."""
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return lookup.cast(f"map<int, {dtype}>")[col(key_col)]

"""Top-N row selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, monotonically_increasing_id, row_number

TOP_N = 10


def top(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int = TOP_N
) -> DataFrame:
    """Return the top `n` rows per group with a 1-based `rank`.

    `order_by` must define a total order. Each task emits only its local top rows, so no task
    receives an entire group.
    """
    if not group_cols:
        top_rows = df.orderBy(*order_by).limit(n).coalesce(1)
        return top_rows.select(
            (monotonically_increasing_id() + 1).cast("int").alias("rank"), "*"
        )
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        col("rank") <= n
    )

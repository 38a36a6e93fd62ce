"""Plain Parquet tables readable by any engine. Writers read the table back and return it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cabgrid.files import Folder
from cabgrid.session import empty_dataframe

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def _write(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...],
    overwrite_mode: str,
    sort_by: str | None = None,
) -> DataFrame:
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    balanced = df.hint("rebalance", *partition_by) if partition_by else df
    ordered = (
        balanced.sortWithinPartitions(*partition_by, sort_by) if sort_by else balanced
    )
    writer = ordered.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_table(
    df: DataFrame, path: str, *partition_by: str, sort_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table with `df`.

    `sort_by` sorts each file by a column, so filters on that column can skip Parquet pages.
    """
    return _write(df, path, partition_by, "static", sort_by)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in `df`."""
    return _write(df, path, partition_by, "dynamic")


def overwrite_days(
    df: DataFrame, path: str, date_col: str, date_range: DateRange | None
) -> DataFrame:
    """Overwrite the partitions in `date_range` (all if None), clearing any absent from `df`."""
    if date_range is None:
        return write_table(df, path, date_col)
    folder, (first, last) = Folder(df.sparkSession, path), (
        f"{date_col}={d}" for d in date_range
    )
    existing_files = {
        name: folder.names(name) for name in folder.names() if first <= name <= last
    }
    overwrite_partitions(df.filter(col(date_col).between(*date_range)), path, date_col)
    # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
    for name, files in existing_files.items():
        if folder.names(name) == files:
            write_table(df.drop(date_col).limit(0), f"{path}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class BatchLog:
    """An append-only table partitioned by batch ID, so replaying a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""
        if not self._folder.exists(f"batch={batch_id}/_SUCCESS"):
            self.put(df, batch_id)

    def put(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt."""
        return write_table(
            df.select(self._columns), f"{self._folder.path}/batch={batch_id}"
        )

    def read(self, up_to: int | None = None) -> DataFrame:
        if not self._folder.exists():
            return empty_dataframe(self._spark, self._schema)
        df = self._spark.read.schema(f"{self._schema}, batch bigint").parquet(
            self._folder.path
        )
        return (df if up_to is None else df.filter(df.batch <= up_to)).drop("batch")

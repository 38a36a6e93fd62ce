"""Initialize a data directory for the batch jobs from trip files."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, struct

from cabgrid.files import Folder
from cabgrid.operators.parsing import validate_lines, split_valid_and_malformed
from cabgrid.schema import RIDE_FIELDS
from cabgrid.session import working_tables
from cabgrid.sinks.tables import write_table
from cabgrid.sources.tables import table_path
from cabgrid.sources.trip_files import read_trip_files


@working_tables()
def import_trip_files(spark: SparkSession, files_path: str, data_dir: str) -> None:
    """Write valid lines to the `rides` table, numbered in read order.

    Malformed lines go to the `malformed_lines` table. An existing archive is never overwritten.
    """
    archive_path = table_path(data_dir, "rides")
    if Folder(spark, archive_path).exists():
        raise FileExistsError(f"{data_dir} already has an archive")
    validated = validate_lines(read_trip_files(spark, files_path), "line_text")
    rides, malformed = split_valid_and_malformed(
        validated, struct(col("line_id").alias("ride_seq"), *RIDE_FIELDS)
    )
    write_table(malformed, table_path(data_dir, "malformed_lines"))
    rides.write.parquet(archive_path)

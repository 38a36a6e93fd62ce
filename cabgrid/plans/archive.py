"""Jobs that incrementally update stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cabgrid.archive.corrections import CorrectedArchive
from cabgrid.archive.ranking_history import RankingHistory
from cabgrid.archive.route_totals import RouteTotals
from cabgrid.session import new_scratch_path
from cabgrid.sources.tables import read_corrections, read_lines, read_rides


def rides_apply_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge corrections into a stored copy of the archive and return that copy."""
    archive = CorrectedArchive(
        spark, f"{output or new_scratch_path(spark, 'archive')}/corrected_rides"
    )
    archive.start(read_rides(spark, data_dir))
    archive.apply(read_corrections(spark, data_dir))
    return archive.read()


def window_rankings_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recompute stored rankings for windows affected by corrections and return the changes."""
    history = RankingHistory(
        spark, f"{output or new_scratch_path(spark, 'archive')}/ranking_history"
    )
    rides = read_rides(spark, data_dir)
    history.start(rides)
    return history.repair(rides, read_corrections(spark, data_dir))


def route_totals_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize all-time route totals from the archive, then merge trip files in two batches."""
    totals = RouteTotals(
        spark, f"{output or new_scratch_path(spark, 'archive')}/route_totals"
    )
    totals.start(read_rides(spark, data_dir))
    lines = read_lines(spark, data_dir)
    for batch_index in range(2):
        totals.merge(lines.filter(pmod(F.hash("file_name"), lit(2)) == batch_index))
    return totals.read()

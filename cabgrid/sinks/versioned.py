"""Versioned Parquet tables that support read-modify-write updates.

Overwriting such a table in place would lose data if the job failed mid-write. Instead, each
update is written to a new folder, and an atomically replaced manifest lists the folders that make
up the table. Updates have increasing version numbers, such as streaming batch IDs. Versions that
are already committed are skipped, so replaying a batch after a crash is idempotent. Concurrent
writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from cabgrid.files import Folder, OwnFolder
from cabgrid.session import empty_dataframe

MANIFEST = "manifest.json"
DEFAULT_PARTITION = "all"

# Folders created by this run are deleted after being unreferenced for this many versions.
RETAINED_VERSIONS = 12

# Table path -> folder created by this run -> number of versions it has been unreferenced.
_idle_versions: dict[str, dict[OwnFolder, int]] = defaultdict(dict)

# Partition -> segments, oldest first, as (folder name, number of updates compacted into it).
PartitionSegments = dict[str, list[tuple[str, int]]]


def _referenced_folders(segments: PartitionSegments) -> set[str]:
    return {folder for entries in segments.values() for folder, _ in entries}


class VersionedTable:
    """A table whose partitions are replaced atomically.

    `partition_by` is the partition expression; its values must be valid in folder names, such as
    dates or numbers. If `gather` is true, rows are rebalanced by partition to avoid small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column | None = None,
        gather: bool = True,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._is_split = partition_by is not None
        self._gathers = gather and self._is_split
        self._partition = (
            coalesce(partition_by.cast("string"), lit("none"))
            if self._is_split
            else lit(DEFAULT_PARTITION)
        )
        self._own_folders = _idle_versions[self._folder.path]

    def _manifest(self) -> dict:
        if not self._folder.exists(MANIFEST):
            return {"version": -1, "partitions": {}}
        return json.loads(self._folder.read_text(MANIFEST))

    @property
    def version(self) -> int:
        """The latest committed version, or -1 before the first commit."""
        return self._manifest()["version"]

    def partitions(self) -> list[str]:
        return sorted(self._manifest()["partitions"])

    def retired_folders(self) -> list[str]:
        """List unreferenced folders. The table owner must clean up those from earlier runs."""
        return sorted(
            set(self._folder.names()) - _referenced_folders(self._pieces()) - {MANIFEST}
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        if not self._is_split:
            return {DEFAULT_PARTITION}
        return {row[0] for row in df.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of the entire table if None."""
        return self._read(self._pieces(partitions))

    def replace(
        self, df: DataFrame, version: int, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the given partitions, or the entire table if None, with `df`."""
        if version > self.version:
            replaced = self._pieces(partitions)
            retained = {
                name: entries
                for name, entries in self._pieces().items()
                if name not in replaced
            }
            self._commit(df, version, retained, {})

    def _pieces(self, partitions: Collection[str] | None = None) -> PartitionSegments:
        segments = self._manifest()["partitions"]
        return {
            name: segments[name]
            for name in segments
            if partitions is None or name in partitions
        }

    def _read(self, segments: PartitionSegments) -> DataFrame:
        paths = [
            f"{self._folder.path}/{folder}/part={name}"
            for name, entries in segments.items()
            for folder, _ in entries
        ]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self,
        df: DataFrame,
        version: int,
        segments: PartitionSegments,
        update_counts: dict[str, int],
    ) -> None:
        folder = self._folder.new_subfolder(f"v{version}")
        self._own_folders[folder] = 0
        with_partition = df.select(*self.columns, self._partition.alias("part"))
        balanced = (
            with_partition.hint("rebalance", "part")
            if self._gathers
            else with_partition
        )
        balanced.write.partitionBy("part").parquet(folder.path)
        for partition_dir in self._folder.names(folder.name):
            name = partition_dir.removeprefix("part=")
            segments.setdefault(name, []).append(
                (folder.name, update_counts.get(name, 1))
            )
        self._folder.write_text(
            MANIFEST, json.dumps({"version": version, "partitions": segments})
        )
        self._remove_outdated(_referenced_folders(segments))

    def _remove_outdated(self, referenced: set[str]) -> None:
        for folder, idle_count in list(self._own_folders.items()):
            self._own_folders[folder] = (
                0 if folder.name in referenced else idle_count + 1
            )
            if self._own_folders[folder] == RETAINED_VERSIONS:
                folder.remove()
                del self._own_folders[folder]


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key that avoids a full rewrite on every upsert.

    `combine` reduces rows to one per key. It must be associative and commutative, and all rows
    with the same key must belong to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition_by)
        self._combine = combine

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        segments = self._pieces(partitions)
        df = self._read(segments)
        is_compacted = all(len(entries) == 1 for entries in segments.values())
        return df if is_compacted else self._combine(df).select(self.columns)

    def read_uncombined(self, partitions: Collection[str]) -> DataFrame:
        """Read unmerged rows, possibly several per key, for callers that aggregate them anyway."""
        return super().read(partitions)

    def upsert(
        self,
        changes: DataFrame,
        version: int,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Merge `changes` into the table. They are evaluated twice unless `partitions` is given.

        Compaction is tiered: existing segments are merged in, newest first, as long as each holds
        no more updates than the segment being built. Over n updates, a row is rewritten
        O(log n) times and readers merge O(log n) segments.
        """
        if version <= self.version:
            return
        retained = self._pieces()
        update_counts = dict.fromkeys(partitions or self.partitions_of(changes), 1)
        to_compact: PartitionSegments = {name: [] for name in update_counts}
        for name in update_counts:
            while retained.get(name) and retained[name][-1][1] <= update_counts[name]:
                to_compact[name].append(retained[name].pop())
                update_counts[name] += to_compact[name][-1][1]
        df = self._read(to_compact).unionByName(changes.select(self.columns))
        self._commit(self._combine(df), version, retained, update_counts)

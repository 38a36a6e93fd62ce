"""Spark session setup and shared storage for intermediate job data."""

import atexit
import math
import sys
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from cabgrid.files import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MAX_BROADCAST_ROWS = 200_000

# The size Spark reports for a source without size statistics.
UNKNOWN_SIZE_BYTES = 2**63 - 1

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Keep generated classes in the codegen cache between refreshes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # With isolation, each stream gets its own class loader and cannot reuse the cached classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the user.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even when an aggregation on the same keys follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep streaming state off-heap and checkpoint only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_working_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "working_folders", default=None
)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults, overridden by `settings`.

    The defaults do not affect results; every job also runs in an externally created session.
    """
    builder = SparkSession.builder.appName("cabgrid")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_settings(
        spark, {**DEFAULT_SETTINGS, PARTITIONS_SETTING: str(parallelism(spark))}
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for cluster executors that have not started yet."""
    cores = spark.sparkContext.defaultParallelism
    return cores if _is_local(spark) else max(cores, shuffle_partitions(spark))


def estimate_task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count from the source sizes of `rows`, with at least one task per core.

    Does not trigger a Spark job. A source of unknown size adds one task per shuffle partition.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    task_count = sum(
        (
            size / bytes_per_task
            if size < UNKNOWN_SIZE_BYTES
            else shuffle_partitions(spark)
        )
        for size in sizes
    )
    return max(math.ceil(task_count), spark.sparkContext.defaultParallelism)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    If none is configured, only local sessions fall back to a temporary one, deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="cabgrid-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/cabgrid/{prefix}-{uuid.uuid4().hex}"


def _materialize_to_parquet(
    rows: DataFrame, tracked_folders: list[OwnFolder] | None
) -> tuple[OwnFolder, DataFrame]:
    spark = rows.sparkSession
    folder = Folder(spark, f"{shared_folder(spark)}/cabgrid").new_subfolder("step")
    if tracked_folders is not None:
        tracked_folders.append(folder)
    rows.write.parquet(folder.path)
    # The alias appears in every plan that reads the table, so `tidy` can detect the dependency.
    return folder, spark.read.schema(rows.schema).parquet(folder.path).alias(
        folder.name
    )


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the working tables created in this block or decorated function on exit.

    Results are lazy and may depend on these tables. Write or collect them before exit, or pass
    them to the yielded function, a variant of `materialize` whose tables outlive the block.
    """
    outer_folders = _working_folders.get()
    folders = []
    _working_folders.set(folders)
    try:
        yield lambda rows: _materialize_to_parquet(rows, outer_folders)[1]
    finally:
        _working_folders.set(outer_folders)
        for folder in folders:
            folder.remove()


def tidy(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `step` to delete the working tables it creates, unless its result reads them."""

    @wraps(step)
    def wrapper(*args: object, **settings: object) -> DataFrame:
        outer_folders = _working_folders.get()
        with working_tables():
            result = step(*args, **settings)
            folders = _working_folders.get()
            plan = result._jdf.queryExecution().analyzed().toString()
            # Spark may truncate long plan strings, in which case any table could be referenced.
            is_complete = plan.endswith("\n")
            referenced = [
                folder for folder in folders if folder.name in plan or not is_complete
            ]
            folders[:] = [folder for folder in folders if folder not in referenced]
        if outer_folders is not None:
            outer_folders.extend(referenced)
        return result

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a working table in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _materialize_to_parquet(rows, _working_folders.get())[1]


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the last two checkpoints."""

    def __init__(self) -> None:
        self._kept: deque[OwnFolder] = deque()

    def save(self, state: DataFrame) -> DataFrame:
        folder, checkpointed = _materialize_to_parquet(state, _working_folders.get())
        self._kept.append(folder)
        if len(self._kept) > 2:
            self._kept.popleft().remove()
        return checkpointed


def ship_modules_with_tasks(*module_names: str) -> None:
    """Register modules for pickling by value, so they need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in the block; lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized join input of at most `max_rows` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = lit(None).cast(f"struct<{schema}>")
    return spark.range(1).select(null_struct.alias("row")).select("row.*").limit(0)

"""Tests for updatable tables and intermediate job data."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from cabgrid import session
from cabgrid.sinks.tables import BatchLog
from cabgrid.sinks.versioned import (
    MANIFEST,
    RETAINED_VERSIONS,
    UpsertTable,
    VersionedTable,
)
from tests.support import assert_same_rows

SCHEMA = "day int, total bigint"


def totals(spark, *rows):
    days, sums = zip(*rows)
    return spark.createDataFrame(pa.table({"day": days, "total": sums}), SCHEMA)


def test_replace_overwrites_only_given_partitions_and_is_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, col("day"))
    assert table.read().isEmpty()
    table.replace(totals(spark, (1, 10), (2, 20), (3, 30), (None, 40)), version=0)
    table.replace(totals(spark, (2, 21)), version=1, partitions=["2", "3"])
    table.replace(totals(spark, (2, 99)), version=1, partitions=["2"])
    assert_same_rows(table.read(), [(1, 10), (2, 21), (None, 40)])


def test_failed_update_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(totals(spark, (1, 10)), version=0)
    failing_df = table.read().withColumn(
        "total", raise_error("failed for the test").cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, version=1)
    assert table.version == 0
    assert_same_rows(table.read(), [(1, 10)])


def test_upserts_compact_segments_and_delete_only_their_own_directories(
    spark, tmp_path
):
    def open_table() -> UpsertTable:
        sum_expr = F.sum("total").alias("total")
        return UpsertTable(
            spark, str(tmp_path), SCHEMA, lambda df: df.groupBy("day").agg(sum_expr)
        )

    previous_run_dir = tmp_path / "v0-earlier"
    previous_run_dir.mkdir()
    num_updates = RETAINED_VERSIONS + 3
    for version in [*range(num_updates), num_updates - 1]:
        open_table().upsert(totals(spark, (1, 1)), version)
    assert_same_rows(open_table().read(), [(1, num_updates)])
    [segments] = json.loads((tmp_path / MANIFEST).read_text())["partitions"].values()
    assert len(segments) == num_updates.bit_count()
    assert list(tmp_path.glob("v[01]-*")) == [previous_run_dir]
    assert previous_run_dir.name in open_table().retired_folders()


def test_batch_log_writes_are_idempotent(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", SCHEMA)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.add(totals(spark, (batch_id, 5)), batch_id)
    assert_same_rows(log.read(), [(0, 5), (1, 5)])
    assert_same_rows(log.read(up_to=0), [(0, 5)])


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with session.working_tables() as retain:
        df = session.materialize(spark.range(3).coalesce(1))
        [data_file] = (Path(file.removeprefix("file://")) for file in df.inputFiles())
        assert data_file.exists()
        retained_df = retain(df.filter("id > 0"))
    assert (
        data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not data_file.exists()
    )
    assert_same_rows(retained_df, [(1,), (2,)])


def test_tidy_retains_only_tables_referenced_by_result(spark):
    @session.tidy
    def run_step():
        source_df = session.materialize(spark.range(3))
        total_df = session.materialize(source_df.agg(F.sum("id").alias("total")))
        return session.materialize(source_df.filter("id > 1")).select(
            "id", total_df.scalar()
        )

    working_dir = Path(spark.conf.get("spark.checkpoint.dir"), "cabgrid")
    existing_dirs = set(working_dir.glob("step-*"))
    with session.working_tables():
        assert_same_rows(run_step(), [(2, 3)])
        assert len(set(working_dir.glob("step-*")) - existing_dirs) == 2
    assert set(working_dir.glob("step-*")) == existing_dirs


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with session.default_settings(spark, {configured_key: "99", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "7",
        )
    assert spark.conf.get(unset_key, None) is None

"""Tests for intermediate tables and the scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from linemill.runtime.scratch import (
    Snapshot,
    cached,
    clear_scratch,
    materialize,
    scratch_path,
)
from tests.support import collect_sorted_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "table")


def test_snapshot_reports_metrics_and_uncompressed_size(spark):
    df = spark.range(100).withColumn("text", repeat(lit("é"), 500))
    snapshot = Snapshot(df, highest=F.max("id"))
    assert (snapshot.count, snapshot.metrics["highest"]) == (100, 99)
    assert 100_000 < snapshot.bytes < 110_000


def test_clear_scratch_removes_only_current_run_data(spark):
    other_app_dir = Path(spark.conf.get("spark.checkpoint.dir"), "other-application")
    other_app_dir.mkdir()
    table_path = scratch_path(spark, "table")
    spark.range(1).write.parquet(table_path)
    clear_scratch(spark)
    assert other_app_dir.exists() and not Path(table_path).exists()


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(7)) as df:
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk

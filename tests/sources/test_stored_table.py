"""Tests for exactly-once merges into a stored table."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from linemill.runtime import filesystem
from linemill.runtime.session import create_local_dataframe
from linemill.sources.stored_table import PartitionSpec, StoredTable
from tests.support import collect_sorted_rows

SCHEMA = "key string, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture
def table(spark, tmp_path):
    partition_spec = PartitionSpec("initial", substring("key", 1, 1))
    return StoredTable(spark, str(tmp_path), SCHEMA, ["key"], add_up, partition_spec)


@pytest.fixture
def rows(spark):
    return lambda **counts: create_local_dataframe(spark, list(counts.items()), SCHEMA)


def test_merge_is_idempotent_per_batch_id(table, rows):
    assert collect_sorted_rows(table.read()) == []
    for batch_id in ("first", "second/try", "first", "second/try"):
        table.merge(rows(a=1), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_merge_preserves_unmatched_rows(table, rows, at_any_size):
    table.merge(rows(a=1, ab=1))
    table.merge(rows(a=1, ac=1))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("ab", 1), ("ac", 1)]


def test_upsert_replaces_only_matching_keys_without_rewriting_files(
    table, rows, tmp_path
):
    table.merge(rows(a=1, ab=1, b=1))
    existing_files = set(tmp_path.rglob("*.parquet"))
    table.upsert(rows(a=5, c=1))
    assert collect_sorted_rows(table.read()) == [
        ("a", 5),
        ("ab", 1),
        ("b", 1),
        ("c", 1),
    ]
    assert existing_files < set(tmp_path.rglob("*.parquet"))


def test_small_merge_write_size_is_independent_of_table_size(spark, tmp_path, rows):
    def measure_bytes_written(row_count):
        table = StoredTable(spark, f"{tmp_path}/{row_count}", SCHEMA, ["key"], add_up)
        table.merge(spark.range(row_count).selectExpr("string(id) AS key", "id AS n"))
        existing_files = set(tmp_path.rglob("*.parquet"))
        table.merge(rows(a=1))
        return sum(
            file.stat().st_size
            for file in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    assert measure_bytes_written(300_000) == measure_bytes_written(3)


def test_delete_can_empty_a_partition(table, rows):
    table.merge(rows(a=1, b=1, bc=1, **{"%": 1, " ": 1}))
    table.delete(rows(a=0, b=0, z=0, **{"%": 0, " ": 0}).select("key"))
    assert collect_sorted_rows(table.read()) == [("bc", 1)]


def test_append_unseen_skips_duplicate_rows(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key", "n"])
    table.append_unseen(rows(a=1).union(rows(a=1)))
    table.append_unseen(rows(a=1, b=1).union(rows(a=2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("b", 1)]


@pytest.mark.parametrize("failing_step", ["_write", "_publish", "_mark_applied"])
def test_retry_completes_merge_after_failure_at_any_step(table, rows, failing_step):
    table.merge(rows(a=1, b=1), "first")
    with patch.object(StoredTable, failing_step, side_effect=OSError), pytest.raises(
        OSError
    ):
        table.merge(rows(a=10), "second")
    table.merge(rows(a=10), "second")
    assert collect_sorted_rows(table.read()) == [("a", 11), ("b", 1)]


def test_uncommitted_layer_is_ignored(table, rows):
    table.merge(rows(a=1, ab=1), "first")
    with patch.object(StoredTable, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.upsert(rows(a=10))
    table.merge(rows(c=1), "third")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("ab", 1), ("c", 1)]


def test_failed_first_merge_leaves_table_empty(table, rows):
    with patch.object(filesystem, "write_note", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.merge(rows(a=1), "first")
    assert collect_sorted_rows(table.read()) == []
    table.merge(rows(a=1), "first")
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_merge_preserves_appended_rows(table, rows):
    table.append_unseen(rows(a=1))
    table.merge(rows(b=1))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 1)]


def test_compaction_limits_layer_count_and_preserves_deletes_and_batch_ids(
    spark, tmp_path, rows
):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], add_up)
    table.merge(spark.range(50_000).selectExpr("string(id) AS key", "id AS n"))
    table.delete(rows(**{"1": 0}))
    table.upsert(rows(**{"2": 7}))
    for batch_id in "abcdefa":
        table.merge(rows(**{"2": 1, "3": 1}), batch_id)
    expected = [("2", 13), ("3", 9)]
    assert collect_sorted_rows(table.read(col("key").isin("1", "2", "3"))) == expected
    assert len(list((tmp_path / "layers").iterdir())) <= 7
    assert (
        collect_sorted_rows(
            spark.read.parquet(table.compact()).filter("key IN ('1', '2', '3')")
        )
        == expected
    )

"""Streaming results are independent of input order, batch boundaries and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linemill.jobs import run_job
from linemill.plans.people.sql import ADDRESS_COUNTS_SQL
from linemill.plans.text.sql import WORD_COUNTS_SQL
from linemill.plans.weather.sql import STATION_TOTALS_SQL
from linemill.sources.lines import table_path
from linemill.sources.stored_table import StoredTable
from linemill.streaming import sql
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    make_weather_line,
    write_files,
)

STREAMS = {
    "keep_word_counts": ("text_lines", WORD_COUNTS_SQL),
    "keep_station_means": ("weather_lines", STATION_TOTALS_SQL),
    "keep_address_counts": ("mail_lines", ADDRESS_COUNTS_SQL),
    "keep_latest_profiles": ("profile_lines", sql.LATEST_PROFILES_SQL),
    "keep_search_leaders": ("search_lines", sql.SEARCH_LEADERS_SQL),
    "keep_enriched_readings": ("reading_lines", sql.ENRICHED_READINGS_SQL),
    "keep_distinct_readings": ("reading_lines", sql.DISTINCT_READINGS_SQL),
    "keep_reading_windows": ("reading_lines", sql.READING_WINDOWS_SQL),
    "keep_station_sessions": ("reading_lines", sql.STATION_SESSIONS_SQL),
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max((output_dir / "checkpoint/commits").glob("[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    last_commit.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_with_shuffled_input_and_replayed_batch(
    spark, awkward_dir, tmp_path, name
):
    table_name, expected_sql = STREAMS[name]
    table = pq.read_table(table_path(awkward_dir, table_name))
    shuffled_indices = random.Random(14).sample(range(len(table)), len(table))
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    lookup_paths = (
        [table_path(awkward_dir, "station_lines")] if "enriched" in name else []
    )

    def write_and_run(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                table.take(shuffled_indices[batch_id::3]),
                input_dir / f"{batch_id}.parquet",
            )
        inputs = [*lookup_paths, f"{input_dir}/*.parquet"]
        return run_job(spark, name, inputs, str(output_dir), files_per_batch=1)

    write_and_run(0, 1)
    delete_last_commit(output_dir)
    assert_matches_sql(write_and_run(2), awkward_dir, expected_sql)


@pytest.fixture
def follow(spark, tmp_path):
    """Return a helper that writes text files and runs a streaming job until they are processed."""

    def write_and_run(job_name, files, *other_inputs):
        input_dir = write_files(tmp_path / "inbox", files)
        return run_job(
            spark, job_name, [*other_inputs, input_dir], f"{tmp_path}/output"
        )

    return write_and_run


def test_mid_batch_crash_does_not_double_count(follow):
    follow("keep_word_counts", {"1.txt": ["a b"]})
    with (
        patch.object(StoredTable, "_mark_applied", side_effect=OSError),
        pytest.raises(StreamingQueryException),
    ):
        follow("keep_word_counts", {"2.txt": ["a c"]})
    counts_df = follow("keep_word_counts", {"deep/3.txt": ["a"]})
    assert collect_sorted_rows(counts_df) == [("a", 3), ("b", 1), ("c", 1)]


def test_running_stream_waits_for_first_file(spark, tmp_path):
    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    write_files(tmp_path / "inbox", {"1.draft": ["a a"]})
    paths = [f"{tmp_path}/inbox/*.txt"], f"{tmp_path}/output"
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            run_job, spark, "keep_word_counts", *paths, every="1 second"
        )
        try:
            wait_until(lambda: spark.streams.active)
            (tmp_path / "inbox/1.draft").rename(tmp_path / "inbox/1.txt")
            wait_until((tmp_path / "output/checkpoint/commits/0").exists)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(job_future.result()) == [("a", 2)]


def test_file_with_old_modification_time_is_processed(follow, tmp_path):
    follow("keep_word_counts", {"new.txt": ["a"]})
    write_files(tmp_path / "inbox", {"old.txt": ["a"]})
    os.utime(tmp_path / "inbox/old.txt", (10**9, 10**9))
    assert collect_sorted_rows(follow("keep_word_counts", {})) == [("a", 2)]


def test_latest_profile_uses_arrival_order_for_text_input(follow):
    follow(
        "keep_latest_profiles",
        {"z.txt": ["ann @a 1 1 1", "bo @b 2 2 2", "bo @b 3 3 3"]},
    )
    accounts_df = follow("keep_latest_profiles", {"a.txt": ["ann @a 4 5 6"]})
    assert collect_sorted_rows(accounts_df.drop("line_id")) == [
        ("ann", 4, 5, 6, 2),
        ("bo", 3, 3, 3, 2),
    ]


def test_late_reading_merges_sessions_across_midnight(follow):
    readings = [
        "s 202401012200 1",
        "s 202401012300 2",
        "s 202401020130 9",
        "s 202401020300 3",
    ]
    assert follow("keep_station_sessions", {"1.txt": readings}).count() == 3
    assert collect_sorted_rows(
        follow("keep_station_sessions", {"2.txt": ["s 202401020015 4"]})
    ) == [
        ("s", datetime(2024, 1, 1, 22), datetime(2024, 1, 2, 1, 30), 4, 9),
        ("s", datetime(2024, 1, 2, 3), datetime(2024, 1, 2, 3), 1, 3),
    ]


def test_late_readings_go_to_side_output(spark, follow, tmp_path):
    write_files(tmp_path / "inbox", {"1.txt": ["s 202401010059 1", "s 202401010100 2"]})
    received_at = datetime(2024, 1, 2, 1, tzinfo=UTC).timestamp()
    os.utime(tmp_path / "inbox/1.txt", (received_at, received_at))
    windows_df = follow("keep_reading_windows", {})
    assert collect_sorted_rows(windows_df) == [
        ("s", datetime(2024, 1, 1), 1, 1, 2, 2, 2.0)
    ]
    late_df = spark.read.parquet(f"{tmp_path}/output/late").select(
        "reading_time", "received_at"
    )
    assert collect_sorted_rows(late_df) == [
        (datetime(2024, 1, 1, 0, 59), datetime(2024, 1, 2, 1))
    ]


def test_alert_is_raised_once_and_only_beyond_three_stddevs(follow, tmp_path):
    january_lines = [
        make_weather_line(datetime(2000, 1, day, 0), 10 * (day % 2))
        for day in range(1, 31)
    ]
    station_files = {
        "hrly_00001.txt": january_lines,
        "hrly_00002.txt": january_lines[1:],
    }
    archive_dir = write_files(tmp_path / "archive", station_files)
    readings = [
        "00001 202401010000 20",
        "00001 202401010100 21",
        "00002 202401010000 99",
    ]
    follow("keep_temperature_alerts", {"1.txt": readings}, archive_dir)
    delete_last_commit(tmp_path / "output")
    next_batch = [readings[1], "00001 202401020000 -11", "00001 202402010000 99"]
    assert collect_sorted_rows(
        follow("keep_temperature_alerts", {"2.txt": next_batch}, archive_dir)
    ) == [
        (None, "00001", datetime(2024, 1, 1, 1), 21, 5.0, 5.0),
        (None, "00001", datetime(2024, 1, 2), -11, 5.0, 5.0),
    ]


def test_enriched_readings_are_partitioned_by_route(follow, tmp_path):
    lookup_dir = write_files(tmp_path / "register", {"s.txt": ["s Old x", "s New y"]})
    readings = ["s 202401010000 1", "t 202401010000 2"]
    enriched_df = follow("keep_enriched_readings", {"1.txt": readings}, lookup_dir)
    assert collect_sorted_rows(enriched_df.select("route", "station_name")) == [
        ("matched", "New"),
        ("unmatched", None),
    ]
    partition_names = {path.name for path in (tmp_path / "output/rows").glob("route=*")}
    assert partition_names == {"route=matched", "route=unmatched"}

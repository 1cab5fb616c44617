"""Tests for write partitioning in the typed weather load, using synthetic observations."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq

from linemill.plans.weather.tables import load_observations
from linemill.runtime import settings
from tests.support import create_lines_df, session_settings, make_weather_line


def test_load_limits_rows_per_writer_for_large_year(spark, tmp_path):
    hours = [datetime(2001, 1, 1) + timedelta(hours=n) for n in range(600)]
    lines = create_lines_df(
        spark, {"w/hrly_00001.txt": [make_weather_line(hour, 5) for hour in hours]}
    )
    with session_settings(spark, {settings.TASK_ROWS_KEY: "300"}):
        observations_df = load_observations(lines.union(lines), str(tmp_path / "table"))
    assert sorted(row.obs_hour for row in observations_df.collect()) == hours
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.rglob("part-*")
        )
        <= 300
    )

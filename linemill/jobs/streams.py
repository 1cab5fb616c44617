"""Streaming jobs that watch an inbox directory and incrementally update the output table.

Without ``--every``, a job processes the files that arrived since its last run and then stops.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.registry import job, register
from linemill.plans.stations.feeds import get_current_register
from linemill.plans.weather.observations import parse_hourly_temperatures
from linemill.sources.lines import read_lines, stream_lines
from linemill.streaming import accounts, alerts, readings, totals


@job
def keep_enriched_readings(
    spark: SparkSession,
    stations: str,
    inbox: str,
    output: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich readings with station name and region, and append them partitioned by route."""
    station_register = get_current_register(read_lines(spark, stations))
    lines = stream_lines(spark, inbox, files_per_batch)
    return readings.keep_enriched_readings(lines, station_register, output, every)


@job
def keep_temperature_alerts(
    spark: SparkSession,
    weather: str,
    inbox: str,
    output: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append readings that are outliers against their station's historical monthly normal."""
    normals = alerts.compute_monthly_normals(
        parse_hourly_temperatures(read_lines(spark, weather))
    )
    return alerts.write_temperature_alerts(
        stream_lines(spark, inbox, files_per_batch), normals, output, every
    )


def _run_stream(
    keep: Callable[[DataFrame, str, str | None], DataFrame],
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    return keep(stream_lines(spark, inbox, files_per_batch), output, every)


for _keep in (
    totals.keep_word_counts,
    totals.keep_station_means,
    totals.keep_address_counts,
    accounts.keep_latest_profiles,
    accounts.keep_search_leaders,
    readings.keep_distinct_readings,
    readings.keep_reading_windows,
    readings.keep_station_sessions,
):
    register(_keep, partial(_run_stream, _keep))

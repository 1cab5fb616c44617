"""Detect anomalies in live readings by comparing them with historical monthly normals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt

from linemill.operators.joins import skew_aware_join
from linemill.plans.stations.feeds import parse_measured_readings
from linemill.plans.weather.observations import read_hourly_temperatures
from linemill.runtime.scratch import Snapshot, scratch_path
from linemill.sources.stored_table import StoredTable
from linemill.streaming.readings import partition_by_day
from linemill.streaming.runner import for_each_batch, read_table_stream

_READING_COLUMNS = ["line_id", "station", "reading_time", "temperature"]
_ALERTS_SCHEMA = (
    "line_id bigint, station string, reading_time timestamp_ntz, temperature int, "
    "normal_temp double, spread double"
)


def compute_monthly_normals(
    hourly_temperatures: DataFrame, min_hours: int = 30
) -> DataFrame:
    """Compute ``hours``, ``total`` and ``scatter`` of temperatures per ``station`` and ``month``.

    Groups with fewer than ``min_hours`` observations are dropped. ``scatter`` is the population
    variance multiplied by ``hours`` squared, so it is always an integer.
    """
    temperature = col("temperature").cast("bigint")
    count = F.count("*")
    total = F.sum(temperature).cast("decimal(19, 0)")
    scaled_variance = (
        count * F.sum(temperature * temperature).cast("decimal(19, 0)") - total * total
    )
    return (
        hourly_temperatures.groupBy("station", F.month("obs_date").alias("month"))
        .agg(
            count.alias("hours"), total.alias("total"), scaled_variance.alias("scatter")
        )
        .filter(col("hours") >= min_hours)
    )


def write_temperature_alerts(
    lines: DataFrame,
    normals: DataFrame,
    output: str,
    every: str | None = None,
    z_threshold: int = 3,
) -> DataFrame:
    """Append one alert per reading more than ``z_threshold`` standard deviations from its normal.

    The normals are read once at startup. The comparison uses integer arithmetic, so rounding
    errors cannot trigger an alert for a reading exactly at the threshold.
    """
    partition_spec = partition_by_day("reading_time")
    table = StoredTable(
        lines.sparkSession,
        output,
        _ALERTS_SCHEMA,
        _READING_COLUMNS,
        partition=partition_spec,
    )
    normals_snapshot = Snapshot(normals)
    scaled_deviation = col("temperature") * col("hours") - col("total")

    def process_batch(batch: DataFrame, _: str) -> None:
        joined = skew_aware_join(batch, normals_snapshot, ["station", "month"])
        table.append_unseen(
            joined.filter(
                scaled_deviation * scaled_deviation > z_threshold**2 * col("scatter")
            ).select(
                *_READING_COLUMNS,
                (col("total").cast("double") / col("hours")).alias("normal_temp"),
                (sqrt("scatter") / col("hours")).alias("spread"),
            )
        )

    month = F.month(col("reading_time").cast("date")).alias("month")
    for_each_batch(
        parse_measured_readings(lines).select(*_READING_COLUMNS, month),
        process_batch,
        output,
        every,
    )
    return table.read()


def stream_temperature_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streamed readings with the archive's monthly normals and store the alerts."""
    normals = compute_monthly_normals(read_hourly_temperatures(spark, data_dir))
    lines = read_table_stream(spark, data_dir, "reading_lines")
    return write_temperature_alerts(lines, normals, scratch_path(spark, "alerts"))

"""Data quality checks for the station register and live feed: changes, delays and conflicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from linemill.functions.times import to_epoch_minutes
from linemill.operators.ordering import (
    exact_quantile,
    prefix_scan,
    cumulative_value_counts,
)
from linemill.plans.stations.feeds import (
    parse_measured_readings,
    parse_station_versions,
)
from linemill.sources.lines import read_table


def detect_register_changes(versions: DataFrame) -> DataFrame:
    """Return register records whose name or region differs from the station's previous version."""
    entries = versions.withColumn("entry", struct("line_id", "station_name", "region"))
    with_previous = prefix_scan(
        entries, ["line_id"], ["station"], maxima=["entry"]
    ).selectExpr(
        "station",
        "line_id",
        "entry_before.station_name AS old_name",
        "station_name AS new_name",
        "entry_before.region AS old_region",
        "region AS new_region",
    )
    return with_previous.filter("old_name <> new_name OR old_region <> new_region")


def compute_arrival_delays(
    readings: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact per-station percentiles of event-to-arrival delay, in whole minutes.

    ``early_count`` counts readings received before their event time, which suggests clock skew.
    """
    delay = to_epoch_minutes(col("received_at")) - to_epoch_minutes(col("reading_time"))
    delays = readings.dropna(subset="received_at").select(
        "station", delay.alias("delay")
    )
    per_station = cumulative_value_counts(delays, "delay", ["station"]).groupBy(
        "station"
    )
    return per_station.agg(
        F.sum("copies").alias("reading_count"),
        F.sum(when(col("delay") < 0, col("copies")).otherwise(0)).alias("early_count"),
        *(exact_quantile("delay", p / 100).alias(f"delay_p{p}") for p in percentiles),
        F.max("delay").alias("longest_delay"),
    )


def find_reading_conflicts(readings: DataFrame) -> DataFrame:
    """Return the ``(station, reading_time)`` keys that have conflicting temperatures."""
    reading_stats = readings.groupBy("station", "reading_time").agg(
        count("*").alias("reading_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        max_by("temperature", "line_id").alias("latest_temp"),
    )
    return reading_stats.filter(col("min_temp") < col("max_temp"))


def station_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List station name and region changes, which latest-version lookups do not show."""
    return detect_register_changes(
        parse_station_versions(read_table(spark, data_dir, "station_lines"))
    )


def reading_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per station to help choose a late-data threshold."""
    return compute_arrival_delays(
        parse_measured_readings(read_table(spark, data_dir, "reading_lines"))
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were resent with a different temperature."""
    return find_reading_conflicts(
        parse_measured_readings(read_table(spark, data_dir, "reading_lines"))
    )

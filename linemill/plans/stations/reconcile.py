"""Reconcile the reading and weather feeds against the station register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from linemill.operators.columns import tagged_union
from linemill.operators.joins import semi_join
from linemill.operators.sketches import apply_bloom_filter
from linemill.plans.stations.feeds import (
    parse_raw_readings,
    read_register,
    parse_station_versions,
)
from linemill.plans.weather.observations import station_from_file_name
from linemill.runtime.scratch import scratch_path
from linemill.sources.layouts import Field, SplitLayout
from linemill.sources.lines import read_table, table_path
from linemill.sources.records import read_tagged
from linemill.sources.tables import write_table

_COMMON_FEED_LAYOUT = SplitLayout(
    [Field("station", 1), Field("field_2", 2), Field("field_3", 3)], exact=True
)


def compute_feed_coverage(
    register: DataFrame, readings: DataFrame, weather_lines: DataFrame
) -> DataFrame:
    """Each known station's rows in both feeds, and whether it is active, silent or unregistered."""
    feed_rows = tagged_union(
        {
            "reading": readings.select("station"),
            "weather": weather_lines.select(
                station_from_file_name().alias("station")
            ).dropna(),
        }
    )
    counts = feed_rows.groupBy("station").agg(
        count_if(col("source_tag") == "reading").alias("reading_rows"),
        count_if(col("source_tag") == "weather").alias("weather_rows"),
    )
    status = (
        when(col("station_name").isNull(), "unregistered")
        .when(col("reading_rows").isNull(), "silent")
        .otherwise("active")
    )
    return (
        register.join(counts, "station", "full")
        .select(
            "station",
            "station_name",
            "reading_rows",
            "weather_rows",
            status.alias("status"),
        )
        .fillna(0, ["reading_rows", "weather_rows"])
    )


def write_bloom_filtered_readings(
    readings: DataFrame, stations: DataFrame, path: str
) -> DataFrame:
    """Write the readings that pass a Bloom filter on the station keys, and return those rows."""
    return write_table(apply_bloom_filter(readings, stations, ["station"]), path)


def tagged_source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the register and the readings, tagging each row with its source."""
    sources = {
        "station": (table_path(data_dir, "station_lines"), _COMMON_FEED_LAYOUT),
        "reading": (table_path(data_dir, "reading_lines"), _COMMON_FEED_LAYOUT),
    }
    return read_tagged(spark, sources)


def registered_readings_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the readings to registered stations with a semi join."""
    readings = parse_raw_readings(read_table(spark, data_dir, "reading_lines"))
    stations = parse_station_versions(read_table(spark, data_dir, "station_lines"))
    return semi_join(readings, stations, ["station"])


def approx_reading_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop nearly all readings of unregistered stations, and count what is left per station."""
    readings = parse_raw_readings(read_table(spark, data_dir, "reading_lines"))
    stations = parse_station_versions(read_table(spark, data_dir, "station_lines"))
    filtered = write_bloom_filtered_readings(
        readings, stations, scratch_path(spark, "readings")
    )
    return filtered.groupBy("station").agg(count("*").alias("reading_rows"))


def station_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the register with both feeds, to find silent and unregistered stations."""
    return compute_feed_coverage(
        read_register(spark, data_dir),
        parse_raw_readings(read_table(spark, data_dir, "reading_lines")),
        read_table(spark, data_dir, "weather_lines"),
    )

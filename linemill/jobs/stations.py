"""File jobs that join station and reading records, each read as three unvalidated string fields.

The station register is not assumed to be small. Its size and maximum row count per station
determine whether to use a broadcast join or a shuffle join that splits skewed keys.
"""

from pyspark.sql import DataFrame, SparkSession

from linemill.jobs.registry import job, run_on_tables
from linemill.operators.joins import lookup_join, many_to_many_join, prefiltered_join
from linemill.plans.stations.feeds import (
    RAW_READING_LAYOUT,
    STATION_LAYOUT,
    parse_station_versions,
)
from linemill.plans.stations.reconcile import write_bloom_filtered_readings
from linemill.sources.delimited import read_delimited, write_delimited
from linemill.sources.lines import read_lines
from linemill.sources.records import read_records

_JOIN_KEYS = ["station"]
_ALL_COLUMNS = ["station", "station_name", "region", "reading_time", "temperature"]


@job
def station_lookup_join(
    spark: SparkSession, stations: str, readings: str, output: str
) -> DataFrame:
    """Enrich each reading with its station's latest name and region."""
    versions = parse_station_versions(read_lines(spark, stations))
    joined = lookup_join(
        read_records(spark, readings, RAW_READING_LAYOUT),
        versions,
        _JOIN_KEYS,
        "line_id",
    )
    return _write(joined.select(*_ALL_COLUMNS), output)


@job
def station_many_to_many_join(
    spark: SparkSession, stations: str, readings: str, output: str
) -> DataFrame:
    """Join every station record to every reading for the same station."""
    joined = many_to_many_join(
        read_records(spark, readings, RAW_READING_LAYOUT),
        read_records(spark, stations, STATION_LAYOUT),
        _JOIN_KEYS,
    )
    return _write(joined.select(*_ALL_COLUMNS), output)


@job
def station_name_join(
    spark: SparkSession, stations: str, readings: str, output: str
) -> DataFrame:
    """Join readings to every listed name of their station, sorting each output file by station."""
    names = read_records(spark, stations, STATION_LAYOUT).drop("region")
    joined = many_to_many_join(
        read_records(spark, readings, RAW_READING_LAYOUT), names, _JOIN_KEYS
    )
    enriched = joined.select("station", "station_name", "reading_time", "temperature")
    return _write(enriched.sortWithinPartitions("station"), output)


@job
def station_prefiltered_join(
    spark: SparkSession, keys: str, stations: str, readings: str, output: str
) -> DataFrame:
    """Join station records to readings for only the stations listed in a key file."""
    joined = prefiltered_join(
        read_records(spark, readings, RAW_READING_LAYOUT),
        read_records(spark, stations, STATION_LAYOUT),
        read_records(spark, keys, STATION_LAYOUT),
        _JOIN_KEYS,
    )
    return _write(joined.select(*_ALL_COLUMNS), output)


@job
def reading_prefilter(
    spark: SparkSession, stations: str, readings: str, output: str
) -> DataFrame:
    """Write a table of readings Bloom-filtered to listed stations; false positives may remain."""
    return write_bloom_filtered_readings(
        read_records(spark, readings, RAW_READING_LAYOUT),
        read_records(spark, stations, STATION_LAYOUT),
        output,
    )


def _write(joined: DataFrame, output: str) -> DataFrame:
    write_delimited(joined, output)
    return read_delimited(joined.sparkSession, output, joined.schema)


def station_lookup_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`station_lookup_join` on the stations and readings in ``data_dir``."""
    return run_on_tables(
        spark, "station_lookup_join", data_dir, "station_lines", "reading_lines"
    )


def station_many_to_many_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`station_many_to_many_join` on the stations and readings in ``data_dir``."""
    tables = ("station_lines", "reading_lines")
    return run_on_tables(spark, "station_many_to_many_join", data_dir, *tables)


def station_name_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`station_name_join` on the stations and readings in ``data_dir``."""
    return run_on_tables(
        spark, "station_name_join", data_dir, "station_lines", "reading_lines"
    )


def station_prefiltered_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`station_prefiltered_join` on ``data_dir``, using its stations as the key file."""
    tables = ("station_lines", "station_lines", "reading_lines")
    return run_on_tables(spark, "station_prefiltered_join", data_dir, *tables)

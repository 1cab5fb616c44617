"""Record layouts for the station register and the live readings feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from linemill.functions.numbers import to_int
from linemill.functions.times import to_minute
from linemill.operators.aggregates import latest_per_key
from linemill.plans.weather.observations import MISSING
from linemill.sources.layouts import BAD_TIME, Field, SplitLayout
from linemill.sources.lines import read_table

STATION_LAYOUT = SplitLayout(
    [Field("station", 1), Field("station_name", 2), Field("region", 3)], exact=True
)
RAW_READING_LAYOUT = SplitLayout(
    [Field("station", 1), Field("reading_time", 2), Field("temperature", 3)], exact=True
)
READING_LAYOUT = SplitLayout(
    [
        Field("station", 1),
        Field("reading_time", 2, to_minute, BAD_TIME),
        Field("temperature", 3, to_int, missing=MISSING),
    ],
    exact=True,
)


def _parse_archive_station(text: Column) -> Column:
    return when(text.rlike(r"\A[0-9]{5}\z"), text)


def _parse_archive_temperature(text: Column) -> Column:
    return when(to_int(text).between(MISSING, 99_999), to_int(text))


# Station and temperature must each fit the archive's five-character fixed-width fields.
ARCHIVABLE_READING_LAYOUT = SplitLayout(
    [
        Field("station", 1, _parse_archive_station, "bad_station"),
        Field("reading_time", 2, to_minute, BAD_TIME),
        Field("temperature", 3, _parse_archive_temperature, missing=MISSING),
    ],
    exact=True,
)


def parse_station_versions(lines: DataFrame) -> DataFrame:
    """Parse well-formed register lines into ``(line_id, station, station_name, region)``."""
    return STATION_LAYOUT.records(lines).select(
        "line_id", "station", "station_name", "region"
    )


def get_current_register(lines: DataFrame) -> DataFrame:
    """Return the latest ``(station, station_name, region)`` record for each station."""
    return latest_per_key(parse_station_versions(lines), ["station"], "line_id").drop(
        "line_id"
    )


def parse_raw_readings(lines: DataFrame) -> DataFrame:
    """Return ``(line_id, station, reading_time, temperature)`` with fields as unvalidated strings."""
    return RAW_READING_LAYOUT.records(lines).select(
        "line_id", "station", "reading_time", "temperature"
    )


def parse_measured_readings(lines: DataFrame) -> DataFrame:
    """Parse readings with a valid timestamp and a non-missing temperature into typed columns."""
    return READING_LAYOUT.records(lines).dropna(subset="temperature")


def read_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current station register from ``data_dir``; see :func:`get_current_register`."""
    return get_current_register(read_table(spark, data_dir, "station_lines"))

"""Fixed-width layout of hourly weather files and the base DataFrames used by all analyses.

All temperatures are in tenths of a degree.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    day,
    expr,
    format_string,
    length,
    lit,
    month,
    posexplode,
    substring,
    trim,
    unix_date,
    when,
    year,
)

from linemill.functions.numbers import to_int
from linemill.functions.times import from_epoch_hours, to_hour, to_hour_of_day
from linemill.operators.columns import evaluate_once
from linemill.sources.layouts import BAD_TIME, Field, FixedWidthLayout
from linemill.sources.lines import read_table

MISSING = -9999
BAD_FILE_NAME = "bad_file_name"


def _parse_station_id(text: Column) -> Column:
    return when(length(text) == 5, text)


def _measure_field(name: str, start: int, end: int) -> Field:
    return Field(name, (start, end), lambda text: to_int(trim(text)), missing=MISSING)


OBSERVATION_LAYOUT = FixedWidthLayout(
    [
        Field("station", (6, 10), _parse_station_id, BAD_FILE_NAME, source="file_name"),
        Field("obs_hour", (1, 13), to_hour, BAD_TIME),
        _measure_field("temperature", 15, 19),
        _measure_field("dew_point", 20, 25),
        _measure_field("pressure", 26, 31),
        _measure_field("wind_direction", 32, 37),
        _measure_field("wind_speed", 38, 43),
        _measure_field("sky_cover", 44, 49),
        _measure_field("rain_1h", 50, 55),
        _measure_field("rain_6h", 56, 61),
    ]
)
MEASURE_COLUMNS = [
    field.name for field in OBSERVATION_LAYOUT.fields if field.missing == MISSING
]
STATION_TEMPERATURE_LAYOUT = OBSERVATION_LAYOUT.only("station", "temperature")
HOURLY_TEMPERATURE_LAYOUT = OBSERVATION_LAYOUT.only(
    "station", "obs_hour", "temperature"
)
_DAY_AND_HOUR_LAYOUT = FixedWidthLayout(
    [
        *STATION_TEMPERATURE_LAYOUT.fields,
        Field("day", (1, 11)),
        Field("hour", (12, 13), to_hour_of_day),
    ]
)


def station_from_file_name() -> Column:
    """Extract the station ID from a ``file_name`` such as ``hrly_04711.txt``; null if absent."""
    return _parse_station_id(substring("file_name", 6, 5))


def format_observation_line(hour: Column, temperature: Column) -> Column:
    """Format a fixed-width line with every measure except temperature marked as missing."""
    fields = [year(hour), month(hour), day(hour), F.hour(hour), temperature]
    return format_string(
        "%04d %02d %02d %02d%6d" + f" {MISSING}" * (len(MEASURE_COLUMNS) - 1), *fields
    )


def parse_station_temperatures(lines_df: DataFrame) -> DataFrame:
    """Parse ``(station, temperature)`` from lines that have both. The date is not parsed."""
    return (
        STATION_TEMPERATURE_LAYOUT.records(lines_df)
        .select("station", "temperature")
        .dropna()
    )


def parse_hourly_temperatures(lines_df: DataFrame) -> DataFrame:
    """Return the latest non-null ``temperature`` for each ``station`` and hour.

    Time columns are ``obs_hour``, its date ``obs_date``, and ``hour_no`` (hours since the epoch).

    Each task aggregates a station's day into one row with a 24-element array. This shuffles far
    fewer rows, keeps a day's hours colocated for later steps, and validates the date once per
    group instead of once per line.
    """
    hourly_aggs = [
        expr(f"max_by(temperature, if(hour = {n}, line_id, NULL))") for n in range(24)
    ]
    midnight = to_hour(concat("day", lit("00")))
    daily_df = (
        _DAY_AND_HOUR_LAYOUT.records(lines_df)
        .dropna(subset="temperature")
        .groupBy("station", "day")
        .agg(array(*hourly_aggs).alias("slots"))
    )
    hourly_df = (
        evaluate_once(daily_df, obs_date=midnight.cast("date"))
        .select("station", "obs_date", posexplode("slots").alias("hour", "temperature"))
        .dropna()
        .withColumn("hour_no", unix_date("obs_date") * 24 + col("hour"))
    )
    obs_hour = from_epoch_hours(col("hour_no")).alias("obs_hour")
    return hourly_df.select("station", "obs_date", obs_hour, "hour_no", "temperature")


def read_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather lines in ``data_dir`` and apply :func:`parse_station_temperatures`."""
    return parse_station_temperatures(read_table(spark, data_dir, "weather_lines"))


def read_hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather lines in ``data_dir`` and apply :func:`parse_hourly_temperatures`."""
    return parse_hourly_temperatures(read_table(spark, data_dir, "weather_lines"))

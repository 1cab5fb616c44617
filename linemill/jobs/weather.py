"""File jobs for fixed-width weather observations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    max_by,
    minute,
    struct,
    when,
    xxhash64,
)

from linemill.functions.times import from_epoch_hours, to_epoch_hours
from linemill.jobs.malformed import checked_records
from linemill.jobs.registry import job, run_on_tables
from linemill.operators.aggregates import truncated_mean
from linemill.plans.stations.feeds import ARCHIVABLE_READING_LAYOUT
from linemill.plans.weather.observations import (
    OBSERVATION_LAYOUT,
    STATION_TEMPERATURE_LAYOUT,
    parse_hourly_temperatures,
    format_observation_line,
)
from linemill.plans.weather.tables import (
    TemperatureTable,
    load_observations,
    write_daily_summary,
)
from linemill.sources.delimited import write_delimited
from linemill.sources.layouts import Layout
from linemill.sources.lines import (
    offset_line_ids,
    is_line_table,
    number_lines,
    read_lines,
)
from linemill.sources.raw_files import write_files


@job
def station_mean_temperature(
    spark: SparkSession, weather: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Write each station's mean temperature, truncated toward zero."""
    return _write_means(
        spark, weather, STATION_TEMPERATURE_LAYOUT, col("station"), output, strict
    )


@job
def overall_mean_temperature(
    spark: SparkSession,
    weather: str,
    output: str,
    *,
    label: str = "weatherStationId",
    strict: bool = False,
) -> DataFrame:
    """Write the global mean temperature as one labeled row, or no rows if all are missing."""
    layout = OBSERVATION_LAYOUT.only("temperature")
    return _write_means(
        spark, weather, layout, lit(label).alias("station"), output, strict
    )


def _write_means(
    spark: SparkSession,
    weather: str,
    layout: Layout,
    group_key: Column,
    output: str,
    strict: bool,
) -> DataFrame:
    lines = read_lines(spark, weather)
    mean = truncated_mean("temperature").alias("mean_temp")
    with checked_records(
        lines, layout, output, strict, [group_key], [mean]
    ) as aggregated:
        means = aggregated.dropna(subset="mean_temp")
        write_delimited(means, output)
    return means


@job
def weather_load(spark: SparkSession, weather: str, output: str) -> DataFrame:
    """Load weather files into a typed table partitioned by year, quarantining malformed lines."""
    return load_observations(read_lines(spark, weather, numbered=True), output)


@job
def weather_daily(spark: SparkSession, weather: str, output: str) -> DataFrame:
    """Write a table of daily minimum, maximum and mean temperatures per station."""
    return write_daily_summary(
        parse_hourly_temperatures(read_lines(spark, weather)), output
    )


@job
def weather_merge(
    spark: SparkSession,
    weather: str,
    output: str,
    *,
    corrections: bool = False,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert base records or corrections into the hourly temperature table at the output path.

    Among records of the same kind for one hour, the last one loaded takes precedence. Previously
    merged deliveries are skipped. Text files without a delivery ID are identified by content hash.
    """
    table = TemperatureTable(spark, output)
    lines = read_lines(spark, weather, numbered=True)
    if not is_line_table(weather):
        checksum = bit_xor(xxhash64("line_id", "file_name", "line"))
        delivery = (
            delivery
            or lines.agg(concat_ws("-", count("*"), F.hex(checksum))).first()[0]
        )
        # Text files are numbered at load time, so offset their line IDs past earlier deliveries.
        lines = offset_line_ids(lines, table.version)
    (table.add_corrections if corrections else table.add_base)(lines, delivery)
    return table.read()


@job
def reading_archive(
    spark: SparkSession, readings: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Convert live readings to one fixed-width hourly file per station for the weather jobs.

    Keep the earliest non-null temperature in each hour, breaking ties by the highest line ID.
    """
    lines = read_lines(spark, readings)
    reading_time = col("reading_time")
    precedence = when(
        col("temperature").isNotNull(), struct(-minute(reading_time), "line_id")
    )
    first_temp = max_by("temperature", precedence).alias("temperature")
    group_keys = ["station", to_epoch_hours(reading_time).alias("hour_no")]
    with checked_records(
        lines, ARCHIVABLE_READING_LAYOUT, output, strict, group_keys, [first_temp]
    ) as hourly:
        line = format_observation_line(
            from_epoch_hours(col("hour_no")), col("temperature")
        )
        file_chunks = hourly.dropna().select(
            format_string("hrly_%s.txt", "station").alias("file_name"),
            "hour_no",
            concat(line, lit("\n")).cast("binary").alias("content"),
        )
        write_files(file_chunks, output, order_by="hour_no")
    return read_lines(spark, output)


def reading_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reading_archive` on ``data_dir`` and number the lines of each output file."""
    archived = run_on_tables(spark, "reading_archive", data_dir, "reading_lines")
    numbered = number_lines(archived, per=["file_name"])
    return numbered.selectExpr("file_name", "line_id AS line_no", "line")


def station_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`station_mean_temperature` on the weather lines in ``data_dir``."""
    return run_on_tables(spark, "station_mean_temperature", data_dir, "weather_lines")


def overall_mean_temperature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`overall_mean_temperature` on the weather lines in ``data_dir``."""
    return run_on_tables(spark, "overall_mean_temperature", data_dir, "weather_lines")

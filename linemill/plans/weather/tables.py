"""Persisted weather tables: typed observations, daily summaries and corrected hourly temperatures."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from linemill.operators.aggregates import latest_per_key
from linemill.plans.weather.observations import (
    HOURLY_TEMPERATURE_LAYOUT,
    OBSERVATION_LAYOUT,
    read_hourly_temperatures,
)
from linemill.runtime import settings
from linemill.runtime.scratch import scratch_path
from linemill.sources.layouts import is_accepted
from linemill.sources.lines import FILE_KEYS, read_table
from linemill.sources.stored_table import PartitionSpec, StoredTable
from linemill.sources.tables import write_table

_STATION_HOUR_KEYS = ["station", "obs_hour"]
_TASKS_PER_SHUFFLE_PARTITION = 8


def load_observations(lines_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite the typed table and quarantine at ``output_path`` and return the accepted rows.

    Each ``line_id`` is written once, to one of two partitions. ``outcome=accepted`` holds the
    fully parsed lines, partitioned by year. ``outcome=quarantined`` holds the rest, along with
    their ``folder``, ``file_name``, ``line`` and ``reason``. Both come from a single write, so
    the lines are parsed once and the two partitions always belong to the same run.
    """
    columns = ["line_id", *OBSERVATION_LAYOUT.names]
    rejection = when(
        ~is_accepted(), struct(*FILE_KEYS, "line", col("status").alias("reason"))
    )
    parsed_df = OBSERVATION_LAYOUT.parse(lines_df).select(
        *columns, rejection.alias("refusal")
    )

    is_valid = col("refusal").isNull()
    classified_df = parsed_df.select(
        *columns,
        "refusal.*",
        when(is_valid, "accepted").otherwise("quarantined").alias("outcome"),
        when(is_valid, year("obs_hour")).alias("obs_year"),
    )
    # A single shuffle colocates duplicates and spreads each output partition across writer tasks.
    partition_cols = ["outcome", "obs_year"]
    spark = lines_df.sparkSession
    # Scale salt buckets and tasks with the input so a bucket fits in memory even if one year has all rows.
    min_buckets = lines_df.count() / settings.get_task_rows(spark)
    num_tasks = max(
        settings.get_shuffle_partitions(spark),
        math.ceil(min_buckets * _TASKS_PER_SHUFFLE_PARTITION),
    )
    num_buckets = math.ceil(num_tasks / _TASKS_PER_SHUFFLE_PARTITION)
    salted_df = classified_df.withColumn(
        "_share", pmod(xxhash64("line_id"), lit(num_buckets))
    )
    deduped_df = (
        salted_df.repartition(num_tasks, *partition_cols, "_share")
        .distinct()
        .drop("_share")
    )
    written_df = write_table(
        deduped_df,
        output_path,
        partition_by=partition_cols,
        sort_by=_STATION_HOUR_KEYS,
        arranged=True,
    )
    return written_df.filter(col("outcome") == "accepted").select(*columns)


def write_daily_summary(hourly_df: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with daily min, max and mean per station and return the table."""
    daily_df = hourly_df.groupBy("station", "obs_date").agg(
        count("*").alias("hour_count"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        avg("temperature").alias("mean_temp"),
    )
    return write_table(daily_df, output_path)


class TemperatureTable:
    """Persisted temperatures keyed by station and hour, with corrections applied as upserts.

    A correction overrides a base record regardless of arrival order, even if it nulls the value.
    Merges are idempotent, and each ``batch_id`` is applied only once.
    """

    _SCHEMA = "station string, obs_hour timestamp_ntz, line_id bigint, temperature int, origin string"

    def __init__(self, spark: SparkSession, path: str):
        partition_spec = PartitionSpec("obs_year", year("obs_hour"))
        self._table = StoredTable(
            spark,
            path,
            self._SCHEMA,
            _STATION_HOUR_KEYS,
            _merge_hourly_versions,
            partition_spec,
        )

    @property
    def version(self) -> int:
        """The table version, which increases with every merge."""
        return self._table.version

    def add_base(self, lines_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert regular weather lines."""
        self._merge(lines_df, "base", batch_id)

    def add_corrections(self, lines_df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert late-arriving and corrected lines."""
        self._merge(lines_df, "inserted", batch_id)

    def read(self) -> DataFrame:
        """Read the table. ``origin`` is ``base``, ``inserted``, or ``updated`` if an hour has both."""
        return self._table.read().drop("line_id")

    def _merge(self, lines_df: DataFrame, origin: str, batch_id: str | None) -> None:
        versions = HOURLY_TEMPERATURE_LAYOUT.records(lines_df).select(
            *_STATION_HOUR_KEYS, "line_id", "temperature"
        )
        latest_df = latest_per_key(versions, _STATION_HOUR_KEYS, "line_id")
        change_id = batch_id and f"{origin} {batch_id}"
        self._table.merge(latest_df.withColumn("origin", lit(origin)), change_id)


def _merge_hourly_versions(versions: DataFrame) -> DataFrame:
    correction_id = when(col("origin") != "base", col("line_id"))
    has_correction = F.max(correction_id).isNotNull()
    temperature = when(has_correction, max_by("temperature", correction_id)).otherwise(
        max_by("temperature", "line_id")
    )
    origin = (
        when(~has_correction, "base")
        .when(bool_or(col("origin") != "inserted"), "updated")
        .otherwise("inserted")
    )
    return versions.groupBy(*_STATION_HOUR_KEYS).agg(
        coalesce(F.max(correction_id), F.max("line_id")).alias("line_id"),
        temperature.alias("temperature"),
        origin.alias("origin"),
    )


def weather_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weather lines into a typed table partitioned by year, quarantining invalid lines."""
    lines_df = read_table(spark, data_dir, "weather_lines")
    return load_observations(lines_df, scratch_path(spark, "weather"))


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly temperatures into a persisted table of daily lows, highs and means."""
    hourly_df = read_hourly_temperatures(spark, data_dir)
    return write_daily_summary(hourly_df, scratch_path(spark, "daily_summary"))


def weather_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly temperatures, then upsert the lines from the ``corrections`` directories."""
    lines_df = read_table(spark, data_dir, "weather_lines")
    is_correction = col("folder").endswith("corrections")
    table = TemperatureTable(spark, scratch_path(spark, "temperatures"))
    table.add_base(lines_df.filter(~is_correction))
    table.add_corrections(lines_df.filter(is_correction))
    return table.read()

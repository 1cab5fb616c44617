"""Hourly temperature time series per station: cold spells, rolling windows and gap filling."""

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from linemill.functions.numbers import divide_toward_zero
from linemill.functions.times import from_epoch_hours
from linemill.operators.series import BLOCK_TICKS, merge_intervals, apply_series_window
from linemill.plans.weather.observations import read_hourly_temperatures


def find_cold_spells(
    hourly_df: DataFrame, threshold: int = 0, min_hours: int = 6
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours colder than ``threshold``."""
    cold_df = hourly_df.filter(col("temperature") < threshold).selectExpr(
        "station", "hour_no AS first", "hour_no AS last", "temperature AS min_temp"
    )
    block = floor(col("first") / BLOCK_TICKS)
    spells_df = merge_intervals(
        cold_df, ["station"], "first", "last", 2, {"min_temp": F.min}, block
    )
    return spells_df.select(
        "station",
        from_epoch_hours(col("first")).alias("start_hour"),
        from_epoch_hours(col("last")).alias("end_hour"),
        (col("last") - col("first") + 1).cast("bigint").alias("hour_count"),
        "min_temp",
    ).filter(col("hour_count") >= min_hours)


def compute_rolling_statistics(
    hourly_df: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Compute the count, mean and range over a trailing window of ``window_hours`` hours."""
    lookback = window_hours - 1

    def add_rolling_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing = window.rangeBetween(-lookback, 0)
        max_temp = F.max("temperature").over(trailing)
        min_temp = F.min("temperature").over(trailing)
        return df.select(
            "*",
            count("*").over(trailing).alias("window_hours"),
            avg("temperature").over(trailing).alias("window_mean"),
            (max_temp - min_temp).alias("window_range"),
        )

    obs_hour = from_epoch_hours(col("hour_no")).alias("obs_hour")
    return apply_series_window(
        hourly_df, ["station"], "hour_no", add_rolling_stats, before=lookback
    ).select(
        "station",
        obs_hour,
        "temperature",
        "window_hours",
        "window_mean",
        "window_range",
    )


def repair_series(
    hourly_df: DataFrame, spike_threshold: int = 100, max_gap: int = 6
) -> DataFrame:
    """Remove one-hour spikes, then linearly interpolate gaps of up to ``max_gap`` hours.

    A spike is a value more than ``spike_threshold`` above both adjacent hours, or below both.
    """
    hour = col("hour_no")
    temperature = col("temperature")

    def drop_spikes(df: DataFrame, window: WindowSpec) -> DataFrame:
        prev_temp = lag(temperature).over(window)
        next_temp = lead(temperature).over(window)
        has_neighbors = lead(hour).over(window) - lag(hour).over(window) == 2
        is_outlier = (
            temperature > greatest(prev_temp, next_temp) + spike_threshold
        ) | (temperature < least(prev_temp, next_temp) - spike_threshold)
        return (
            df.withColumn("is_spike", coalesce(has_neighbors & is_outlier, lit(False)))
            .filter(~col("is_spike"))
            .withColumns(
                {
                    "hours_to_next": lead(hour).over(window) - hour,
                    "next_temperature": lead(temperature).over(window),
                }
            )
        )

    # The next valid hour can be max_gap + 1 hours ahead, and its spike check needs one more hour.
    despiked_df = apply_series_window(
        hourly_df, ["station"], "hour_no", drop_spikes, before=1, after=max_gap + 2
    )
    span, step = col("hours_to_next"), col("step")
    last_step = when(span <= max_gap + 1, span - 1).otherwise(0)
    weighted_sum = temperature * (span - step) + col("next_temperature") * step
    interpolated = divide_toward_zero(weighted_sum, span)
    return despiked_df.withColumn("step", explode(sequence(lit(0), last_step))).select(
        "station",
        from_epoch_hours(hour + step).alias("obs_hour"),
        when(step > 0, interpolated.cast("int"))
        .otherwise(temperature)
        .alias("temperature"),
        (step > 0).alias("is_filled"),
    )


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of at least six consecutive hours below freezing at each station."""
    return find_cold_spells(read_hourly_temperatures(spark, data_dir))


def rolling_day_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing 24-hour mean and range for every hourly observation."""
    return compute_rolling_statistics(read_hourly_temperatures(spark, data_dir))


def hourly_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each station's hourly series by removing one-hour spikes and filling short gaps."""
    return repair_series(read_hourly_temperatures(spark, data_dir))

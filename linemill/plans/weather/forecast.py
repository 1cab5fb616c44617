"""One-hour-ahead temperature forecasts for each station."""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    pmod,
    sin,
    when,
    year,
)

from linemill.functions.times import from_epoch_hours
from linemill.operators.linear import fit_linear
from linemill.operators.series import apply_series_window
from linemill.plans.weather.observations import read_hourly_temperatures
from linemill.runtime.scratch import Snapshot

# In tenths of a degree. A larger hourly change is treated as a faulty reading.
_MAX_PLAUSIBLE_CHANGE = 60
_LOOKBACK_HOURS = 3


def forecast_held_out_years(
    hourly_temps: DataFrame, first_test_year: int = 2018
) -> DataFrame:
    """Train on the years before ``first_test_year`` and forecast each hour from that year on.

    A linear model predicts the change from the last plausible temperature, using the time of day
    and the station's recent changes as features. With too little training data, the forecast
    falls back to that baseline temperature.
    """
    is_training = year("obs_hour") < first_test_year
    examples = Snapshot(
        _build_lagged_examples(hourly_temps), training=count_if(is_training)
    )
    features, change = _feature_columns(), lit(0.0)
    if examples.metrics["training"] > len(features):
        # Aggregate examples with identical features into at most 24 * 121 * 121 weighted rows.
        observed_change = _clip_change(col("temperature") - col("baseline"))
        train_df = (
            examples.rows.filter(is_training)
            .groupBy("time_of_day", "last_change", "earlier_change")
            .agg(avg(observed_change).alias("label"), count("*").alias("weight"))
        )
        change = fit_linear(
            LinearRegression(solver="normal", regParam=1e-3), train_df, features
        )

    forecast = (col("baseline") + change).alias("forecast")
    return examples.rows.filter(~is_training).select(
        "station", "obs_hour", "temperature", "previous_temp", forecast
    )


def _build_lagged_examples(hourly_temps: DataFrame) -> DataFrame:
    """Build lag features for each observation that has a reading in the previous hour."""

    def add_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        def lagged_temp(offset: int) -> Column:
            is_contiguous = (
                col("hour_no") - lag("hour_no", offset).over(window) == offset
            )
            return when(is_contiguous, lag("temperature", offset).over(window))

        return df.withColumns(
            {f"ago_{n}": lagged_temp(n) for n in range(1, _LOOKBACK_HOURS + 1)}
        )

    history = apply_series_window(
        hourly_temps, ["station"], "hour_no", add_lags, before=_LOOKBACK_HOURS
    )
    lag_1 = col("ago_1")
    lag_2 = col("ago_2")
    lag_3 = col("ago_3")
    last_is_faulty = (
        least(F.abs(lag_1 - lag_2), F.abs(lag_1 - lag_3)) > _MAX_PLAUSIBLE_CHANGE
    )
    return history.filter(lag_1.isNotNull()).select(
        "station",
        from_epoch_hours(col("hour_no")).alias("obs_hour"),
        "temperature",
        lag_1.alias("previous_temp"),
        when(last_is_faulty, lag_2).otherwise(lag_1).alias("baseline"),
        pmod("hour_no", lit(24)).alias("time_of_day"),
        _zero_implausible_change(lag_1 - lag_2).alias("last_change"),
        _zero_implausible_change(lag_2 - lag_3).alias("earlier_change"),
    )


def _feature_columns() -> list[Column]:
    """Return time-of-day harmonics, recent temperature changes and their interaction terms.

    The recent changes indicate the amplitude of the station's daily cycle.
    """
    angle = math.tau * col("time_of_day") / 24
    daily, twice_daily = (
        [sin(cycles * angle), cos(cycles * angle)] for cycles in (1, 2)
    )
    changes = [col("last_change"), col("earlier_change")]
    interactions = [change * harmonic for change in changes for harmonic in twice_daily]
    return [*daily, *twice_daily, *changes, *interactions]


def _zero_implausible_change(change: Column) -> Column:
    return when(F.abs(change) <= _MAX_PLAUSIBLE_CHANGE, change).otherwise(0)


def _clip_change(change: Column) -> Column:
    return greatest(
        lit(-_MAX_PLAUSIBLE_CHANGE), least(lit(_MAX_PLAUSIBLE_CHANGE), change)
    )


def next_hour_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-hour-ahead temperature model, and return its forecasts for 2018 onwards."""
    return forecast_held_out_years(read_hourly_temperatures(spark, data_dir))

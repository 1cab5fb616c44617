"""Temperature summaries by station, month, year and region."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    percentile_approx,
    struct,
    year,
)

from linemill.operators.aggregates import truncated_mean
from linemill.operators.ranking import top_n_rows
from linemill.plans.stations.feeds import read_register
from linemill.plans.weather.observations import (
    MEASURE_COLUMNS,
    OBSERVATION_LAYOUT,
    read_hourly_temperatures,
    read_station_temperatures,
)
from linemill.sources.lines import read_table


def station_means(temperatures_df: DataFrame) -> DataFrame:
    """Return ``(station, mean_temp, temp_count)``, with the mean truncated toward zero."""
    return (
        temperatures_df.dropna(subset="temperature")
        .groupBy("station")
        .agg(
            truncated_mean("temperature").alias("mean_temp"),
            count("*").alias("temp_count"),
        )
    )


def find_warmest_stations(
    temperatures_df: DataFrame, stations_df: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` registered stations per region by long-term mean temperature."""
    enriched_df = station_means(temperatures_df).join(stations_df, "station")
    return top_n_rows(
        enriched_df, [desc("mean_temp"), "station"], n, per=["region"]
    ).select("region", "place", "station", "station_name", "mean_temp", "temp_count")


def compute_temperature_percentiles(
    temperatures_df: DataFrame,
    percentiles: Sequence[int] = (5, 50, 95),
    accuracy: int = 250,
) -> DataFrame:
    """Estimate percentiles per station, with rank error at most its row count / ``accuracy``."""
    fractions = [pct / 100 for pct in percentiles]
    summary_df = temperatures_df.groupBy("station").agg(
        count("*").alias("temp_count"),
        percentile_approx("temperature", fractions, accuracy).alias("points"),
    )
    percentile_cols = [
        get("points", i).alias(f"temp_p{pct:02}") for i, pct in enumerate(percentiles)
    ]
    return summary_df.select("station", "temp_count", *percentile_cols)


def find_yearly_extremes(hourly_df: DataFrame) -> DataFrame:
    """Return each year's ``high`` and ``low``, breaking ties by earliest hour, then station ID."""
    record_cols = ["obs_hour", "station", "temperature"]
    extremes_df = hourly_df.groupBy(_observation_year("obs_date")).agg(
        F.min(struct((-col("temperature")).alias("rank"), *record_cols)).alias("high"),
        F.min(struct(col("temperature").alias("rank"), *record_cols)).alias("low"),
    )
    return extremes_df.unpivot(
        "obs_year", ["high", "low"], "record_kind", "record"
    ).select(
        "obs_year",
        "record_kind",
        "record.temperature",
        "record.station",
        "record.obs_hour",
    )


def compute_monthly_anomalies(hourly_df: DataFrame) -> DataFrame:
    """Compare each station's monthly mean with its mean for that calendar month over all years."""
    month = F.month("obs_date").alias("obs_month")
    monthly_df = hourly_df.groupBy("station", _observation_year("obs_date"), month).agg(
        count("*").alias("hour_count"), F.sum("temperature").alias("temp_sum")
    )
    month_window = Window.partitionBy("station", "obs_month")
    normal_temp = F.sum("temp_sum").over(month_window) / F.sum("hour_count").over(
        month_window
    )
    return (
        monthly_df.withColumn("mean_temp", col("temp_sum") / col("hour_count"))
        .withColumn("normal_temp", normal_temp)
        .withColumn("anomaly", col("mean_temp") - col("normal_temp"))
        .drop("temp_sum")
    )


def compute_region_year_totals(
    hourly_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Compute station count, hour count and mean temperature by region and year, with subtotals.

    Rows are pre-aggregated by station and year to keep the join and cube inputs small.
    """
    yearly_df = (
        hourly_df.groupBy("station", _observation_year("obs_date"))
        .agg(count("*").alias("hours"), F.sum("temperature").alias("temp_sum"))
        .join(stations_df, "station", "left")
        .fillna("unregistered", "region")
    )
    level_names = lit(["region_year", "region", "year", "all"])
    return (
        yearly_df.cube("region", "obs_year")
        .agg(
            get(level_names, grouping_id().cast("int")).alias("total_level"),
            count_distinct("station").alias("station_count"),
            F.sum("hours").alias("hour_count"),
            (F.sum("temp_sum") / F.sum("hours")).alias("mean_temp"),
        )
        .select(
            "total_level",
            "region",
            "obs_year",
            "station_count",
            "hour_count",
            "mean_temp",
        )
    )


def compute_measure_completeness(observations_df: DataFrame) -> DataFrame:
    """Compute the count and fraction of non-null values per station, year and measure."""
    counts_df = observations_df.groupBy("station", _observation_year("obs_hour")).agg(
        count("*").alias("line_count"),
        *(count(name).alias(name) for name in MEASURE_COLUMNS),
    )
    long_df = counts_df.unpivot(
        ["station", "obs_year", "line_count"], MEASURE_COLUMNS, "measure", "value_count"
    )
    completeness = (col("value_count") / col("line_count")).alias("completeness")
    return long_df.select(
        "station", "obs_year", "measure", "line_count", "value_count", completeness
    )


def _observation_year(time_col: str) -> Column:
    return year(time_col).alias("obs_year")


def warmest_stations_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each region's three warmest stations by long-term mean temperature."""
    temperatures_df = read_station_temperatures(spark, data_dir)
    return find_warmest_stations(temperatures_df, read_register(spark, data_dir))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 5th, 50th and 95th temperature percentile."""
    return compute_temperature_percentiles(read_station_temperatures(spark, data_dir))


def yearly_record_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's highest and lowest temperature, and where and when they were measured."""
    return find_yearly_extremes(read_hourly_temperatures(spark, data_dir))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly mean with its long-term normal for that month."""
    return compute_monthly_anomalies(read_hourly_temperatures(spark, data_dir))


def region_year_temperature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperatures by region and year, with subtotals for each and a grand total."""
    hourly_df = read_hourly_temperatures(spark, data_dir)
    return compute_region_year_totals(hourly_df, read_register(spark, data_dir))


def weather_measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each of the eight measures by station and year."""
    return compute_measure_completeness(
        OBSERVATION_LAYOUT.records(read_table(spark, data_dir, "weather_lines"))
    )

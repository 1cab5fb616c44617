"""Long-term temperature trends and climate clustering of stations."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    expr,
    hypot,
    lit,
    sin,
    stddev_pop,
    try_divide,
    year,
)

from linemill.operators.clustering import assign_ntiles, k_means
from linemill.plans.weather.observations import (
    read_hourly_temperatures,
    read_station_temperatures,
)

_HOURS_PER_YEAR = 8766
_HOURS_FROM_1970_TO_2000 = 262_968


def fit_warming_trends(
    hourly_temps: DataFrame, min_years: int = 5, min_months: int = 6
) -> DataFrame:
    """Fit a linear trend plus an annual harmonic to each station's temperatures by least squares.

    The fit only needs sums of products, which Spark partially aggregates, so no task holds a
    station's full series. Stations that cover too few years or calendar months are excluded.
    """
    years_since_2000 = (col("hour_no") - _HOURS_FROM_1970_TO_2000) / _HOURS_PER_YEAR
    points = hourly_temps.withColumn("t", years_since_2000).select(
        "station",
        "obs_date",
        "t",
        sin(math.tau * col("t")).alias("sin"),
        cos(math.tau * col("t")).alias("cos"),
        col("temperature").cast("double").alias("y"),
    )
    predictors = ["t", "sin", "cos"]
    variables = ["t", "sin", "cos", "y"]
    terms = {"hour_count": lit(1)} | {name: col(name) for name in variables}
    for first, second in combinations_with_replacement(sorted(variables), 2):
        terms[f"{first}_{second}"] = col(first) * col(second)

    sums = (
        points.groupBy("station", year("obs_date"))
        .agg(
            expr("bit_or(shiftleft(1, month(obs_date))) AS months"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
        .groupBy("station")
        .agg(
            count("*").alias("years"),
            bit_count(bit_or("months")).alias("months"),
            *(F.sum(name).alias(name) for name in terms),
        )
        .filter((col("years") >= min_years) & (col("months") >= min_months))
    )

    def comoment(first: str, second: str) -> Column:
        product_sum = col("_".join(sorted([first, second])))
        return product_sum - col(first) * col(second) / col("hour_count")

    moments = sums.select(
        "station",
        "hour_count",
        *(
            comoment(row, name).alias(f"{row}_{name}")
            for row in predictors
            for name in variables
        ),
    )
    columns = [[col(f"{row}_{name}") for row in predictors] for name in variables]
    slope, sin_coef, cos_coef = _solve_linear_system(columns[:3], columns[3])
    return moments.select(
        "station",
        "hour_count",
        (10 * slope).alias("trend_per_decade"),
        hypot(sin_coef, cos_coef).alias("season_amplitude"),
    )


def _solve_linear_system(
    columns: Sequence[Sequence[Column]], rhs: Sequence[Column]
) -> list[Column]:
    """Solve a 3x3 linear system by Cramer's rule, returning nulls if the matrix is singular."""

    def determinant(
        a: Sequence[Column], b: Sequence[Column], c: Sequence[Column]
    ) -> Column:
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    det = determinant(*columns)
    return [
        try_divide(determinant(*columns[:i], rhs, *columns[i + 1 :]), det)
        for i in range(3)
    ]


def cluster_stations_by_climate(
    temperatures: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster stations by temperature mean and standard deviation using k-means.

    The initial clusters are n-tiles of the mean temperature.
    """
    stations = temperatures.groupBy("station").agg(
        avg("temperature").alias("mean_temp"), stddev_pop("temperature").alias("spread")
    )
    initial_clusters = assign_ntiles(
        stations, ["mean_temp", "station"], num_clusters, "cluster_no"
    )
    return k_means(
        initial_clusters, ["mean_temp", "spread"], "cluster_no", num_clusters
    )


def station_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's long-term temperature trend, adjusted for seasonality."""
    return fit_warming_trends(read_hourly_temperatures(spark, data_dir))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four climate clusters by temperature mean and variability."""
    return cluster_stations_by_climate(read_station_temperatures(spark, data_dir))

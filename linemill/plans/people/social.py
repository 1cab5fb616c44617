"""Social account metrics and their correlation with search interest in the account owners."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    log1p,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    when,
)

from linemill.functions.numbers import to_count, to_int
from linemill.operators.aggregates import latest_per_key
from linemill.operators.ranking import top_n_rows
from linemill.sources.layouts import Field, SplitLayout
from linemill.sources.lines import read_table

# Maps each metric name to its field position in a profile line.
METRIC_POSITIONS = {"follower": 3, "friend": 4, "statuses": 5}

RAW_PROFILE_LAYOUT = SplitLayout(
    [Field("name", 1), *(Field(name, pos) for name, pos in METRIC_POSITIONS.items())]
)
_COUNT_FIELDS = [
    Field(name, pos, to_count, unreadable=None)
    for name, pos in METRIC_POSITIONS.items()
]
PROFILE_LAYOUT = SplitLayout([Field("name", 1), *_COUNT_FIELDS])
SEARCH_LAYOUT = SplitLayout(
    [Field("name", 1), Field("gender", 2), Field("search_index", 3, to_int)]
)


def unpivot_metrics(profiles: DataFrame) -> DataFrame:
    """Unpivot each profile into three ``(line_id, name, metric, metric_value)`` rows."""
    return profiles.unpivot(
        ["line_id", "name"], list(METRIC_POSITIONS), "metric", "metric_value"
    )


def find_top_accounts(profile_lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` accounts per metric by latest value, with their growth."""
    latest_value = max_by("metric_value", "line_id")
    accounts = (
        unpivot_metrics(PROFILE_LAYOUT.records(profile_lines))
        .dropna(subset="metric_value")
        .groupBy("metric", "name")
        .agg(
            latest_value.alias("latest_value"),
            (latest_value - min_by("metric_value", "line_id")).alias("growth"),
        )
    )
    top_accounts = top_n_rows(
        accounts, [desc("latest_value"), "name"], n, per=["metric"]
    )
    return top_accounts.select("metric", "place", "name", "latest_value", "growth")


def compute_interest_correlation(
    search_lines: DataFrame, profile_lines: DataFrame
) -> DataFrame:
    """Correlate log search index with log followers per gender, using each person's latest values."""
    searches = SEARCH_LAYOUT.records(search_lines).filter(col("search_index") >= 0)
    profiles = PROFILE_LAYOUT.records(profile_lines).dropna(subset="follower")

    def get_latest(records: DataFrame, *columns: str) -> DataFrame:
        return latest_per_key(
            records.select("name", "line_id", *columns), ["name"], "line_id"
        )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    # Compute Pearson correlation manually, as ``corr`` fails on a constant column in ANSI mode.
    log_search_index = log1p("search_index")
    log_followers = log1p("follower")
    pearson = try_divide(
        covar_pop(log_search_index, log_followers),
        stddev_pop(log_search_index) * stddev_pop(log_followers),
    )
    people = get_latest(searches, "gender", "search_index").join(
        get_latest(profiles, "follower"), "name"
    )
    return people.groupBy("gender").agg(
        count("*").alias("person_count"),
        when(has_variance("search_index") & has_variance("follower"), pearson).alias(
            "correlation"
        ),
    )


def top_accounts_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten accounts by followers, friends and statuses, with their growth."""
    return find_top_accounts(read_table(spark, data_dir, "profile_lines"))


def search_follower_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between search interest and follower count per gender."""
    return compute_interest_correlation(
        read_table(spark, data_dir, "search_lines"),
        read_table(spark, data_dir, "profile_lines"),
    )

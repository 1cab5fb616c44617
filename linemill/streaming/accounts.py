"""Streaming queries for the latest social account profiles and the search leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, max_by

from linemill.operators.ranking import top_n_rows
from linemill.plans.people.social import METRIC_POSITIONS, PROFILE_LAYOUT, SEARCH_LAYOUT
from linemill.runtime.scratch import scratch_path
from linemill.sources.lines import assign_batch_line_ids
from linemill.sources.stored_table import StoredTable
from linemill.streaming.runner import for_each_batch, read_table_stream

_ACCOUNTS_SCHEMA = (
    "name string, line_id bigint, followers bigint, friends bigint, statuses bigint, "
    "snapshot_count bigint"
)
_LEADERBOARD_SCHEMA = "gender string, place int, name string, best_index int"


def keep_latest_profiles(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Keep the snapshot with the highest ``line_id`` per account, regardless of arrival order.

    Text files have no line IDs, so their lines are numbered in arrival order.
    """

    def aggregate_snapshots(df: DataFrame) -> DataFrame:
        return df.groupBy("name").agg(
            F.max("line_id").alias("line_id"),
            *(
                max_by(c, "line_id").alias(c)
                for c in ("followers", "friends", "statuses")
            ),
            F.sum("snapshot_count").alias("snapshot_count"),
        )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        valid_profiles = PROFILE_LAYOUT.records(
            assign_batch_line_ids(batch, table.version)
        ).dropna(subset=list(METRIC_POSITIONS))
        count_exprs = [
            "follower AS followers",
            "friend AS friends",
            "statuses",
            "1 AS snapshot_count",
        ]
        table.merge(
            aggregate_snapshots(
                valid_profiles.selectExpr("name", "line_id", *count_exprs)
            ),
            batch_name,
        )

    table = StoredTable(
        lines.sparkSession, output, _ACCOUNTS_SCHEMA, ["name"], aggregate_snapshots
    )
    for_each_batch(lines, process_batch, output, every)
    return table.read()


def keep_search_leaders(
    lines: DataFrame, output: str, every: str | None = None, places: int = 3
) -> DataFrame:
    """Maintain a leaderboard of the top ``places`` names per gender by highest search index.

    The leaderboard is the only state needed: an evicted name can only re-enter by exceeding
    its previous maximum index.
    """

    def rank_top_names(df: DataFrame) -> DataFrame:
        max_per_name = df.groupBy("gender", "name").agg(
            F.max("best_index").alias("best_index")
        )
        return top_n_rows(
            max_per_name, [desc("best_index"), "name"], places, per=["gender"]
        )

    def update_leaderboard(batch: DataFrame, batch_name: str) -> None:
        table.merge(rank_top_names(batch), batch_name)
        table.compact()

    searches = SEARCH_LAYOUT.records(lines).selectExpr(
        "gender", "name", "search_index AS best_index"
    )
    table = StoredTable(
        lines.sparkSession, output, _LEADERBOARD_SCHEMA, ["gender"], rank_top_names
    )
    for_each_batch(searches, update_leaderboard, output, every)
    return table.read()


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed profile snapshots into a stored table with the latest row per account."""
    lines = read_table_stream(spark, data_dir, "profile_lines")
    return keep_latest_profiles(lines, scratch_path(spark, "accounts"))


def stream_search_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search lines into a leaderboard of the three most searched people per gender."""
    lines = read_table_stream(spark, data_dir, "search_lines")
    return keep_search_leaders(lines, scratch_path(spark, "leaders"))

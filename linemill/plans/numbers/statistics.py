"""Rankings and order statistics of the numeric feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from linemill.operators.aggregates import max_with_tie_breaks
from linemill.operators.ordering import (
    prefix_scan,
    value_at_rank,
    cumulative_value_counts,
)
from linemill.operators.ranking import top_n_distinct_scores
from linemill.operators.sketches import compute_split_points
from linemill.plans.numbers.feeds import read_feed
from linemill.sources.lines import FILE_KEYS


def compute_amount_extremes(payroll: DataFrame) -> DataFrame:
    """Return each department's count, min and max amount, and first ``line_id`` with the max."""
    max_record = max_with_tie_breaks("amount", "line_id")
    return payroll.groupBy("dept").agg(
        count("*").alias("amount_count"),
        F.min("amount").alias("min_amount"),
        max_record["amount"].alias("max_amount"),
        max_record["line_id"].alias("max_line_id"),
    )


def rank_items(hits: DataFrame) -> DataFrame:
    """Return each item's total clicks, rank and cumulative share of all clicks."""
    totals = (
        hits.filter(col("click_count") >= 0)
        .groupBy("item")
        .agg(F.sum("click_count").alias("clicks"), lit(1).alias("items"))
    )
    return prefix_scan(
        totals, [desc("clicks"), "item"], sums=["items", "clicks"]
    ).selectExpr(
        "item",
        "clicks AS total_clicks",
        "items_before + 1 AS place",
        "try_divide(clicks_before + clicks, clicks_total) AS running_share",
    )


def describe_sorted_groups(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's count, min, max, low median and largest gap between sorted integer values."""
    gap = col(value_col).cast("bigint") - col(f"{value_col}_before")
    per_key = cumulative_value_counts(df, value_col, [key_col]).groupBy(key_col)
    return per_key.agg(
        F.sum("copies").alias("value_count"),
        F.min(value_col).alias("lowest"),
        value_at_rank(value_col, expr("(copies_total - 1) div 2")).alias("low_median"),
        F.max(value_col).alias("highest"),
        coalesce(F.max(gap), lit(0)).alias("widest_gap"),
    )


def top_clicks_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last line for each of the top three distinct click counts per file."""
    hits = read_feed(spark, data_dir, "hits")
    top_hits = top_n_distinct_scores(hits, "click_count", "line_id", 3, per=FILE_KEYS)
    return top_hits.select(*FILE_KEYS, "place", "click_count", "line")


def dept_amount_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each department's minimum and maximum amount, including negative amounts."""
    return compute_amount_extremes(read_feed(spark, data_dir, "payroll"))


def item_click_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items by total clicks, with a cumulative share to show click concentration."""
    return rank_items(read_feed(spark, data_dir, "hits"))


def ordered_group_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and largest gap between values per key, for groups of any size."""
    return describe_sorted_groups(
        read_feed(spark, data_dir, "pairs"), "first_num", "second_num"
    )


def approx_sort_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute boundaries that partition the serials into 16 ranges of roughly equal size."""
    return compute_split_points(read_feed(spark, data_dir, "serials"), "num", ranges=16)

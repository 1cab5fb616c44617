"""Regression check that compares a job's output before and after a change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, when

from linemill.functions.text import substring_before
from linemill.jobs.registry import job
from linemill.operators.columns import tagged_union
from linemill.runtime.scratch import Snapshot
from linemill.runtime.session import create_local_dataframe
from linemill.sources.delimited import write_delimited
from linemill.sources.lines import read_lines
from linemill.sources.tables import write_table


@job
def compare_outputs(spark: SparkSession, old: str, new: str, output: str) -> DataFrame:
    """Compare two text outputs as multisets of lines, ignoring order and file boundaries.

    ``verdict`` contains "equal" or "different". ``unmatched`` lists each line that occurs more
    often on one side, prefixed with that side and the count difference. ``keys`` is a table of
    the keys whose lines differ, where the key is the text before the first tab.
    """
    sides = {"old": read_lines(spark, old), "new": read_lines(spark, new)}
    lines = tagged_union(
        {side: df.select("line").dropna() for side, df in sides.items()}
    )
    count_exprs = [count_if(col("source_tag") == side).alias(side) for side in sides]
    is_mismatch = col("old") != col("new")
    line_counts = Snapshot(
        lines.groupBy("line").agg(*count_exprs), unmatched=count_if(is_mismatch)
    )

    side = when(col("old") > col("new"), "old").otherwise("new").alias("side")
    count_diff = F.abs(col("old") - col("new")).alias("copies")
    unmatched_df = line_counts.rows.filter(is_mismatch).select(side, count_diff, "line")
    write_delimited(unmatched_df, f"{output}/unmatched")
    key_diff_df = write_table(_diff_by_key(line_counts.rows), f"{output}/keys")
    verdict = "different" if line_counts.metrics["unmatched"] else "equal"
    write_delimited(
        create_local_dataframe(spark, [(verdict,)], "verdict string"),
        f"{output}/verdict",
    )
    return key_diff_df


def _diff_by_key(counts_df: DataFrame) -> DataFrame:
    status = (
        when(col("new_lines") == 0, "only_old")
        .when(col("old_lines") == 0, "only_new")
        .otherwise("changed")
    )
    return (
        counts_df.groupBy(substring_before("line", "\t").alias("output_key"))
        .agg(
            F.sum("old").alias("old_lines"),
            F.sum("new").alias("new_lines"),
            F.sum(least("old", "new")).alias("matched_lines"),
        )
        .filter("matched_lines < greatest(old_lines, new_lines)")
        .withColumn("status", status)
    )

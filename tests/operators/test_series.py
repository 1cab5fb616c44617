"""Test that partitioning a series into blocks does not change the results."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from linemill.operators.series import merge_intervals, apply_series_window
from linemill.runtime.session import create_local_dataframe
from tests.support import collect_sorted_rows


def test_window_frames_span_block_boundaries(spark):
    def add_rolling_sum(df, window):
        return df.withColumn("total", F.sum("tick").over(window.rangeBetween(-9, 2)))

    sparse_ids_df = spark.range(-100, 100).filter("hash(id) % 3 <> 0")
    ticks_df = sparse_ids_df.selectExpr("id % 2 AS key", "id AS tick")
    result_df = apply_series_window(
        ticks_df, ["key"], "tick", add_rolling_sum, before=9, after=2, block_ticks=4
    )
    expected_df = add_rolling_sum(ticks_df, Window.partitionBy("key").orderBy("tick"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_intervals_merge_across_block_boundaries(spark):
    rng = random.Random(4)
    starts = sorted(rng.choices(range(-500, 500), k=200))
    intervals = [(start, start + rng.choice([0, 0, 1, 25]), 1) for start in starts]
    expected = []
    for start, end, _ in intervals:
        if expected and start < expected[-1][1] + 3:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))

    intervals_df = create_local_dataframe(
        spark, intervals, "start int, end int, n int"
    ).withColumn("key", lit(0))
    block_id = floor(col("start") / 10)
    merged_df = merge_intervals(
        intervals_df, ["key"], "start", "end", 3, {"n": F.sum}, block_id
    )
    assert collect_sorted_rows(merged_df.drop("key")) == expected

"""Time series windows and interval merging, partitioned into blocks to parallelize long series."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, when

BLOCK_TICKS = 2048


def apply_series_window(
    df: DataFrame,
    keys: Sequence[str],
    tick_col: str,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    before: int = 0,
    after: int = 0,
    block_ticks: int = BLOCK_TICKS,
) -> DataFrame:
    """Apply a window transformation to time series with one row per key and integer tick.

    ``window_fn`` receives the rows and a window ordered by ``tick_col``. It may add columns and
    filter rows, with a lookback of up to ``before`` ticks and a lookahead of up to ``after``.
    Each block is padded with the neighbouring rows within those bounds, so the result matches
    that of a window over the entire series.
    """
    first_block = floor((col(tick_col) - after) / block_ticks)
    last_block = floor((col(tick_col) + before) / block_ticks)
    padded_df = df.withColumn("_block", explode(sequence(first_block, last_block)))
    return (
        window_fn(padded_df, Window.partitionBy(*keys, "_block").orderBy(tick_col))
        .filter(col("_block") == floor(col(tick_col) / block_ticks))
        .drop("_block")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap: int | timedelta,
    aggregations: Mapping[str, Callable[[str], Column]],
    block: Column,
) -> DataFrame:
    """Merge each key's intervals that overlap or are less than ``gap`` apart.

    ``aggregations`` maps the other columns to aggregate functions, such as ``F.sum`` or ``F.max``.
    Intervals are first merged within each ``block`` (an arbitrary time bucket), so the final
    per-key pass processes only one row per merged interval in each block.
    """

    def merge_by(intervals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(start_col, end_col)
        prev_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_interval = when(col(start_col) < prev_max_end + gap, 0).otherwise(1)
        return (
            intervals_df.withColumn("_opens_run", is_new_interval)
            .withColumn("_run", F.sum("_opens_run").over(window))
            .groupBy(*group_cols, "_run")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
            )
            .select(*keys, start_col, end_col, *aggregations)
        )

    return merge_by(merge_by(df.withColumn("_block", block), [*keys, "_block"]), keys)

"""Top-N selection per group or across an entire DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from linemill.operators.aggregates import latest_per_key


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each ``per`` group, with a 1-based rank in ``place``.

    Spark applies the limit inside every map task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each map task emits at most ``n`` rows
    per group. ``order_by`` should break all ties.
    """
    if not per:
        df = df.orderBy(*order_by).limit(n)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def top_n_distinct_scores(
    df: DataFrame, score_col: str, latest_by: str, n: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each of the ``n`` highest distinct scores in each group."""
    return top_n_rows(
        latest_per_key(df, [*per, score_col], latest_by), [desc(score_col)], n, per
    )

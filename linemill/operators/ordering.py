"""Sorting and cumulative aggregates over groups of any size.

A window function processes an entire group in a single task. These operators range-partition the
data instead, so a large group is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot

# Part files are numbered with five digits; beyond that their names no longer sort in order.
_MAX_RANGES = 100_000


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], stored: bool = False
) -> DataFrame:
    """Range-partition the rows by ``order_by`` into partitions of similar size.

    Ties are broken by source partition ID, so even a heavily skewed value is spread across
    several partitions. Set ``stored`` if ``df`` is materialized: its row order is then stable
    across task retries, so a per-row ID can be used as the tiebreaker.
    """
    exceeds_limit = settings.get_shuffle_partitions(df.sparkSession) > _MAX_RANGES
    partition_args = [_MAX_RANGES] if exceeds_limit else []
    tiebreaker = monotonically_increasing_id() if stored else spark_partition_id()
    return (
        df.withColumn("_origin", tiebreaker)
        .repartitionByRange(*partition_args, *order_by, "_origin")
        .drop("_origin")
    )


def global_sort(
    df: DataFrame, order_by: Sequence[Column | str], stored: bool = False
) -> DataFrame:
    """Sort so that the partitions, and the files written from them, are globally ordered."""
    return partition_by_range(df, order_by, stored).sortWithinPartitions(*order_by)


def prefix_scan(
    df: DataFrame,
    order_by: Sequence[Column | str],
    per: Sequence[str] = (),
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute exclusive running sums and maxima within each ``per`` group, in ``order_by`` order.

    For each column ``c`` in ``sums``, adds ``c_before`` (the sum of the preceding rows) and
    ``c_total`` (the group total). For each column in ``maxima``, adds ``c_before`` (the maximum
    of the preceding rows, null for a group's first row).

    The range-partitioned rows are materialized so that all consumers see the same boundaries.
    Each range is scanned by its own task, starting from the offsets of the preceding ranges.
    """
    partitioned_df = partition_by_range(df, [*per, *order_by])
    snapshot = Snapshot(
        partitioned_df.withColumns({"_range": spark_partition_id(), "_all": lit(True)}),
        ranges=expr("coalesce(max(_range), 0) + 1"),
    )
    ranges_df = snapshot.rows.withColumn("_group", struct("_all", *per))

    range_window = Window.partitionBy("_range", *per).orderBy(*order_by)
    preceding_rows = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    scan_cols = {}
    for name in sums:
        offset = zeroifnull(col(f"_carried_{name}"))
        scan_cols[f"{name}_before"] = offset + coalesce(
            F.sum(name).over(preceding_rows), lit(0)
        )
        scan_cols[f"{name}_total"] = coalesce(
            f"_total_{name}", F.sum(name).over(all_rows)
        )
    for name in maxima:
        scan_cols[f"{name}_before"] = greatest(
            f"_carried_{name}", F.max(name).over(preceding_rows)
        )

    # Safe to broadcast: only a range's first and last groups can cross its boundaries, so there
    # are at most two rows per partition.
    offsets_df = broadcast(_compute_range_offsets(ranges_df, sums, maxima))
    return (
        ranges_df.join(offsets_df, ["_range", "_group"], "left")
        .repartitionById(snapshot.metrics["ranges"], "_range")
        .withColumns(scan_cols)
        .select(*df.columns, *scan_cols)
    )


def cumulative_value_counts(
    df: DataFrame, value_col: str, per: Sequence[str]
) -> DataFrame:
    """Return cumulative counts in ascending value order, one row per group and distinct value.

    ``copies`` is the value's frequency, ``copies_before`` the number of rows with a smaller value,
    ``copies_total`` the group size and ``<value_col>_before`` the previous distinct value.
    """
    histogram_df = df.groupBy(*per, value_col).agg(count("*").alias("copies"))
    return prefix_scan(
        histogram_df, [value_col], per, sums=["copies"], maxima=[value_col]
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`cumulative_value_counts` output to the value at the 0-based ``rank``."""
    return F.max(when(col("copies_before") <= rank, col(value_col)))


def exact_quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`cumulative_value_counts` output to a linearly interpolated quantile."""
    rank = (col("copies_total") - 1) * probability
    lower = value_at_rank(value_col, floor(rank))
    upper = value_at_rank(value_col, ceil(rank))
    return lower + (upper.cast("double") - lower) * F.max(rank - floor(rank))


def _compute_range_offsets(
    ranges_df: DataFrame, sums: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """Compute per-range offsets and group totals for groups that span multiple ranges."""
    partials_df = ranges_df.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(F.max(name).alias(name) for name in maxima),
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    preceding_rows = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partials_df.select(
        "_range",
        "_group",
        count("*").over(all_rows).alias("_pieces"),
        *(F.sum(name).over(preceding_rows).alias(f"_carried_{name}") for name in sums),
        *(F.sum(name).over(all_rows).alias(f"_total_{name}") for name in sums),
        *(
            F.max(name).over(preceding_rows).alias(f"_carried_{name}")
            for name in maxima
        ),
    ).filter(col("_pieces") > 1)

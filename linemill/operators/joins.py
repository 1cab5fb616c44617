"""Equi-joins that broadcast based on measured size and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
)

from linemill.operators.aggregates import latest_per_key
from linemill.operators.columns import tagged_union
from linemill.operators.skew import HotKeys, add_salt
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot
from linemill.runtime.sizes import estimate_total_bytes

_STREAM_SALT_BUCKETS = 16
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Up to this many matches per row, a join with balanced input also has balanced output.
_FAN_OUT_THRESHOLD = 16
_CELLS_PER_PARTITION = 16
MAX_PAIRS_PER_CELL = 250_000


def fits_in_broadcast(df: DataFrame, known_bytes: int | None = None) -> bool:
    """Return whether the uncompressed size of ``df`` is within the session's broadcast limit.

    Runs one aggregation over ``df``, unless ``known_bytes`` provides a measured upper bound.
    """
    size = (
        df.agg(estimate_total_bytes(df)).first()[0]
        if known_bytes is None
        else known_bytes
    )
    return size <= settings.get_broadcast_bytes(df.sparkSession)


def skew_aware_join(
    left: DataFrame,
    right: DataFrame | Snapshot,
    on: Sequence[str],
    how: str = "inner",
    *,
    right_bytes: int | None = None,
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Join on the ``on`` columns without sending a hot key to a single task.

    If ``right`` passes :func:`fits_in_broadcast`, it is broadcast and ``left`` is not shuffled.
    Otherwise both sides are shuffled with hot keys salted. In an inner join, a key that is hot on
    both sides is split into a grid, with one task per pair of salt buckets.

    A snapshot's size is already known. For a DataFrame no larger than an existing snapshot, pass
    that snapshot's size as ``right_bytes``. If ``left`` is expensive to compute, pass a cheaper
    DataFrame with the same join keys as ``left_keys`` to use for hot key detection.
    """
    if isinstance(right, Snapshot):
        right, right_bytes = right.rows, right.bytes
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in on):
        raise ValueError(
            f"the join columns {list(on)} must have the same type on both sides"
        )
    if fits_in_broadcast(right, right_bytes):
        return left.join(broadcast(right), list(on), how)
    if left.isStreaming:
        return _salted_stream_join(left, right, on, how)

    hot_left = HotKeys(left if left_keys is None else left_keys, on, "_left_shard")
    hot_right = HotKeys(right, on, "_right_shard") if how == "inner" else None
    left, right, salts = (
        hot_left.spread(left),
        hot_left.replicate(right),
        hot_left.shard_columns,
    )
    if hot_right:
        left, right = hot_right.replicate(left), hot_right.spread(right)
        salts += hot_right.shard_columns
    return left.join(right.hint("merge"), [*on, *salts], how).drop(*salts)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join inputs that may both have duplicate keys, using a grid join for high fan-out."""
    per_key = right.groupBy(*on).agg(
        count("*").alias("rows"), estimate_total_bytes(right).alias("bytes")
    )
    max_fan_out, right_bytes = (
        per_key.agg(F.max("rows"), F.sum("bytes")).fillna(0).first()
    )
    if max_fan_out > _FAN_OUT_THRESHOLD:
        return grid_join(left, right, on)
    return skew_aware_join(left, right, on, right_bytes=right_bytes)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_cell: int = MAX_PAIRS_PER_CELL,
) -> DataFrame:
    """Inner-join with tasks balanced by output rows rather than input rows.

    A key whose cross product exceeds ``pairs_per_cell`` is split into a grid of roughly square
    cells, which are joined by different tasks.
    """
    partitions = settings.get_shuffle_partitions(left.sparkSession)
    grids = Snapshot(
        _grid_sizes(left, right, on, pairs_per_cell, _CELLS_PER_PARTITION * partitions)
    )
    keys = list(on)
    if grids.count:
        left = _replicate_to_grid(left, grids, on, own="_row", other="_column")
        right = _replicate_to_grid(right, grids, on, own="_column", other="_row")
        keys += ["_row", "_column"]
    # A fixed partition count stops AQE coalescing cells, which have small input but large output.
    left = left.repartition(partitions, *keys)
    right = right.repartition(partitions, *keys)
    return left.join(right.hint("merge"), keys).drop("_row", "_column")


def lookup_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    latest_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the latest version of its key, so fact rows are never duplicated."""
    return skew_aware_join(
        facts, latest_per_key(versions, on, latest_by).drop(latest_by), on, how
    )


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter ``df`` to rows whose join key appears in ``keys``, without adding columns or rows."""
    return skew_aware_join(df, keys.select(*on).distinct(), on, "left_semi").select(
        *df.columns
    )


def prefiltered_join(
    left: DataFrame, right: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter both sides to the join keys in ``keys``, then inner-join them."""
    key_set = Snapshot(keys.select(*on).distinct())
    left, right = (
        skew_aware_join(side, key_set, on, "left_semi") for side in (left, right)
    )
    return many_to_many_join(left, right, on)


def _grid_sizes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_cell: int,
    max_cells: int,
) -> DataFrame:
    """Return the grid dimensions (``_rows``, ``_columns``) of each key needing multiple cells."""
    tagged_keys = tagged_union(
        {"left": left.select(*on), "right": right.select(*on)}, "_side"
    )
    left_count = count_if(col("_side") == "left").cast("double")
    right_count = count_if(col("_side") == "right").cast("double")
    num_cells = least(ceil(left_count * right_count / pairs_per_cell), lit(max_cells))
    num_rows = least(
        ceil(sqrt(try_divide(num_cells * left_count, right_count))), num_cells
    )
    return (
        tagged_keys.groupBy(*on)
        .agg(
            num_rows.alias("_rows"),
            ceil(try_divide(num_cells, num_rows)).alias("_columns"),
        )
        .filter(col("_rows") * col("_columns") > 1)
    )


def _replicate_to_grid(
    df: DataFrame, grids: Snapshot, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row one bucket on the ``own`` axis and replicate it across the ``other`` axis."""
    salted = skew_aware_join(add_salt(df), grids, on, "left").fillna(
        1, ["_rows", "_columns"]
    )
    return salted.select(
        *df.columns,
        pmod("_lot", f"{own}s").alias(own),
        explode(sequence(lit(0), col(f"{other}s") - 1)).alias(other),
    )


def _salted_stream_join(
    stream: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join with every key salted, since a stream's hot keys cannot be detected in advance."""
    salt = pmod(
        F.hash(spark_partition_id(), *stream.columns), lit(_STREAM_SALT_BUCKETS)
    )
    replicated = right.withColumn(
        "_shard", explode(lit(list(range(_STREAM_SALT_BUCKETS))))
    )
    salted = stream.withColumn("_shard", salt)
    return salted.join(replicated.hint("merge"), [*on, "_shard"], how).drop("_shard")

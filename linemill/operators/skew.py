"""Hot key detection and salting to mitigate data skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    sequence,
    xxhash64,
)

from linemill.runtime import settings
from linemill.runtime.session import create_local_dataframe

_SHARDS_PER_PARTITION = 4
_SAMPLED_ROWS_PER_HOT_KEY = 500
_MIN_REBALANCE_PARTITIONS = 256


def rebalance(df: DataFrame, *keys: str) -> DataFrame:
    """Cluster rows by key for writing, splitting skewed keys across several tasks.

    Spark coalesces small partitions and splits large ones. Starting with many hash partitions
    keeps low-cardinality keys, such as years, from colliding in the same few tasks.
    """
    partitions = max(
        settings.get_shuffle_partitions(df.sparkSession), _MIN_REBALANCE_PARTITIONS
    )
    return df.hint("rebalance", partitions, *keys)


def add_salt(df: DataFrame) -> DataFrame:
    """Add a pseudorandom salt column, ``_lot``, that differs even between duplicate rows.

    The salt is derived from row position. A retried task may receive its rows in a different
    order, so each partition is sorted first to keep the salt deterministic. Double columns are
    the last sort keys because floating-point sums may differ slightly on a retry.
    """
    double_cols = [name for name, data_type in df.dtypes if "double" in data_type]
    row_hash = xxhash64(
        lit(0), *(name for name in df.columns if name not in double_cols)
    )
    sorted_df = df.sortWithinPartitions(row_hash, *double_cols)
    return sorted_df.withColumn("_lot", xxhash64(monotonically_increasing_id()))


class HotKeys:
    """The keys of a DataFrame whose size exceeds a quarter of an average shuffle partition.

    This allows at most four hot keys per shuffle partition regardless of data size, and each is
    stored as a 64-bit hash, so the list is always safe to broadcast. Key sizes are estimated from
    a sample; the estimate affects only partitioning, never correctness. A row with a ``weight``
    above 1 counts as that many rows and is proportionally more likely to be sampled.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        shard: str = "_shard",
        weight: Column | int = 1,
    ):
        self._key_hash = xxhash64(*keys)
        self._shard = shard
        self._shard_counts = self._estimate_shard_counts(
            df, greatest(lit(weight), lit(1))
        )

    def __bool__(self) -> bool:
        return self._shard_counts is not None

    @property
    def shard_columns(self) -> list[str]:
        """The columns added by :meth:`spread` and :meth:`replicate`; add them to the join keys."""
        return [self._shard] if self else []

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one of the key's shards by salting."""
        if not self:
            return df
        shard = pmod("_lot", "_shards").cast("int")
        return self._with_shard_count(add_salt(df)).select(
            *df.columns, shard.alias(self._shard)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key across all of the key's shards."""
        if not self:
            return df
        shard = explode(sequence(lit(0), col("_shards") - 1))
        return self._with_shard_count(df).select(*df.columns, shard.alias(self._shard))

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        if not self:
            return df, df.limit(0)
        annotated_df = self._with_shard_count(df)
        return (
            annotated_df.filter(col("_shards") == 1).select(*df.columns),
            annotated_df.filter(col("_shards") > 1).select(*df.columns),
        )

    def _with_shard_count(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key_hash", self._key_hash)
            .join(broadcast(self._shard_counts), "_key_hash", "left")
            .fillna(1, "_shards")
        )

    def _estimate_shard_counts(self, df: DataFrame, weight: Column) -> DataFrame | None:
        spark = df.sparkSession
        max_shards = _SHARDS_PER_PARTITION * settings.get_shuffle_partitions(spark)
        sample_fraction = min(
            1.0, _SAMPLED_ROWS_PER_HOT_KEY / settings.get_min_hot_rows(spark)
        )
        min_sampled_rows = settings.get_min_hot_rows(spark) * sample_fraction
        key_counts = dict(
            df.filter(rand(0) < sample_fraction * weight)
            .rollup(self._key_hash)
            .agg(F.sum(greatest(sample_fraction * weight, lit(1))).alias("count"))
            .filter(col("count") > min_sampled_rows)
            .orderBy(desc("count"))
            .take(max_shards + 1)
        )
        shard_size = max(min_sampled_rows, key_counts.pop(None, 0) / max_shards)
        hot_keys = [
            (key, math.ceil(n / shard_size))
            for key, n in key_counts.items()
            if n > shard_size
        ]
        return (
            create_local_dataframe(spark, hot_keys, "_key_hash bigint, _shards int")
            if hot_keys
            else None
        )

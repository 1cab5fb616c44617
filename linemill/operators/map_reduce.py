"""Generic MapReduce with user-supplied map, combine and reduce functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, inline, spark_partition_id

Rule = Callable[[Column], Column]

_FAN_IN = 256


def map_reduce(
    df: DataFrame,
    column: str,
    *,
    emit: Rule,
    reduce: Rule,
    merge: Rule | None = None,
    merge_levels: int = 1,
) -> DataFrame:
    """Map ``column`` to key-value pairs, group them by key, and reduce each group to rows.

    The callbacks build column expressions: built-in functions keep the job inside the JVM, and
    pandas UDFs allow arbitrary Python logic.

    * ``emit`` maps the column to an array of ``struct<key, value>``.
    * ``merge`` combines a subset of a key's values into one value of the same type.
    * ``reduce`` aggregates all of a key's values into an array of structs, one per output row.

    The result contains ``key`` and the fields of those structs. ``merge`` runs as a tree
    aggregation: the first level combines a key's values within each input partition, and each later
    level combines up to 256 partial results. A ``reduce`` that does not support partial
    aggregation, such as a UDF, needs a ``merge`` to be safe on hot keys.
    """
    pairs = df.select(inline(emit(col(column)))).toDF("key", "value")
    if merge is not None:
        pairs = pairs.withColumn("lane", spark_partition_id())
        for _ in range(merge_levels):
            pairs = (
                pairs.groupBy("key", "lane")
                .agg(merge(col("value")).alias("value"))
                .withColumn("lane", floor(col("lane") / _FAN_IN))
            )
    reduced = pairs.groupBy("key").agg(reduce(col("value")).alias("rows"))
    return reduced.select("key", inline("rows"))

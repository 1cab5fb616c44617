"""Ordered string aggregation by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
)

from linemill.operators.ordering import partition_by_range
from linemill.operators.skew import HotKeys
from linemill.runtime.scratch import Snapshot, materialize

# Maximum JVM array length, which limits the size of a single Spark value.
LONGEST_VALUE = 2**31 - 16
_BYTES_PER_ROW = 64


def concat_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    separator: str,
    order_by: str | None = None,
) -> DataFrame:
    """Concatenate ``value_col`` per key, sorted by ``order_by`` or, by default, in byte order.

    Returns one row per key with its ``member_count`` and concatenated ``members``.

    Keys that are hot by row count or byte size are range-partitioned, so multiple tasks sort and
    concatenate their values and only the partial strings are merged.
    """
    order_by = order_by or value_col
    entries = df.select(*dict.fromkeys([*keys, order_by, value_col]))
    aggs = [
        count("*").alias("member_count"),
        _concat_members(value_col, order_by, separator),
    ]

    hot_keys = HotKeys(entries, keys, weight=octet_length(value_col) / _BYTES_PER_ROW)
    regular_df, hot_df = hot_keys.separate(entries)
    lists = regular_df.groupBy(*keys).agg(*aggs)
    if not hot_keys:
        return lists

    total_bytes = F.sum(octet_length("members") + len(separator.encode()))
    partitioned = partition_by_range(
        materialize(hot_df), [*keys, order_by], stored=True
    )
    with_range_id = partitioned.withColumn("_range", spark_partition_id())
    partials = Snapshot(with_range_id.groupBy(*keys, "_range").agg(*aggs))
    by_key = partials.rows.groupBy(*keys)
    if partials.bytes > LONGEST_VALUE:
        _validate_list_sizes(by_key.agg(total_bytes.alias("_bytes")))
    total = F.sum("member_count").alias("member_count")
    return lists.unionByName(
        by_key.agg(total, _concat_members("members", "_range", separator))
    )


def _validate_list_sizes(sizes: DataFrame) -> None:
    if oversized := sizes.filter(col("_bytes") > LONGEST_VALUE).first():
        *key, size = oversized
        raise ValueError(
            f"the list of {key} has {size} bytes, more than one value can hold; "
            "keep one row per member instead, as term_frequency_by_file and index_add do"
        )


def _concat_members(value_col: str, order_by: str, separator: str) -> Column:
    if order_by == value_col:
        sorted_values = sort_array(collect_list(value_col))
    else:
        sorted_values = sort_array(collect_list(struct(order_by, value_col)))[value_col]
    return array_join(sorted_values, separator).alias("members")

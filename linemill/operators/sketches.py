"""Approximate queries using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from linemill.operators.joins import skew_aware_join
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot, materialize

_PARTITIONS_PER_MERGE_GROUP = 256
_FEWEST_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 2, 6
_WORDS_PER_PAGE = 1024
_BITS_PER_KEY = 8


def find_frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find the non-null values with a relative frequency of at least ``share``, in one pass.

    Returns ``column``, ``count_estimate`` and the exact ``total``. There are no false negatives,
    no value with a frequency below ``share / 2`` is reported, and the estimation error is less
    than ``share * total / 4``.

    Each task builds a frequent-items sketch whose error is below 2.7 divided by the number of
    tracked items. Sketches are merged in groups (tree aggregation) so no task receives them all.
    """
    max_tracked = math.ceil(12 / share)
    top_k = math.ceil(2 / share)
    merge_group = floor(spark_partition_id() / _PARTITIONS_PER_MERGE_GROUP)
    sketch = call_function("approx_top_k_accumulate", col(column), lit(max_tracked))
    sketches_df = (
        df.filter(col(column).isNotNull())
        .withColumn("lane", merge_group)
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_items = call_function("approx_top_k_estimate", merged_sketch, lit(top_k))
    return (
        sketches_df.groupBy(lit(True))
        .agg(top_items.alias("leaders"), F.sum("total").alias("total"))
        .select(inline("leaders"), "total")
        .toDF(column, "count_estimate", "total")
        .filter(col("count_estimate") >= 0.75 * share * col("total"))
    )


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in ``keys_df``, plus a small fraction of false positives.

    Builds a blocked Bloom filter in which each key sets eight bits of one 64-bit word. The words
    are broadcast as a single packed array, so ``df`` is not shuffled. At 32 bits per key, the
    false positive rate is under 0.1%. To fit the broadcast limit, the filter can shrink to 11 bits
    per key, at a rate of about 2%. If it still does not fit, the words are joined as a table.
    """
    spark = df.sparkSession
    key_count = keys_df.agg(approx_count_distinct(xxhash64(*on))).first()[0]
    max_broadcast_words = settings.get_broadcast_bytes(spark) // 8
    target_words = max(_WORDS_PER_PAGE, key_count // _FEWEST_KEYS_PER_WORD)
    can_broadcast = key_count < max_broadcast_words * _MOST_KEYS_PER_WORD
    word_count = (
        min(target_words, max_broadcast_words) if can_broadcast else target_words
    )
    word_index = pmod(xxhash64(*on), lit(word_count))
    mask = _bit_mask(xxhash64(lit("bits"), *on))

    words_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    if can_broadcast:
        bits = get(
            materialize(_packed(words_df, word_count)).scalar(), word_index.cast("int")
        )
        probed_df = df.withColumn("_bits", bits)
    else:
        probed_df = skew_aware_join(
            df.withColumn("_word", word_index), Snapshot(words_df), ["_word"]
        )
    missing_bits = mask.bitwiseAND(bitwise_not("_bits"))
    return probed_df.filter(missing_bits == 0).select(*df.columns)


def compute_split_points(
    df: DataFrame, column: str, ranges: int, accuracy: int = 250
) -> DataFrame:
    """Compute approximate quantiles that split ``column`` into ``ranges`` similarly sized buckets.

    Returns the 1-based ``split_no``, ``split_value`` and the exact ``value_count``, or no rows for
    empty input. The rank error is at most ``value_count / accuracy``.
    """
    probabilities = [i / ranges for i in range(1, ranges)]
    summary_df = df.agg(
        percentile_approx(column, probabilities, accuracy).alias("points"),
        count(column).alias("value_count"),
    )
    return summary_df.select(posexplode("points"), "value_count").select(
        (col("pos") + 1).alias("split_no"),
        col("col").alias("split_value"),
        "value_count",
    )


def _packed(words_df: DataFrame, word_count: int) -> DataFrame:
    """Pack all ``word_count`` filter words into a single-row array, assembled page by page."""
    dense_df = (
        words_df.sparkSession.range(word_count)
        .toDF("_word")
        .join(words_df, "_word", "left")
        .fillna(0)
    )
    pages_df = dense_df.groupBy(expr(f"_word div {_WORDS_PER_PAGE} AS page")).agg(
        sort_array(collect_list(struct("_word", "_bits")))["_bits"].alias("words")
    )
    return pages_df.agg(
        flatten(sort_array(collect_list(struct("*")))["words"]).alias("words")
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build a 64-bit mask, using each low-order six-bit group of ``key_hash`` as a bit position."""
    mask = lit(0).cast("bigint")
    for index in range(_BITS_PER_KEY):
        bit = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))
    return mask

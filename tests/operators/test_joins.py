"""Test that joins match native Spark joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id

from linemill.operators.joins import (
    skew_aware_join,
    grid_join,
    lookup_join,
    many_to_many_join,
    prefiltered_join,
    semi_join,
)
from linemill.operators.skew import HotKeys, add_salt
from linemill.runtime import settings
from linemill.runtime.scratch import materialize
from linemill.runtime.session import create_local_dataframe
from tests.support import (
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

NO_BROADCAST_SETTINGS = {
    settings.BROADCAST_BYTES_KEY: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_keyed_df(spark, keys, value_col):
    return create_local_dataframe(
        spark, [(key, n) for n, key in enumerate(keys)], f"key string, {value_col} int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_native_join(spark, at_any_size, how):
    left = create_keyed_df(
        spark, [*"a" * 30, *"b" * 20, *"d" * 9, "c", "e", *[None] * 9], "x"
    )
    right = create_keyed_df(spark, [*"a" * 12, "b", *"c" * 15, "f", None], "y")
    expected = collect_sorted_rows(left.join(right, "key", how))
    assert collect_sorted_rows(skew_aware_join(left, right, ["key"], how)) == expected


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    left = spark.range(10)
    right = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_aware_join(left, right, ["id"])
    )
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: "5000"}):
        assert "Broadcast" not in get_physical_plan(
            skew_aware_join(left, right, ["id"])
        )


@pytest.mark.parametrize("splits", [2, 64])
def test_duplicate_rows_are_distributed_across_partitions(spark, splits):
    left = spark.range(600_000, numPartitions=splits).selectExpr(
        "if(id % 3 > 0, 0, id) AS key"
    )
    right = spark.range(600_000).withColumnRenamed("id", "key")
    with session_settings(
        spark, NO_BROADCAST_SETTINGS | {settings.MIN_HOT_ROWS_KEY: "10000"}
    ):
        assert get_max_partition_fraction(skew_aware_join(left, right, ["key"])) < 0.3


@pytest.mark.parametrize("cell_pairs", [1, 10, 1000])
def test_grid_join_matches_native_join(spark, at_any_size, cell_pairs):
    left = create_keyed_df(
        spark, [*"a" * 30, *"b" * 20, *"d" * 9, "c", *[None] * 9], "x"
    )
    right = create_keyed_df(spark, [*"a" * 12, "b", *"c" * 15, "f", None, None], "y")
    left = left.withColumn("x", col("x") % 4)
    assert collect_sorted_rows(
        grid_join(left, right, ["key"], cell_pairs)
    ) == collect_sorted_rows(left.join(right, "key"))


def test_high_fanout_join_is_distributed_across_partitions(spark):
    left = spark.range(20_000, numPartitions=1).selectExpr("'hot' AS key", "1 AS x")
    right = spark.range(1000, numPartitions=1).selectExpr("'hot' AS key", "2 AS y")
    joined_df = many_to_many_join(materialize(left), materialize(right), ["key"])
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000_000 and max(partition_sizes) < 5_000_000


def test_salting_is_independent_of_row_order_within_partition(spark):
    rows = [(key, n % 3 / 7) for n, key in enumerate("abracadabra" * 3)]
    salted_forward, salted_reversed = (
        collect_sorted_rows(
            add_salt(
                create_local_dataframe(
                    spark, input_rows, "key string, x double"
                ).coalesce(1)
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert salted_forward == salted_reversed and len(set(salted_forward)) == len(rows)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not HotKeys(spark.range(1_000_000).selectExpr("id % 1000 AS key"), ["key"])


def test_rejects_unsupported_join_type_and_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="how"):
        skew_aware_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(ValueError, match="same type"):
        skew_aware_join(spark.range(1), spark.sql("SELECT 1 AS id"), ["id"])


def test_duplicate_lookup_and_filter_keys_do_not_cause_fanout(spark):
    facts_df = create_keyed_df(spark, "aab", "x")
    versions_df = create_keyed_df(spark, "aac", "version")
    lookup_df = versions_df.withColumn("name", col("version"))
    assert collect_sorted_rows(
        lookup_join(facts_df, lookup_df, ["key"], "version")
    ) == [("a", 0, 1), ("a", 1, 1)]
    assert collect_sorted_rows(semi_join(facts_df, versions_df, ["key"])) == [
        ("a", 0),
        ("a", 1),
    ]
    joined_df = prefiltered_join(
        facts_df, create_keyed_df(spark, "ab", "y"), versions_df, ["key"]
    )
    assert collect_sorted_rows(joined_df) == [("a", 0, 0), ("a", 1, 0)]

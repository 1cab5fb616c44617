"""Tests for sorting, running totals, ranking and list aggregation over groups that span partitions."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, desc, expr, lit

from linemill.operators.lists import concat_per_key
from linemill.operators.ordering import (
    exact_quantile,
    prefix_scan,
    global_sort,
    cumulative_value_counts,
)
from linemill.operators.ranking import top_n_distinct_scores, top_n_rows
from linemill.operators.skew import HotKeys
from linemill.runtime.session import create_local_dataframe
from tests.support import (
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have key 0, a sixth a null key, and the rest low-frequency keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 301 END AS key"
    return spark.range(3000).selectExpr(key_expr, "id", "hash(id) % 50 AS value")


@pytest.mark.parametrize("per", [[], ["key"]])
def test_prefix_scan_matches_window_with_balanced_partitions(skewed, as_if_large, per):
    window = Window.partitionBy(*per).orderBy(desc("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    df = skewed.withColumn("peak", F.hash("id"))
    expected_df = df.select(
        "*",
        coalesce(F.sum("value").over(preceding_window), lit(0)),
        F.sum("value").over(Window.partitionBy(*per)),
        F.max("peak").over(preceding_window),
    )
    result_df = prefix_scan(df, [desc("id")], per, sums=["value"], maxima=["peak"])
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert get_max_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize(("splits", "stored"), [(32, False), (1, True)])
def test_global_sort_distributes_hot_value_across_partitions(
    spark, as_if_large, splits, stored
):
    df = spark.range(6400, numPartitions=splits).selectExpr(
        "if(id % 4 > 0, 7, hash(id)) AS n"
    )
    sorted_df = global_sort(df, ["n"], stored)
    assert [tuple(row) for row in sorted_df.collect()] == collect_sorted_rows(df)
    assert get_max_partition_fraction(sorted_df) < 0.25


def test_quantiles_are_exact(skewed, as_if_large):
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    quantiles = array(
        *(exact_quantile("value", probability) for probability in probabilities)
    )
    actual = dict(
        cumulative_value_counts(skewed, "value", ["key"])
        .groupBy("key")
        .agg(quantiles)
        .collect()
    )
    for key, values in skewed.groupBy("key").agg(collect_list("value")).collect():
        assert actual[key] == pytest.approx(np.quantile(values, probabilities))


def test_top_n_rows_applies_limit_before_shuffle(skewed):
    top_df = top_n_rows(skewed, [desc("id")], 2, per=["key"])
    assert collect_sorted_rows(top_df.filter("key = 0").select("place", "id")) == [
        (1, 2998),
        (2, 2996),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert "TakeOrderedAndProject" in get_physical_plan(
        top_n_rows(skewed, ["value", "id"], 2)
    )


def test_tied_scores_are_deduplicated_to_latest_row(spark):
    scores_df = create_local_dataframe(
        spark, list(enumerate([5, 9, 9, 1, 7])), "line_id int, score int"
    )
    top_df = top_n_distinct_scores(scores_df, "score", "line_id", 3)
    assert collect_sorted_rows(top_df.select("place", "score", "line_id")) == [
        (1, 9, 2),
        (2, 7, 4),
        (3, 5, 0),
    ]


def group_texts_by_key(df):
    texts_by_key = {}
    for row in df.orderBy("id").collect():
        texts_by_key.setdefault(row.key, []).append(row.text)
    return texts_by_key


def test_concat_per_key_keeps_all_values_in_sorted_order(skewed, at_any_size):
    df = skewed.withColumn("text", expr("if(value = 0, '', string(value))"))
    rows = concat_per_key(df, ["key"], "text", ",").collect()
    assert {row.key: (row.member_count, row.members) for row in rows} == {
        key: (len(texts), ",".join(sorted(texts)))
        for key, texts in group_texts_by_key(df).items()
    }


def test_concat_per_key_merges_hot_key_ranges_into_one_row(skewed, as_if_large):
    df = skewed.withColumn("text", col("value").cast("string"))
    result_df = concat_per_key(df, ["key"], "text", ",", order_by="id")
    hot_key_texts = group_texts_by_key(df)[0]
    assert collect_sorted_rows(result_df.filter("key = 0")) == [
        (0, len(hot_key_texts), ",".join(hot_key_texts))
    ]


def test_oversized_list_raises_error_identifying_key(skewed, as_if_large, monkeypatch):
    monkeypatch.setattr("linemill.operators.lists.LONGEST_VALUE", 3000)
    with pytest.raises(ValueError, match=r"the list of \[0\]"):
        concat_per_key(
            skewed.withColumn("text", col("value").cast("string")), ["key"], "text", ","
        )


def test_hot_key_detection_uses_row_weights(spark):
    df = spark.range(1000).selectExpr(
        "id % 100 AS key", "if(key = 7, 20000, 1) AS weight"
    )
    assert not HotKeys(df, ["key"])
    _, hot_df = HotKeys(df, ["key"], weight=col("weight")).separate(df)
    assert collect_sorted_rows(hot_df.distinct()) == [(7, 20000)]

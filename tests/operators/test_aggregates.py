"""Tests for aggregates and MapReduce jobs with user-supplied functions."""

import random
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    lit,
    pandas_udf,
    struct,
    substring,
    transform,
    udf,
)

from linemill.functions.text import tokens
from linemill.operators.aggregates import (
    ReproducibleMean,
    max_with_tie_breaks,
    latest_per_key,
    truncated_mean,
)
from linemill.operators.map_reduce import map_reduce
from linemill.runtime.session import create_local_dataframe
from tests.support import create_lines_df, collect_sorted_rows


def test_integer_mean_truncates_toward_zero(spark):
    rows = [
        ("a", -3),
        ("a", -4),
        ("b", 200),
        ("b", 100),
        ("c", 2**31 - 1),
        ("c", 2**31 - 2),
    ]
    grouped = create_local_dataframe(
        spark, [*rows, ("d", None)], "key string, n int"
    ).groupBy("key")
    means = collect_sorted_rows(grouped.agg(truncated_mean("n")))
    assert means == [("a", -3), ("b", 150), ("c", 2**31 - 2), ("d", None)]


def test_latest_per_key_keeps_latest_row_with_null_value(spark):
    versions_df = create_local_dataframe(
        spark, [("a", 1, 5), ("a", 2, None)], "key string, id int, n int"
    )
    assert collect_sorted_rows(latest_per_key(versions_df, ["key"], "id")) == [
        ("a", 2, None)
    ]


def test_max_with_tie_breaks_handles_min_int_score(spark):
    scores_df = create_local_dataframe(
        spark, [("b", -(2**31)), ("a", -(2**31))], "name string, score int"
    )
    assert tuple(scores_df.agg(max_with_tie_breaks("score", "name")).first()[0]) == (
        "a",
        -(2**31),
    )


def test_reproducible_mean_is_accurate_and_order_independent(spark):
    rng = random.Random(3)
    groups = {
        "mixed": [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(500)],
        "cancelling": [1e300, 1.0, -1e300],
        "huge": [1.7e308, 1.6e308],
        "zero": [0.0, -0.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    mean = ReproducibleMean("value")

    def compute_means(num_partitions):
        df = create_local_dataframe(
            spark, rng.sample(rows, len(rows)), "key string, value double"
        )
        bins_df = (
            df.repartition(num_partitions).groupBy("key", mean.bin).agg(*mean.totals)
        )
        return dict(mean.of_bins(bins_df, ["key"], "mean").collect())

    exact_means = {
        key: float(sum(map(Fraction, values)) / len(values))
        for key, values in groups.items()
    }
    assert (
        compute_means(1)
        == compute_means(7)
        == pytest.approx(exact_means, rel=1e-14, abs=0)
    )


def count_by_initial(line):
    return transform(tokens(line), lambda word: struct(substring(word, 1, 1), lit(1)))


@pytest.mark.parametrize(("merge", "levels"), [(None, 0), (F.sum, 1), (F.sum, 3)])
def test_map_reduce_result_is_independent_of_merge_levels(spark, merge, levels):
    def emit_row_per_duplicate(counts):
        return transform(
            array_repeat(F.sum(counts), (F.sum(counts) - 1).cast("int")),
            to_total_struct,
        )

    def to_total_struct(total):
        return struct(total.alias("total"))

    lines_df = create_lines_df(
        spark, ["ant ape", None, "bee", "cat ass cow"]
    ).repartition(3)
    callbacks = {
        "emit": count_by_initial,
        "reduce": emit_row_per_duplicate,
        "merge": merge,
    }
    result_df = map_reduce(lines_df, "line", **callbacks, merge_levels=levels)
    assert collect_sorted_rows(result_df) == [("a", 3), ("a", 3), ("c", 2)]


def test_map_reduce_supports_python_udfs(spark):
    @udf("array<struct<key: string, value: bigint>>")
    def emit_initials(line):
        return [(word[0], 1) for word in line.split()]

    @pandas_udf("bigint")
    def sum_values(values: pd.Series) -> int:
        return values.sum()

    result_df = map_reduce(
        create_lines_df(spark, ["ant ape", "bee ass"]),
        "line",
        emit=emit_initials,
        merge=sum_values,
        reduce=lambda values: array(struct(sum_values(values).alias("total"))),
    )
    assert collect_sorted_rows(result_df) == [("a", 3), ("b", 1)]

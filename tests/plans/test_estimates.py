"""Tests that approximate reports stay within their documented error bounds."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linemill.operators.sketches import apply_bloom_filter, find_frequent_values
from linemill.plans.numbers.statistics import approx_sort_split_points
from linemill.plans.people.mail import approx_distinct_addresses
from linemill.plans.stations.reconcile import approx_reading_prefilter
from linemill.plans.text.words import approx_frequent_words
from linemill.plans.weather.summaries import approx_temperature_percentiles
from linemill.runtime import settings
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    write_data_folder,
)

MALFORMED_LINES = [None, "", " "]


def is_approx_quantile(estimate, values, quantile):
    values = np.array(values)
    return (values < estimate).mean() <= quantile + 0.01 and (
        values <= estimate
    ).mean() >= quantile - 0.01


def test_distinct_addresses(spark, tmp_path):
    # Synthetic addresses with a 50% overlap between the two files.
    addresses = [f"a.{n}@big.test" for n in range(30_000)]
    files = {
        "m/1": addresses[:20_000],
        "m/2": [*addresses[10_000:], "A@s.test ", "a@s.test", *MALFORMED_LINES],
    }
    data_dir = write_data_folder(tmp_path, {"mail_lines": files})
    big, small = collect_sorted_rows(approx_distinct_addresses(spark, data_dir))
    assert big[:2] == ("big", 40_000) and abs(big[2] - 30_000) <= 0.05 * 30_000
    assert small == ("s", 2, 1)


def test_temperature_percentiles(spark, tmp_path):
    rng = random.Random(6)
    temperatures = {
        "00001": [round(rng.gauss(0, 900)) for _ in range(20_000)],
        "00002": [-5],
    }
    files = {
        f"w/hrly_{station}.txt": [
            *(f"{value:>19}" for value in [*values, -9999]),
            *MALFORMED_LINES,
        ]
        for station, values in temperatures.items()
    }
    data_dir = write_data_folder(tmp_path, {"weather_lines": files})
    rows = collect_sorted_rows(approx_temperature_percentiles(spark, data_dir))
    assert [row[:2] for row in rows] == [("00001", 20_000), ("00002", 1)]
    for station, _, *estimates in rows:
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            values = temperatures[station]
            assert estimate in values and is_approx_quantile(estimate, values, quantile)


def test_frequent_words(spark, tmp_path):
    rng = random.Random(7)
    words = [f"w{int(rng.paretovariate(0.1))}" for _ in range(200_000)]
    lines = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    data_dir = write_data_folder(
        tmp_path, {"text_lines": {"t/a": [*lines, *MALFORMED_LINES]}}
    )
    rows = collect_sorted_rows(approx_frequent_words(spark, data_dir))
    counts = Counter(words)
    assert len(counts) > 50_000
    assert {word for word, count in counts.items() if count >= 200} <= {
        row[0] for row in rows
    }
    for word, estimate, total in rows:
        assert (
            total == 200_000
            and counts[word] >= 100
            and abs(estimate - counts[word]) <= 100
        )


def test_finds_maximum_possible_number_of_frequent_values(spark):
    values_df = spark.range(100_000, numPartitions=300).selectExpr(
        "string(id % 1000) AS value"
    )
    assert find_frequent_values(values_df, "value", share=0.001).count() == 1000


def test_split_points(spark, tmp_path):
    rng = random.Random(8)
    values = [rng.choice([0, rng.randint(-(2**31), 2**31 - 1)]) for _ in range(30_000)]
    files = {
        "n/serials/s": [*map(str, values), "7 ", *MALFORMED_LINES],
        "n/hits/h": ["1"],
    }
    data_dir = write_data_folder(tmp_path, {"number_lines": files})
    rows = collect_sorted_rows(approx_sort_split_points(spark, data_dir))
    assert [(split_index, count) for split_index, _, count in rows] == [
        (n, 30_000) for n in range(1, 16)
    ]
    for split_index, split_point, _ in rows:
        assert split_point in values and is_approx_quantile(
            split_point, values, split_index / 16
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, at_any_size
):
    df = spark.range(200_000).withColumn("key", col("id").cast("string"))
    filtered_df = apply_bloom_filter(df, df.filter("id < 20000"), ["key"])
    true_positives, total = filtered_df.agg(
        expr("count_if(id < 20000)"), F.count("*")
    ).first()
    assert true_positives == 20_000 and total - true_positives < 180


def test_size_limited_bloom_filter_with_two_million_keys_avoids_shuffle(spark):
    df = spark.range(3_000_000)
    with session_settings(spark, {settings.BROADCAST_BYTES_KEY: str(3_000_000)}):
        filtered_df = apply_bloom_filter(df, df.filter("id < 2000000"), ["id"])
    assert "Exchange" not in get_physical_plan(filtered_df)
    true_positives, total = filtered_df.agg(
        expr("count_if(id < 2000000)"), F.count("*")
    ).first()
    assert true_positives == 2_000_000 and total - true_positives < 30_000


def test_reading_prefilter_counts_all_readings_of_matched_stations(spark, awkward_dir):
    counts = dict(approx_reading_prefilter(spark, awkward_dir).collect())
    assert counts.keys() >= {"", "00001", "00002", "99999"} and not counts.keys() & {
        "1",
        "77777",
    }
    readings = spark.read.parquet(f"{awkward_dir}/reading_lines.parquet")
    assert counts["99999"] == readings.filter("line LIKE '99999 %'").count()


def test_empty_tables_return_no_estimates(spark, empty_dir):
    for report in (
        approx_distinct_addresses,
        approx_temperature_percentiles,
        approx_frequent_words,
        approx_sort_split_points,
        approx_reading_prefilter,
    ):
        assert collect_sorted_rows(report(spark, empty_dir)) == []

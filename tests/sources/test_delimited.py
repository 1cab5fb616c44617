"""Tests for reading and writing delimited files."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from linemill.runtime.session import create_local_dataframe
from linemill.sources.delimited import read_delimited, write_delimited
from tests.support import (
    collect_sorted_rows,
    session_settings,
    write_files,
    read_output_lines,
)


def test_null_does_not_shift_later_fields(spark, tmp_path):
    write_delimited(
        create_local_dataframe(spark, [("a", None, 1)], "x string, y int, z int"),
        str(tmp_path),
    )
    assert read_output_lines(tmp_path) == ["a\t\\N\t1"]


@pytest.mark.parametrize("separator", ["\t", "|"])
def test_escaped_text_round_trips(spark, tmp_path, separator):
    rng = random.Random(2)
    fragments = [
        "\\",
        "N",
        "t",
        "134",
        "174",
        "\t",
        "\n",
        "\r",
        '"',
        " ",
        "|",
        "😀",
        "﻿",
    ]

    def generate_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=n)) for n in range(5))]
        )

    rows = [
        ("﻿a", 0, "\\N"),
        *(
            (generate_text(), rng.choice([None, n]), generate_text())
            for n in range(400)
        ),
    ]
    df = create_local_dataframe(spark, rows, "a string, n int, b string")
    options = {"separator": separator, "escape": True}
    write_delimited(df, str(tmp_path), **options)
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), df.schema, **options)
    ) == collect_sorted_rows(df)


def test_escaping_rejects_separator_that_can_appear_in_numbers(spark, tmp_path):
    with pytest.raises(ValueError, match="separators"):
        read_delimited(spark, str(tmp_path), "a string", separator="-", escape=True)


def test_free_text_field_allows_unescaped_separator(spark, tmp_path):
    root = write_files(tmp_path, {"part-0": ["1\ta\tb\t2", "3\t\t4"]})
    df = read_delimited(spark, root, "x int, text string, y int", free_text="text")
    assert collect_sorted_rows(df) == [(1, "a\tb", 2), (3, "", 4)]


def test_arbitrary_partition_values_round_trip(spark, tmp_path):
    partition_values = [
        "",
        "007",
        "a/b=c",
        "..",
        "%41+ *",
        "é😀",
        "~",
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    partition_values += ["中" * 23, "x" * 300]
    df = create_local_dataframe(
        spark, list(enumerate(partition_values)), "n int, route string"
    )
    write_delimited(df, str(tmp_path), route_by="route")
    assert len(list(tmp_path.glob("route=*"))) == len(partition_values)
    actual_df = read_delimited(spark, str(tmp_path), df.schema, route_by="route")
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(df)


@pytest.mark.parametrize("route_by", [None, "route"])
def test_leading_byte_order_mark_round_trips(spark, tmp_path, route_by):
    rows = [("\ufeff" * (n % 3) + str(n), "ab"[n % 2]) for n in range(40)]
    df = create_local_dataframe(spark, rows, "word string, route string")
    write_delimited(df, str(tmp_path), route_by=route_by)
    assert any(
        part_file.read_text().startswith("\ufeff")
        for part_file in tmp_path.rglob("part-*.txt")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        actual_df = read_delimited(spark, str(tmp_path), df.schema, route_by=route_by)
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(df)


def test_each_output_partition_is_sorted_across_files(spark, tmp_path, as_if_large):
    df = spark.range(2000).select(
        (col("id") % 2).alias("route"), F.hash("id").alias("n")
    )
    write_delimited(df, str(tmp_path), route_by="route", order_by=["n"])
    for partition in (0, 1):
        partition_dir = tmp_path / f"route={partition}"
        assert len(list(partition_dir.glob("part-*"))) > 2
        expected = [
            str(n)
            for row_partition, n in collect_sorted_rows(df)
            if row_partition == partition
        ]
        assert read_output_lines(partition_dir) == expected


def test_write_replaces_all_output_even_in_dynamic_overwrite_mode(spark, tmp_path):
    root = write_files(
        tmp_path, {"route=old/part-0": ["1"], "_temporary/0/task/part-1": ["2"]}
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_delimited(
            spark.sql("SELECT 3 AS n, 'new' AS route"), root, route_by="route"
        )
    assert [part_file.parent.name for part_file in tmp_path.rglob("part-*")] == [
        "route=new"
    ]

"""Readers that load lines from a path and parse them into records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.text import substring_after, substring_before
from linemill.operators.columns import tagged_union
from linemill.sources.layouts import Layout
from linemill.sources.lines import read_lines


def read_records(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Return the parsed fields of the lines at ``path`` that match ``layout``."""
    return layout.records(read_lines(spark, path)).select(*layout.names)


def read_tagged(
    spark: SparkSession, sources: Mapping[str, tuple[str, Layout]]
) -> DataFrame:
    """Read and union ``{tag: (path, layout)}`` sources, adding a ``source_tag`` column.

    Columns are matched by name; fields missing from a source are null in its rows.
    """
    return tagged_union(
        {
            tag: read_records(spark, path, layout)
            for tag, (path, layout) in sources.items()
        }
    )


def read_key_values(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Split each line on its first separator into ``key`` and ``value``, without trimming.

    If a line has no separator, the whole line is the key and the value is empty.
    """
    lines = read_lines(spark, path).dropna(subset="line")
    return lines.select(
        substring_before("line", separator).alias("key"),
        substring_after("line", separator).alias("value"),
    )

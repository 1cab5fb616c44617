"""DataFrame projection and union helpers that do not shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projection's expressions into the filter, so a line would be
    parsed once per condition. The optimizer does not push down filters on a generator's output.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields)))) if fields else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag: str = "source_tag") -> DataFrame:
    """Union DataFrames, recording each row's source name in the ``tag`` column."""
    return union_all(df.select(lit(name).alias(tag), "*") for name, df in dfs.items())

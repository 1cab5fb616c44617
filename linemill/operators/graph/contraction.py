"""Graph contraction: relabelling vertices and resolving their final groups."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from linemill.operators.joins import skew_aware_join
from linemill.runtime.scratch import Snapshot


def relabel(df: DataFrame, labels: Snapshot, *columns: str) -> DataFrame:
    """Replace each vertex in ``columns`` with its ``label``, leaving unlabelled ones unchanged."""
    relabelled = df
    for column in columns:
        relabelled = _relabel_column(
            relabelled, column, labels.rows, labels.bytes, keys=df
        )
    return relabelled


def resolve_groups(levels: Sequence[Snapshot]) -> DataFrame:
    """Compose ``(vertex, label)`` mappings to find the final group of each first-level vertex.

    Returns ``vertex``, ``group`` (the smallest vertex in the group) and ``group_size``.
    Levels are composed from coarsest to finest, so the largest is joined only once.
    """
    composed = levels[-1].rows
    for coarse, fine in pairwise(reversed(levels)):
        composed = _relabel_column(fine.rows, "label", composed, coarse.bytes)
    labels = Snapshot(composed.select("vertex", "label"))
    groups = labels.rows.groupBy("label").agg(
        F.min("vertex").alias("group"), count("*").alias("group_size")
    )
    members = skew_aware_join(labels.rows, Snapshot(groups), ["label"], "left")
    return members.select("vertex", "group", "group_size")


def _relabel_column(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    label_bytes: int,
    keys: DataFrame | None = None,
) -> DataFrame:
    lookup = labels.selectExpr(f"vertex AS {column}", "label AS _label")
    joined = skew_aware_join(
        df, lookup, [column], "left", right_bytes=label_bytes, left_keys=keys
    )
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)

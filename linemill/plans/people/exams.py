"""Exam results by age band and gender."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.functions.choices import bucket_index
from linemill.functions.numbers import to_int
from linemill.functions.text import separated_fields
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import cumulative_value_counts
from linemill.runtime.scratch import Snapshot, scratch_path
from linemill.sources.delimited import read_delimited, write_delimited
from linemill.sources.layouts import BAD_NUMBER, Field, SplitLayout
from linemill.sources.lines import read_table

SEPARATOR = "<tab>"

# Inclusive upper bounds of the age bands; the last band is unbounded.
AGE_BANDS = (20, 50)

_GROUP_KEYS = ["age_band", "gender"]


def _build_result_layout(unreadable: str | None) -> SplitLayout:
    fields = [
        Field("name", 1),
        Field("age", 2, to_int, unreadable),
        Field("gender", 3),
        Field("score", 4, to_int, unreadable),
    ]
    return SplitLayout(
        fields, split=partial(separated_fields, separator=SEPARATOR), exact=True
    )


RESULT_LAYOUT = _build_result_layout(unreadable=BAD_NUMBER)
LENIENT_RESULT_LAYOUT = _build_result_layout(unreadable=None)


def age_band() -> Column:
    """Bucket ``age`` into ``age_band``: 0 for up to 20, 1 for 21 to 50, and 2 for over 50."""
    return bucket_index(col("age"), AGE_BANDS).alias("age_band")


def compute_standings(results: DataFrame) -> DataFrame:
    """Compute each result's rank and cumulative distribution within its age band and gender.

    There are only a few, very large groups, so ranks are computed from per-score counts and
    joined back, which avoids sorting the individual results.
    """
    banded = results.select("line_id", "name", age_band(), "gender", "score")
    ranks = cumulative_value_counts(banded, "score", _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS,
        "score",
        "copies_total - copies_before - copies + 1 AS place",
        "(copies_before + copies) / copies_total AS share_at_or_below",
    )
    ranked = skew_aware_join(banded, Snapshot(ranks), [*_GROUP_KEYS, "score"], "left")
    return ranked.select(*banded.columns, "place", "share_at_or_below")


def export_results(lines: DataFrame, path: str) -> DataFrame:
    """Write exam results as escaped TSV files and read them back.

    Non-numeric ages and scores are exported as null.
    """
    results = LENIENT_RESULT_LAYOUT.records(lines).select(
        "line_id", "name", "age", "gender", "score"
    )
    write_delimited(results, path, escape=True)
    return read_delimited(lines.sparkSession, path, results.schema, escape=True)


def score_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each exam result's rank and percentile within its age band and gender."""
    return compute_standings(
        RESULT_LAYOUT.records(read_table(spark, data_dir, "score_lines"))
    )


def score_delimited_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export exam results to TSV files that round-trip losslessly."""
    return export_results(
        read_table(spark, data_dir, "score_lines"), scratch_path(spark, "scores")
    )

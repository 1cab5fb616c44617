"""Validate every line of the numeric feeds against its feed's layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, when

from linemill.plans.numbers.feeds import FEED_LAYOUTS
from linemill.runtime.scratch import materialize, scratch_path
from linemill.sources.layouts import Field, SplitLayout, is_malformed
from linemill.sources.lines import FILE_KEYS, read_table
from linemill.sources.tables import write_table

_FALLBACK_LAYOUT = SplitLayout([Field("text", 1)])


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count lines by file and ``status``, and write malformed lines to ``quarantine_path``.

    Lines from unknown feeds are ``ok`` unless blank. Both outputs come from a single pass that
    aggregates valid lines per file and keeps each malformed line in its own group.
    """
    group_keys = ["feed", *FILE_KEYS, "status"]
    malformed_record = when(is_malformed(), struct("line_id", "line")).alias("refusal")
    counts = materialize(
        SplitLayout.check_mixed(lines, "feed", FEED_LAYOUTS, _FALLBACK_LAYOUT)
        .groupBy(*group_keys, malformed_record)
        .agg(count("*").alias("lines"), F.min("line_id").alias("first"))
    )
    write_table(
        counts.filter(is_malformed()).select(*group_keys, "refusal.*"), quarantine_path
    )
    return counts.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"), F.min("first").alias("first_line_id")
    )


def malformed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of valid, defaulted and malformed lines per file."""
    lines = read_table(spark, data_dir, "number_lines")
    return audit_lines(lines, scratch_path(spark, "quarantine"))

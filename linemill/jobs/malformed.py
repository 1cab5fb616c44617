"""Validation and quarantine of lines that do not match a job's layout."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from linemill.jobs.registry import JobError
from linemill.runtime.scratch import Snapshot
from linemill.sources.layouts import BLANK, Layout, is_malformed

# Readers of a job's output skip directories whose names start with an underscore.
MALFORMED_FOLDER = "_malformed"


class MalformedLineError(JobError):
    """Raised in strict mode when a line does not match the job's layout."""


@contextmanager
def checked_records(
    lines: DataFrame,
    layout: Layout,
    output: str,
    strict: bool,
    columns: Sequence[Column | str],
    totals: Sequence[Column] = (),
) -> Iterator[DataFrame]:
    """Yield ``columns`` of the valid records to a ``with`` block that writes ``output``.

    If ``totals`` is given, the records are grouped by ``columns`` and aggregated with ``totals``.

    The input is scanned only once: malformed lines are grouped separately in the same pass and
    then filtered from the materialized result. In strict mode they fail the job before existing
    output is modified. Otherwise they are written to ``output/_malformed`` after the block exits,
    as JSON with their file, status and occurrence count. Blank lines are always skipped.
    """
    error_details = when(
        is_malformed(), struct("folder", "file_name", "status", "line")
    )
    parsed_df = (
        layout.parse(lines)
        .filter(col("status") != BLANK)
        .withColumn("_refusal", error_details)
    )
    if totals:
        result_df = parsed_df.groupBy(*columns, "_refusal").agg(
            *totals, count("*").alias("_copies")
        )
    else:
        result_df = parsed_df.select(*columns, "_refusal", lit(1).alias("_copies"))

    snapshot = Snapshot(result_df, refusals=count("_refusal"))
    has_error = col("_refusal").isNotNull()
    malformed_df = snapshot.rows.filter(has_error).selectExpr(
        "_refusal.*", "_copies AS copies"
    )
    if strict and snapshot.metrics["refusals"]:
        row = malformed_df.first()
        raise MalformedLineError(
            f"{row.folder}/{row.file_name}: {row.status} line {row.line!r}"
        )
    yield snapshot.rows.filter(~has_error).drop("_refusal", "_copies")
    if snapshot.metrics["refusals"]:
        malformed_df.write.json(f"{output}/{MALFORMED_FOLDER}")

"""Batch and streaming readers for text files and Parquet line tables.

Every reader returns the same four columns:

* ``line_id``: the load order, with higher values loaded later;
* ``folder`` and ``file_name``: the line's source file;
* ``line``: the untrimmed text.

A path that ends in ``.parquet`` is read as a line table; any other path is read as text files.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    struct,
    url_decode,
    when,
)

from linemill.functions.times import to_utc_ntz
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import prefix_scan
from linemill.runtime import filesystem
from linemill.runtime.scratch import Snapshot, materialize

LINE_SCHEMA = "line_id bigint, folder string, file_name string, line string"
FILE_KEYS = ["folder", "file_name"]

# Readers treat a leading byte order mark (BOM) as an encoding signature and strip it. Output
# files in which it is part of the data are listed in the sidecar table named below.
BYTE_ORDER_MARK = "\ufeff"
BOM_FILES_TABLE = "_marked_files"

# The tables in a data directory, and the columns that some have in addition to the common four.
LINE_TABLES = (
    "citation_lines",
    "mail_lines",
    "number_lines",
    "profile_lines",
    "reading_lines",
    "salary_lines",
    "score_lines",
    "search_lines",
    "station_lines",
    "text_lines",
    "weather_lines",
    "word_lines",
)
_EXTRA_COLUMNS = {
    "number_lines": "feed string",
    "reading_lines": "received_at timestamp_ntz",
}
_IDS_PER_DELIVERY = 2**42


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the line table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet line table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the line table ``name`` from ``data_dir``."""
    return spark.read.schema(_get_table_schema(name)).parquet(
        table_path(data_dir, name)
    )


def read_lines(
    spark: SparkSession, path: str, *, feed: str | None = None, numbered: bool = False
) -> DataFrame:
    """Read a text file, directory or glob, or a line table.

    ``feed`` selects one feed from a table that contains several. For text files, ``line_id`` is a
    struct that orders lines by file path and then by position in the file; ``numbered`` converts
    it to a line number, at the cost of materializing the lines.
    """
    if not is_line_table(path):
        lines = read_text_files(spark, path)
        return number_lines(lines) if numbered else lines
    if feed is None:
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    feeds_df = spark.read.schema(_get_table_schema("number_lines")).parquet(path)
    return feeds_df.filter(col("feed").isNull() | (col("feed") == feed)).drop("feed")


def read_text_files(
    spark: SparkSession, path: str, with_arrival: bool = False
) -> DataFrame:
    """Recursively read the text files at ``path``, skipping names that start with _ or a dot.

    ``with_arrival`` adds ``received_at``, the file's modification time in UTC.
    """
    position = struct(*_split(), monotonically_increasing_id().alias("row"))
    columns = [
        position.alias("line_id"),
        *_text_columns(),
        *([_received_at_column()] if with_arrival else []),
    ]
    lines = spark.read.text(path, recursiveFileLookup=True).select(*columns)
    if filesystem.is_file(spark, path) or not filesystem.exists(
        spark, f"{path}/{BOM_FILES_TABLE}"
    ):
        return lines
    return _restore_byte_order_marks(
        lines, spark.read.parquet(f"{path}/{BOM_FILES_TABLE}")
    )


def relative_output_path() -> Column:
    """Return a file's partition directory and name, which are stable if the output is moved."""
    return concat_ws("/", regexp_extract("folder", "[^/]*=[^/]*$", 0), "file_name")


def number_lines(lines: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Convert the ``line_id`` of :func:`read_text_files` to a 1-based number in each ``per`` group.

    The lines are materialized first, because input splits depend on the executors available at
    scan time. Only one row per split is then shuffled.
    """
    positions_df = materialize(lines.select("*", "line_id.*").drop("line_id"))
    split_stats_df = positions_df.groupBy(*per, "file", "split").agg(
        count("*").alias("lines"), F.min("row").alias("first_row")
    )
    cumulative_df = prefix_scan(split_stats_df, ["file", "split"], per, sums=["lines"])
    offset = col("lines_before") - col("first_row") + 1
    offsets = Snapshot(cumulative_df.select("file", "split", offset.alias("shift")))
    return (
        skew_aware_join(positions_df, offsets, ["file", "split"], "left")
        .withColumn("line_id", col("row") + col("shift"))
        .select(*lines.columns)
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive under ``path``, with an additional ``received_at`` column.

    For text files, ``received_at`` is the file's modification time in UTC, and ``line_id`` is null
    until :func:`assign_batch_line_ids` populates it. Use a glob such as ``inbox/*.parquet`` to
    stream line tables.
    """
    # By default, Spark ignores files modified over a week before the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="100000d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    is_table = is_line_table(path)
    if filesystem.is_file(spark, path):
        # The file stream source rejects a single file path, but accepts a glob that matches it.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    if is_table:
        return reader.schema(_get_table_schema("reading_lines")).parquet(path)
    null_id = lit(None).cast("bigint").alias("line_id")
    split = struct(*_split()).alias("_split")
    return reader.text(path).select(
        null_id, *_text_columns(), _received_at_column(), split
    )


def assign_batch_line_ids(batch_df: DataFrame, batch_number: int) -> DataFrame:
    """Assign line IDs to a micro-batch from :func:`stream_lines`. Line tables keep their IDs."""
    if "_split" not in batch_df.columns:
        return batch_df
    position = col("_split").withField("row", monotonically_increasing_id())
    return offset_line_ids(
        number_lines(batch_df.withColumn("line_id", position)), batch_number
    )


def offset_line_ids(lines: DataFrame, batch_number: int) -> DataFrame:
    """Offset line IDs so that they exceed those of all lower-numbered batches."""
    return lines.withColumn(
        "line_id", col("line_id") + (batch_number + 1) * _IDS_PER_DELIVERY
    )


def decode_path(uri: Column) -> Column:
    """Decode a percent-encoded path reported by Spark, preserving literal plus signs."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def file_columns() -> list[Column]:
    """Return the ``folder`` and ``file_name`` columns of a file scan, decoded to on-disk names."""
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    folder = left(path, length(path) - length(name) - 1)
    return [decode_path(folder).alias("folder"), decode_path(name).alias("file_name")]


def _text_columns() -> list[Column]:
    return [*file_columns(), col("value").alias("line")]


def _split() -> list[Column]:
    metadata = col("_metadata")
    return [metadata.file_path.alias("file"), metadata.file_block_start.alias("split")]


def _received_at_column() -> Column:
    return to_utc_ntz(col("_metadata.file_modification_time")).alias("received_at")


def _restore_byte_order_marks(lines: DataFrame, bom_files_df: DataFrame) -> DataFrame:
    """Prepend the stripped BOM to the first line of each file listed in ``bom_files_df``."""
    with_path_df = lines.withColumn("place", relative_output_path())
    split_window = Window.partitionBy("line_id.file", "line_id.split").orderBy(
        "line_id.row"
    )
    is_first_line = (col("line_id.split") == 0) & (row_number().over(split_window) == 1)
    line = concat(when(is_first_line, BYTE_ORDER_MARK).otherwise(""), "line")
    restored_df = skew_aware_join(
        with_path_df, bom_files_df, ["place"], "left_semi"
    ).withColumn("line", line)
    unchanged_df = skew_aware_join(with_path_df, bom_files_df, ["place"], "left_anti")
    return unchanged_df.unionByName(restored_df).select(*lines.columns)


def _get_table_schema(table: str) -> str:
    return ", ".join(filter(None, [LINE_SCHEMA, _EXTRA_COLUMNS.get(table)]))

"""Read files of any size as rows of bounded-size blocks, numbered from 1 within each file."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
)

from linemill.functions.text import is_full_match
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import prefix_scan
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot
from linemill.sources.lines import FILE_KEYS, is_line_table, number_lines, read_lines
from linemill.sources.raw_files import compute_checksums, find_files, read_ranges

BLOCK_SCHEMA = "file_name string, folder string, file_bytes bigint, block_no bigint, content binary"

_TASK_BYTES = 64 * 2**20
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)\r?\n?"


def read_blocks(
    spark: SparkSession,
    source: str,
    name_pattern: str,
    block_bytes: int,
    least_bytes: int = 0,
) -> DataFrame:
    """Read files whose name fully matches the regex ``name_pattern`` as blocks of ``block_bytes``.

    Files smaller than ``least_bytes`` are skipped; an empty file yields one empty block. Files are
    deduplicated by name, keeping the one whose folder sorts last. Selection happens first, so
    excluded files are never opened. If ``source`` is a line table, each file is reconstructed
    from its lines, each terminated by LF.
    """
    if block_bytes < 1:
        raise ValueError("a block must hold at least one byte")
    name_matches = is_full_match(col("file_name"), name_pattern)
    if not is_line_table(source):
        files = _deduplicate_files_by_name(
            find_files(spark, source).filter(name_matches), least_bytes
        )
        return _files_to_blocks(files, block_bytes)

    content = coalesce(concat("line", lit("\n")), lit("")).cast("binary")
    lines = (
        read_lines(spark, source)
        .filter(name_matches)
        .select(*FILE_KEYS, "line_id", content.alias("line"))
    )
    lines = lines.withColumn("bytes", octet_length("line"))
    file_sizes = lines.groupBy(*FILE_KEYS).agg(F.sum("bytes").alias("file_bytes"))
    return _lines_to_blocks(
        lines, _deduplicate_files_by_name(file_sizes, least_bytes), block_bytes
    )


def describe_files(blocks: DataFrame) -> DataFrame:
    """Return one ``(file_name, folder, byte_length, content_sha256)`` row per file."""
    single_block_files = blocks.filter(_is_whole_file()).selectExpr(
        "file_name",
        "folder",
        "file_bytes AS byte_length",
        "sha2(content, 256) AS content_sha256",
    )
    multi_block_files = blocks.filter("block_no = 2").select("file_name", "folder")
    if multi_block_files.isEmpty():
        return single_block_files
    checksums = compute_checksums(blocks.filter(~_is_whole_file()), "block_no")
    return single_block_files.unionByName(
        multi_block_files.join(checksums, "file_name")
    )


def blocks_to_lines(blocks: DataFrame) -> DataFrame:
    """Convert blocks of UTF-8 files to a line table, numbering lines in file name order."""
    parts = blocks.filter(_is_whole_file()).selectExpr(
        *FILE_KEYS, "0L AS part", "content"
    )
    if not blocks.filter("block_no = 2").isEmpty():
        parts = parts.unionByName(
            _align_to_line_boundaries(blocks.filter(~_is_whole_file()))
        )
    line_array = regexp_extract_all(
        make_valid_utf8(col("content").cast("string")), lit(_LINE_PATTERN)
    )
    position = expr("struct(file_name AS file, part AS split, row)")
    lines = parts.select(
        *FILE_KEYS, "part", posexplode(line_array).alias("row", "line")
    )
    return number_lines(lines.select(position.alias("line_id"), *FILE_KEYS, "line"))


def _is_whole_file() -> Column:
    return octet_length("content") == col("file_bytes")


def _deduplicate_files_by_name(files: DataFrame, least_bytes: int) -> Snapshot:
    file_metadata = struct("folder", *files.drop(*FILE_KEYS).columns)
    files_by_name = files.filter(col("file_bytes") >= least_bytes).groupBy("file_name")
    deduplicated = files_by_name.agg(F.max(file_metadata).alias("last")).select(
        "file_name", "last.*"
    )
    max_bytes, total_bytes = (
        coalesce(agg_fn("file_bytes"), lit(0)) for agg_fn in (F.max, F.sum)
    )
    return Snapshot(deduplicated, largest=max_bytes, total=total_bytes)


def _files_to_blocks(files: Snapshot, block_bytes: int) -> DataFrame:
    """Read files as blocks, distributing large files across tasks in block-aligned splits."""
    split_bytes = block_bytes * math.ceil(_TASK_BYTES / block_bytes)
    last_offset = greatest(col("file_bytes") - 1, lit(0))
    min_partitions = settings.get_shuffle_partitions(files.rows.sparkSession)
    offsets = sequence(
        "start", least(col("start") + split_bytes - 1, last_offset), "length"
    )
    ranges = (
        files.rows.withColumn(
            "start", explode(sequence(lit(0), last_offset, lit(split_bytes)))
        )
        .repartition(max(min_partitions, files.metrics["total"] // split_bytes))
        .withColumn("length", lit(block_bytes))
        .withColumn("offset", explode(offsets))
    )
    return read_ranges(ranges).selectExpr(
        "file_name",
        "folder",
        "file_bytes",
        "offset div length + 1 AS block_no",
        "content",
    )


def _lines_to_blocks(lines: DataFrame, files: Snapshot, block_bytes: int) -> DataFrame:
    selected_lines = skew_aware_join(lines, files, FILE_KEYS)
    if files.metrics["largest"] > settings.get_broadcast_bytes(lines.sparkSession):
        with_offsets = prefix_scan(
            selected_lines, ["line_id"], FILE_KEYS, sums=["bytes"]
        )
    else:
        file_window = Window.partitionBy(*FILE_KEYS).orderBy("line_id")
        cumulative_bytes = F.sum("bytes").over(
            file_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = selected_lines.withColumn(
            "bytes_before", cumulative_bytes - col("bytes")
        )
    spanned_blocks = expr(
        f"sequence(bytes_before div {block_bytes}, "
        f"greatest(bytes_before + bytes - 1, 0) div {block_bytes})"
    )
    relative_offset = col("block") * block_bytes - col("bytes_before")
    chunk_start = greatest(relative_offset, lit(0))
    chunk = col("line").substr(
        chunk_start + 1, relative_offset + block_bytes - chunk_start
    )
    return (
        with_offsets.filter("bytes > 0 OR file_bytes = 0")
        .withColumn("block", explode(spanned_blocks))
        .groupBy(
            "file_name", "folder", "file_bytes", (col("block") + 1).alias("block_no")
        )
        .agg(_concat_ordered(chunk, "bytes_before"))
    )


def _align_to_line_boundaries(blocks: DataFrame) -> DataFrame:
    """Move each block's trailing partial line to the next part.

    A trailing CR is also moved, since it may start a CRLF. Blocks are decoded as Latin-1 so that
    character counts equal byte counts.
    """
    reversed_text = reverse(decode("content", "ISO-8859-1"))
    line_boundary = octet_length("content") - length(
        regexp_extract(reversed_text, r"\r?[^\r\n]*+", 0)
    )
    with_boundaries = blocks.withColumn("finished", line_boundary).selectExpr(
        "*", "int(finished > 0) AS ends"
    )
    chunks_expr = """inline(array(
        struct(ends_before AS part, substr(content, 1, finished) AS piece),
        struct(ends_before + ends AS part, substr(content, finished + 1) AS piece)))"""
    return (
        prefix_scan(with_boundaries, ["block_no"], FILE_KEYS, sums=["ends"])
        .selectExpr(*FILE_KEYS, "block_no", chunks_expr)
        .groupBy(*FILE_KEYS, "part")
        .agg(_concat_ordered(col("piece"), "block_no"))
    )


def _concat_ordered(chunk: Column, order_by: str) -> Column:
    """Return an aggregate expression that concatenates binary chunks sorted by ``order_by``."""
    entry = struct(order_by, chunk.cast("string").alias("piece"))
    sorted_entries = sort_array(collect_list(when(octet_length(chunk) > 0, entry)))
    return array_join(sorted_entries["piece"], "").cast("binary").alias("content")

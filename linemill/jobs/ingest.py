"""Jobs that list files or bulk-load them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from linemill.jobs.registry import job, run_job, run_on_tables
from linemill.operators.joins import skew_aware_join
from linemill.plans.files.inventory import build_file_inventory
from linemill.runtime.scratch import scratch_path
from linemill.sources.lines import (
    is_line_table,
    number_lines,
    read_lines,
    read_text_files,
    table_path,
)
from linemill.sources.raw_files import write_files
from linemill.sources.stored_table import StoredTable
from linemill.sources.tables import write_table
from linemill.sources.whole_files import (
    BLOCK_SCHEMA,
    describe_files,
    blocks_to_lines,
    read_blocks,
)

_BLOCK_BYTES = 2**17


@job
def bulk_text_ingest(
    spark: SparkSession, source: str, output: str, *, name_pattern: str = ".*txt"
) -> DataFrame:
    """Upsert files whose names fully match a regular expression into one flat table.

    The table is created if it does not exist. Each file replaces the stored file of the same
    name; other stored files are unchanged. Empty files are skipped, and large files span
    multiple rows.
    """
    table = _file_table(spark, output)
    table.upsert(read_blocks(spark, source, name_pattern, _BLOCK_BYTES, least_bytes=1))
    return table.read()


@job
def file_store(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    name_pattern: str = ".*txt",
    block_bytes: int = 4096,
) -> DataFrame:
    """Upsert files whose names fully match a regular expression into a flat block store.

    A file replaces all blocks of the stored file of the same name. Empty files are included.
    """
    table = _file_table(spark, output)
    table.upsert(read_blocks(spark, source, name_pattern, block_bytes))
    return table.read()


@job
def file_restore(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Restore files stored by file_store or bulk_text_ingest to a directory, byte for byte."""
    return write_files(_file_table(spark, store).read(), output, order_by="block_no")


@job
def unpack_files(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Convert a bulk_text_ingest table into a line table that any job can read."""
    return write_table(blocks_to_lines(_file_table(spark, store).read()), output)


@job
def load_lines(
    spark: SparkSession, source: str, output: str, *, feed: str | None = None
) -> DataFrame:
    """Load text files into a line table, numbering the lines in file path order.

    Write to ``<data_dir>/<table>.parquet`` so that reports can find the table. A numeric feed
    requires ``--feed`` and overwrites only its own partition. A line's arrival time is the
    modification time of its file.
    """
    if is_line_table(source):
        lines = spark.read.parquet(source).drop("feed")
    else:
        lines = number_lines(read_text_files(spark, source, with_arrival=True))
    return write_table(lines, output if feed is None else f"{output}/feed={feed}")


@job
def file_listing(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a table of the text files at a path, with their line counts and sizes."""
    return write_table(build_file_inventory(read_lines(spark, source)), output)


def _file_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, BLOCK_SCHEMA, ["file_name"])


def bulk_text_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`bulk_text_ingest` on the texts in ``data_dir`` and list the stored files."""
    return describe_files(
        run_on_tables(spark, "bulk_text_ingest", data_dir, "text_lines")
    )


def file_store_restore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and restore the texts in ``data_dir``; list each block with its file's checksum."""
    store_path = scratch_path(spark, "file_store")
    blocks_df = run_job(
        spark, "file_store", [table_path(data_dir, "text_lines")], store_path
    )
    restored_df = run_job(
        spark, "file_restore", [store_path], scratch_path(spark, "restored")
    )
    return skew_aware_join(blocks_df, restored_df, ["file_name"]).select(
        "file_name",
        "block_no",
        "folder",
        octet_length("content").cast("bigint").alias("byte_length"),
        sha2("content", 256).alias("block_sha256"),
        col("content_sha256").alias("restored_sha256"),
    )


def ingested_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the texts in ``data_dir`` and return the stored files as numbered lines."""
    return blocks_to_lines(
        run_on_tables(spark, "bulk_text_ingest", data_dir, "text_lines")
    )

"""Inventory of the line tables' source files and their sizes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length

from linemill.operators.columns import tagged_union
from linemill.sources.lines import FILE_KEYS, LINE_TABLES, read_table


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Return per-file total and unreadable line counts, bytes (one LF per line) and max line length."""
    return lines.groupBy(*FILE_KEYS).agg(
        count("*").alias("line_count"),
        count_if(col("line").isNull()).alias("unreadable_lines"),
        coalesce(F.sum(octet_length("line") + 1), lit(0)).alias("byte_length"),
        F.max(octet_length("line")).alias("longest_line_bytes"),
    )


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every source file in ``data_dir`` to help detect missing, truncated or corrupt files."""
    inventories = {
        name: build_file_inventory(read_table(spark, data_dir, name))
        for name in LINE_TABLES
    }
    return tagged_union(inventories, "table_name")

"""Email address statistics by provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    trim,
)

from linemill.functions.mail import provider_after_at, provider_before_first_dot
from linemill.operators.aggregates import max_with_tie_breaks
from linemill.operators.columns import evaluate_once
from linemill.runtime.scratch import scratch_path
from linemill.sources.lines import read_table
from linemill.sources.tables import write_table

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_SKETCH_PRECISION = 14


def count_routable_addresses(lines: DataFrame) -> DataFrame:
    """Return ``(address, occurrences)`` for raw lines with a provider before the first dot."""
    return (
        lines.filter(provider_before_first_dot(col("line")).isNotNull())
        .groupBy(col("line").alias("address"))
        .agg(count("*").alias("occurrences"))
    )


def with_partition_provider(counts: DataFrame) -> DataFrame:
    """Add the ``provider`` partition key, returning ``(address, provider, occurrences)``."""
    provider = provider_before_first_dot(col("address"))
    return counts.select("address", provider.alias("provider"), "occurrences")


def normalise_addresses(lines: DataFrame) -> DataFrame:
    """Add a trimmed, lowercase ``address`` and its ``provider``; drop lines with no provider."""
    addresses = lines.withColumn("address", lower(trim("line")))
    return evaluate_once(addresses, provider=provider_after_at(col("address"))).dropna(
        subset="provider"
    )


def summarise_providers(lines: DataFrame) -> DataFrame:
    """Return each provider's line count, distinct address count and most frequent address."""
    counts = normalise_addresses(lines).groupBy("provider", "address").count()
    return counts.groupBy("provider").agg(
        F.sum("count").alias("line_count"),
        count("*").alias("address_count"),
        max_with_tie_breaks("count", "address")["address"].alias("top_address"),
        F.max("count").alias("top_count"),
    )


def write_address_sketches(lines: DataFrame, path: str) -> DataFrame:
    """Write one HyperLogLog sketch of addresses per file and provider, and return the table."""
    per_file = normalise_addresses(lines).groupBy("folder", "file_name", "provider")
    sketches = per_file.agg(
        count("*").alias("line_count"),
        hll_sketch_agg("address", _SKETCH_PRECISION).alias("sketch"),
    )
    return write_table(sketches, path)


def estimate_distinct_addresses(sketches: DataFrame) -> DataFrame:
    """Merge the sketches of any set of files into one distinct count estimate per provider."""
    return sketches.groupBy("provider").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("address_estimate"),
    )


def mail_provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise addresses per provider, including those with a dot in the local part."""
    return summarise_providers(read_table(spark, data_dir, "mail_lines"))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's distinct address count from stored per-file sketches."""
    lines = read_table(spark, data_dir, "mail_lines")
    return estimate_distinct_addresses(
        write_address_sketches(lines, scratch_path(spark, "sketches"))
    )

"""Running aggregates of words, temperatures and email addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linemill.functions.mail import provider_before_first_dot
from linemill.operators.aggregates import truncated_mean
from linemill.plans.people.mail import with_partition_provider
from linemill.plans.text.words import explode_words
from linemill.plans.weather.observations import parse_station_temperatures
from linemill.runtime.scratch import scratch_path
from linemill.sources.delimited import encode_partition_value
from linemill.sources.stored_table import CombineFunction, PartitionSpec, StoredTable
from linemill.streaming.runner import (
    for_each_batch,
    merge_each_batch,
    read_table_stream,
)


def keep_word_counts(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain running word counts as ``(word, occurrences)``."""
    schema = "word string, occurrences bigint"
    sum_counts = _sum_occurrences_by("word")
    table = StoredTable(lines.sparkSession, output, schema, ["word"], sum_counts)
    words = explode_words(lines).withColumn("occurrences", lit(1))
    return merge_each_batch(words, table, sum_counts, output, every)


def keep_station_means(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the running temperature count, sum and truncated mean per station.

    Two values per station fit in Spark's state store, and update mode emits only changed stations.
    """
    schema = "station string, temp_count bigint, temp_sum bigint, mean_temp bigint"
    table = StoredTable(lines.sparkSession, output, schema, ["station"])
    station_stats = (
        parse_station_temperatures(lines)
        .groupBy("station")
        .agg(
            count("temperature").alias("temp_count"),
            F.sum("temperature").alias("temp_sum"),
            truncated_mean("temperature").alias("mean_temp"),
        )
    )
    for_each_batch(
        station_stats, lambda updates, _: table.upsert(updates), output, every
    )
    return table.read()


def keep_address_counts(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain running counts as ``(address, provider, occurrences)``, partitioned by provider."""
    provider = provider_before_first_dot(col("address"))
    schema = "address string, occurrences bigint"
    sum_counts = _sum_occurrences_by("address")
    partition_spec = PartitionSpec("provider", encode_partition_value(provider))
    table = StoredTable(
        lines.sparkSession, output, schema, ["address"], sum_counts, partition_spec
    )
    addresses = lines.selectExpr("line AS address", "1 AS occurrences").filter(
        provider.isNotNull()
    )
    counts = merge_each_batch(addresses, table, sum_counts, output, every)
    return with_partition_provider(counts)


def _sum_occurrences_by(key: str) -> CombineFunction:
    return lambda df: df.groupBy(key).agg(F.sum("occurrences").alias("occurrences"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream text lines into a stored table of word counts."""
    lines = read_table_stream(spark, data_dir, "text_lines")
    return keep_word_counts(lines, scratch_path(spark, "word_counts"))


def stream_station_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather lines into a stored table of mean temperatures per station."""
    lines = read_table_stream(spark, data_dir, "weather_lines")
    return keep_station_means(lines, scratch_path(spark, "station_means"))


def stream_mail_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream mail lines into a stored table of address counts, partitioned by provider."""
    lines = read_table_stream(spark, data_dir, "mail_lines")
    return keep_address_counts(lines, scratch_path(spark, "address_counts"))

"""Enrichment, deduplication, windowed aggregation and sessionization of the live readings feed.

The tables are partitioned by day to allow partition pruning.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    trunc,
    try_divide,
    when,
)

from linemill.functions.times import from_epoch_hours, to_epoch_hours, to_epoch_minutes
from linemill.operators.joins import skew_aware_join
from linemill.operators.series import merge_intervals
from linemill.plans.stations.feeds import parse_measured_readings, read_register
from linemill.runtime.scratch import Snapshot, cached, scratch_path
from linemill.sources.stored_table import PartitionSpec, StoredTable
from linemill.sources.tables import write_table
from linemill.streaming.runner import for_each_batch, run_stream, read_table_stream

_READINGS_SCHEMA = "station string, reading_time timestamp_ntz, temperature int"
_WINDOWS_SCHEMA = (
    "station string, window_start timestamp_ntz, on_time_count bigint, late_count bigint, "
    "min_temp int, max_temp int, temp_sum bigint"
)
_SESSIONS_SCHEMA = (
    "station string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "reading_count bigint, max_temp int"
)


def partition_by_day(timestamp_col: str) -> PartitionSpec:
    """Return a spec that partitions rows by the date of ``timestamp_col``."""
    return PartitionSpec("day", col(timestamp_col).cast("date"))


def keep_enriched_readings(
    lines: DataFrame, register: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Enrich readings with station name and region, and append them partitioned by ``route``.

    The route is ``matched`` or ``unmatched``. The station register is read once at startup.
    """
    readings = parse_measured_readings(lines).select(
        "line_id", "station", "reading_time", "temperature"
    )
    route = when(col("station_name").isNull(), "unmatched").otherwise("matched")
    enriched = skew_aware_join(
        readings, Snapshot(register), ["station"], "left"
    ).select(*readings.columns, "station_name", "region", route.alias("route"))
    sink_path = f"{output}/rows"
    writer = (
        enriched.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", sink_path)
    )
    run_stream(writer, output, every)
    return lines.sparkSession.read.schema(enriched.schema).parquet(sink_path)


def keep_distinct_readings(
    lines: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append distinct readings, dropping duplicates no matter how late they arrive."""
    key_columns = ["station", "reading_time", "temperature"]
    partition_spec = partition_by_day("reading_time")
    table = StoredTable(
        lines.sparkSession,
        output,
        _READINGS_SCHEMA,
        key_columns,
        partition=partition_spec,
    )
    readings = parse_measured_readings(lines).select(*key_columns)
    for_each_batch(readings, lambda batch, _: table.append_unseen(batch), output, every)
    return table.read()


def keep_reading_windows(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    window_hours: int = 6,
    lateness: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Maintain tumbling-window aggregates per station and write late readings to ``output/late``.

    A reading is late if it was received more than ``lateness`` after its event time. It is counted
    in its window but excluded from the temperature statistics. Lateness is a property of the row,
    so unlike with a watermark, the result does not depend on micro-batch boundaries.
    """
    key_columns = ["station", "window_start"]
    partition_spec = partition_by_day("window_start")
    table = StoredTable(
        lines.sparkSession,
        output,
        _WINDOWS_SCHEMA,
        key_columns,
        _merge_window_stats,
        partition_spec,
    )
    is_late = coalesce(col("received_at") > col("reading_time") + lateness, lit(False))
    readings = parse_measured_readings(lines).select(
        "line_id",
        "station",
        "reading_time",
        "temperature",
        "received_at",
        is_late.alias("is_late"),
    )
    epoch_hour = to_epoch_hours(col("reading_time"))
    window_start = from_epoch_hours(epoch_hour - pmod(epoch_hour, lit(window_hours)))
    on_time_temperature = when(~col("is_late"), col("temperature"))
    per_reading_stats = [
        "station",
        window_start.alias("window_start"),
        (~col("is_late")).cast("int").alias("on_time_count"),
        col("is_late").cast("int").alias("late_count"),
        *(
            on_time_temperature.alias(name)
            for name in ("min_temp", "max_temp", "temp_sum")
        ),
    ]

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with cached(batch):
            write_table(
                batch.filter("is_late").drop("is_late"),
                f"{output}/late/batch={batch_name}",
            )
            table.merge(
                _merge_window_stats(batch.select(*per_reading_stats)), batch_name
            )

    for_each_batch(readings, process_batch, output, every)
    mean = try_divide("temp_sum", "on_time_count")
    return table.read().withColumn("mean_temp", mean).drop("temp_sum")


def keep_station_sessions(
    lines: DataFrame, output: str, every: str | None = None, gap_minutes: int = 90
) -> DataFrame:
    """Maintain session windows per station; a session ends after ``gap_minutes`` of inactivity.

    A late reading may extend a stored session or merge two sessions.
    """
    gap = timedelta(minutes=gap_minutes)

    def merge_sessions(rows: DataFrame) -> DataFrame:
        aggregations = {"reading_count": F.sum, "max_temp": F.max}
        month = trunc(col("session_start").cast("date"), "month")
        return merge_intervals(
            rows,
            ["station"],
            "session_start",
            "session_end",
            gap,
            aggregations,
            block=month,
        )

    partition_spec = partition_by_day("session_end")
    table = StoredTable(
        lines.sparkSession,
        output,
        _SESSIONS_SCHEMA,
        ["station"],
        merge_sessions,
        partition_spec,
    )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        # Pre-aggregate: readings in the same gap-sized time bucket always share a session.
        time_bucket = floor(to_epoch_minutes(col("reading_time")) / gap_minutes)
        partial_sessions = batch.groupBy("station", time_bucket.alias("slot")).agg(
            F.min("reading_time").alias("session_start"),
            F.max("reading_time").alias("session_end"),
            count("*").alias("reading_count"),
            F.max("temperature").alias("max_temp"),
        )
        table.merge(merge_sessions(partial_sessions), batch_name)

    readings = parse_measured_readings(lines).select(
        "station", "reading_time", "temperature"
    )
    for_each_batch(readings, process_batch, output, every)
    return table.read()


def _merge_window_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("station", "window_start").agg(
        *(
            F.sum(name).alias(name)
            for name in ("on_time_count", "late_count", "temp_sum")
        ),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )


def stream_reading_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed readings to the station register, routing unmatched readings separately."""
    lines = read_table_stream(spark, data_dir, "reading_lines")
    register = read_register(spark, data_dir)
    return keep_enriched_readings(lines, register, scratch_path(spark, "enriched"))


def stream_reading_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into a deduplicated table."""
    lines = read_table_stream(spark, data_dir, "reading_lines")
    return keep_distinct_readings(lines, scratch_path(spark, "distinct_readings"))


def stream_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into six-hour windows per station, writing late readings separately."""
    lines = read_table_stream(spark, data_dir, "reading_lines")
    return keep_reading_windows(lines, scratch_path(spark, "windows"))


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streamed readings into sessions of uninterrupted reporting per station."""
    lines = read_table_stream(spark, data_dir, "reading_lines")
    return keep_station_sessions(lines, scratch_path(spark, "sessions"))

"""Helpers for running streaming queries that resume from a checkpoint."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linemill.sources.lines import stream_lines, table_path
from linemill.sources.stored_table import CombineFunction, StoredTable


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a line table from ``data_dir`` as a streaming DataFrame."""
    return stream_lines(spark, table_path(data_dir, table_name))


def run_stream(writer: DataStreamWriter, output: str, every: str | None) -> None:
    """Start a streaming query and block until it terminates.

    ``every`` is a trigger interval such as ``1 minute``. Without it, the query processes all
    available data and stops. The checkpoint is stored under ``output`` to keep it with its table.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    every: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch and a name that is stable across replays."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"batch-{batch_id}")
    )
    run_stream(writer, output, every)


def merge_each_batch(
    stream: DataFrame,
    table: StoredTable,
    combine: CombineFunction,
    output: str,
    every: str | None,
) -> DataFrame:
    """Aggregate each micro-batch with ``combine``, merge it into ``table`` and return the table.

    The stream must have the table's schema.
    """
    for_each_batch(
        stream,
        lambda batch, batch_name: table.merge(combine(batch), batch_name),
        output,
        every,
    )
    return table.read()

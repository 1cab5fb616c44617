"""Tuning settings, read from the Spark session config so they can be set with ``--conf``."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.linemill.broadcastBytes"
MIN_HOT_ROWS_KEY = "spark.linemill.minHotRows"
TASK_ROWS_KEY = "spark.linemill.taskRows"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a join side is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_min_hot_rows(spark: SparkSession) -> int:
    """Return the row count a key must exceed before it can be split across tasks as a hot key."""
    return int(spark.conf.get(MIN_HOT_ROWS_KEY, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def get_task_rows(spark: SparkSession) -> int:
    """Return the number of narrow rows that one task can group or sort in memory."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1500000"))


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to fit ``rows`` rows. It is never lowered."""
    original = get_shuffle_partitions(spark)
    required = math.ceil(rows / get_task_rows(spark))
    if required <= original:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, required)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original)

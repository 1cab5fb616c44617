"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage in a way that survives executor loss and gives
the optimizer accurate size statistics. All tables are written under one directory per process.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from linemill.runtime import filesystem
from linemill.runtime.sizes import estimate_total_bytes

_RUN_FOLDER = f"linemill-{uuid.uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return _materialize(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class Snapshot:
    """A materialized DataFrame with metrics collected during the write.

    ``rows`` is the DataFrame, ``count`` its row count, ``bytes`` its estimated in-memory size,
    and ``metrics`` holds the value of each aggregate passed as a keyword argument.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        observation = Observation()
        metrics |= {"count": count("*"), "bytes": estimate_total_bytes(df)}
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
        self._path = scratch_path(df.sparkSession, "snapshot")
        self.rows = _materialize(observed_df, self._path)
        self.metrics = observation.get
        self.count: int = self.metrics["count"]
        self.bytes: int = self.metrics["bytes"]

    def discard(self) -> None:
        """Delete this snapshot's files once a newer snapshot has replaced it."""
        _delete_path(self.rows.sparkSession, self._path)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames backed by it become unusable."""
    if _get_checkpoint_dir(spark):
        _delete_path(spark, _get_run_folder(spark))


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def _get_run_folder(spark: SparkSession) -> str:
    if not _get_checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="linemill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(temp_dir)
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{_RUN_FOLDER}"


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_filesystem, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    hadoop_filesystem.delete(hadoop_path, True)

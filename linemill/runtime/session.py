"""Helpers for building Spark sessions and creating small DataFrames from local data."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_session(
    app_name: str = "linemill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the Spark UI disabled.

    The master and cluster settings come from ``spark-submit`` or from ``conf``.
    """
    settings = {
        "spark.ui.enabled": "false",
        # Recording a Python call site for every column expression slows down planning.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **(conf or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def build_local_session(
    cores: int, memory: str = "8g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with the given core count and driver memory."""
    return build_session(
        conf={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **(conf or {}),
        }
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of tuples without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

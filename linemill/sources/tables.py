"""Write typed Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linemill.operators.skew import rebalance


def write_table(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    arranged: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any existing output, and read the table back.

    Rows are rebalanced by ``partition_by`` unless ``arranged`` indicates that the caller has
    already partitioned them: a small partition becomes one file, and a large one is split across
    as many tasks as needed. ``sort_by`` sorts the rows in each file, which lets readers skip pages.
    """
    output_df = rebalance(df, *partition_by) if partition_by and not arranged else df
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)

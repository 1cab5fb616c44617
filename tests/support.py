"""Helpers for building test input and comparing results."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from threading import get_ident
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from linemill.runtime import settings
from linemill.runtime.session import create_local_dataframe
from linemill.sources.lines import LINE_SCHEMA, LINE_TABLES

# Settings that force small inputs through the code paths for very large data.
LARGE_DATA_SETTINGS = {
    settings.BROADCAST_BYTES_KEY: "0",
    settings.MIN_HOT_ROWS_KEY: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Lines = Sequence[str | None]
Files = Mapping[str, Lines]

_LINE_TABLE_SCHEMA = pa.schema(
    {"line_id": "int64", "folder": "utf8", "file_name": "utf8", "line": "utf8"}
)
_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_weather_line(observed_at: datetime, temperature: int | str) -> str:
    """Build a complete fixed-width weather observation record."""
    other_measures = "    94 10137   220    26     1     0 -9999"
    return (
        f"{observed_at.year:04} {observed_at:%m %d %H} {temperature:>5}{other_measures}"
    )


def make_line_rows(files: Files | Lines, first_id: int = 1) -> list[tuple]:
    """Build line table rows from ``{path: lines}`` or from the lines of a single file."""
    files = files if isinstance(files, Mapping) else {"in/lines.txt": files}
    rows = [
        (*path.rsplit("/", 1), line) for path, lines in files.items() for line in lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(rows, start=first_id)]


def create_lines_df(
    spark: SparkSession, files: Files | Lines, first_id: int = 1
) -> DataFrame:
    """Create a DataFrame from the output of :func:`make_line_rows`."""
    return create_local_dataframe(spark, make_line_rows(files, first_id), LINE_SCHEMA)


def write_line_table(
    path: Path, rows: Sequence[tuple], **extra_columns: pa.Array
) -> None:
    """Write rows from :func:`make_line_rows` to a Parquet file."""
    records = [dict(zip(_LINE_TABLE_SCHEMA.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, _LINE_TABLE_SCHEMA)
    for name, values in extra_columns.items():
        table = table.append_column(name, values)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_data_folder(
    data_dir: Path, tables: Mapping[str, Files], copies: bool = False
) -> str:
    """Write all line tables to ``data_dir`` and return its path. Omitted tables are written empty.

    Each numeric feed is named after its directory. For readings, ``received_at`` alternates between
    a fixed timestamp and null. With ``copies``, every seventh weather line and reading is duplicated.
    """
    for name in LINE_TABLES:
        rows, extra_columns = make_line_rows(tables.get(name, {})), {}
        if copies and name in ("weather_lines", "reading_lines"):
            rows += rows[::7]
        if name == "number_lines":
            extra_columns["feed"] = pa.array(
                [row[1].rpartition("/")[2] for row in rows], pa.string()
            )
        if name == "reading_lines":
            arrival_times = [
                datetime(2024, 1, 2, 0, 10) if row[0] % 2 else None for row in rows
            ]
            extra_columns["received_at"] = pa.array(arrival_times, pa.timestamp("us"))
        write_line_table(data_dir / f"{name}.parquet", rows, **extra_columns)
    return str(data_dir)


def write_files(base_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write ``{relative path: lines}`` under ``base_dir`` and return its path."""
    for name, lines in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(base_dir)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files in ``output_dir``, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def apply_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> list:
    """Apply a column function to each input string and collect the results."""
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return [value for (value,) in df.select(function(col("text"))).collect()]


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[dict[int, list[str]]]:
    """Capture the physical plans of DataFrames written as Parquet or text, keyed by thread ID."""
    plans_by_thread = defaultdict(list)

    def with_plan_capture(write_method: Callable) -> Callable:
        def capture_and_write(writer: DataFrameWriter, path: str) -> None:
            plans_by_thread[get_ident()].append(get_physical_plan(writer._df))
            write_method(writer, path)

        return capture_and_write

    wrappers = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("parquet", "text")
    }
    with patch.multiple(DataFrameWriter, **wrappers):
        yield plans_by_thread


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def query_tables(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the line tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*_lines.parquet"):
        file_pattern = (
            table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        )
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the DuckDB query result."""
    expected = query_tables(data_dir, sql)
    expected_types = [
        _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows_equal(collect_sorted_rows(df), expected.fetchall())


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

"""Helpers for building small synthetic test corpora."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linemill.runtime.session import create_local_dataframe
from tests.support import assert_rows_equal, collect_sorted_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row copies size score words lines statistics fingerprint label start ids host path best"
).split()


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate multiline text from random synthetic words and punctuation."""
    syllables = ["an", "el", "ti", "ou", "ré", "sh", "ko", "ü", "ma", "the"]
    parts = []
    for _ in range(num_words):
        word_id = int(vocabulary ** rng.random())
        word = "".join(syllables[int(digit)] for digit in str(word_id))
        parts.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(parts).rstrip()


def make_edge_case_rows(
    long_text_words: int = 150_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, ties, and duplicate IDs and rows."""
    rng = Random(7)
    duplicate_text = generate_text(rng, 90)
    long_text = generate_text(rng, long_text_words)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Two Words"),
        (5, "two   words\n"),
        (6, "TWO WORDS"),
        (7, "Ünï \U0001f600 \x00 中文   x"),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, generate_text(rng, 80)),
        (9, generate_text(rng, 70)),
        (None, duplicate_text),
        (None, generate_text(rng, 60)),
        (None, None),
        (-(2**62), long_text),
        (2**62 + 1, long_text[: len(long_text) // 10] + " end"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text, ...)`` rows.

    ``extra_ddl`` is appended to the schema string. ``CONFLICTING_COLUMNS`` are always added.
    """
    return add_conflicting_columns(
        create_local_dataframe(spark, rows, f"doc_id bigint, text string{extra_ddl}")
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as literal columns and repartition."""
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(3)


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns and rows of ``df`` match ``sql`` run on the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(collect_sorted_rows(df), expected.fetchall())

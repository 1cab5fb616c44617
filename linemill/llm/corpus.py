"""Shared helpers for corpus operators: input tables, the word pattern and row keys."""

import os
import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    translate,
    xxhash64,
)

from linemill.operators.joins import fits_in_broadcast
from linemill.runtime.scratch import Snapshot

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<id: bigint, content: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key(*extra_cols: str) -> Column:
    """Build a compact join key from the document id and a hash of ``text`` and ``extra_cols``.

    Unlike the id alone, the key is null-safe and distinguishes texts that share an id.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(doc_id.alias("id"), xxhash64("text", *extra_cols).alias("content"))


def replicate_rows(docs: DataFrame, copy_counts: DataFrame, key: Column) -> DataFrame:
    """Repeat each document ``copies`` times, given distinct ``(key, copies)`` in ``copy_counts``.

    Documents are first deduplicated by ``key``. All columns are preserved.
    """
    # Cast to the type of the stored keys so the join can reuse the shuffle of the texts.
    keyed = docs.select(key.cast(ROW_KEY_TYPE).alias("key"), struct("*").alias("row"))
    deduplicated = keyed.dropDuplicates(["key"])
    selected = deduplicated.join(copy_counts.filter(col("copies") > 0), "key")
    return selected.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def filter_and_deduplicate(
    docs: DataFrame, all_keys: DataFrame, keep_keys: DataFrame, key: Column
) -> DataFrame:
    """Return one document per key in ``keep_keys``. ``all_keys`` holds the key of every row.

    If the keys with rows to drop fit in a broadcast, texts with other keys are not shuffled.
    """
    tagged = all_keys.selectExpr("key", "0 AS copies").union(
        keep_keys.selectExpr("key", "1 AS copies")
    )
    affected = Snapshot(
        tagged.groupBy("key")
        .agg(
            F.max("copies").alias("copies"), count_if(col("copies") == 0).alias("rows")
        )
        .filter("copies < rows")
        .drop("rows"),
        repeated=F.sum("copies"),
    )
    if not fits_in_broadcast(affected.rows, affected.bytes):
        return replicate_rows(docs, keep_keys.selectExpr("key", "1 AS copies"), key)
    affected_keys = broadcast(affected.rows.selectExpr("key AS _losing"))
    join_cond = key.cast(ROW_KEY_TYPE) == col("_losing")
    unaffected = docs.join(affected_keys, join_cond, "left_anti")
    if not affected.metrics["repeated"]:
        return unaffected
    return unaffected.union(
        replicate_rows(
            docs.join(affected_keys, join_cond, "left_semi"), affected.rows, key
        )
    )


def hash_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest values of ``hash_col``, a 64-bit hash.

    A threshold prefilters to about twice the sample size, so the cost of merging per-task
    candidates does not grow with the number of tasks.
    """
    fraction = 2 * size / max(df.count(), 1)
    return (
        df.filter(hash_col <= (fraction - 0.5) * 2.0**64)
        .orderBy(hash_col, *df.columns)
        .limit(size)
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each step's shuffle files once its result is materialized.

    A multi-step operator then needs disk space only for its largest step, not for all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

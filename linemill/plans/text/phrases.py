"""Phrase search over a persisted positional index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from linemill.functions.text import lower_tokens
from linemill.plans.text.index import (
    bucketed_word_predicate,
    tokenize_query,
    word_bucket,
)
from linemill.runtime.scratch import scratch_path
from linemill.sources.lines import read_table
from linemill.sources.tables import write_table

DEFAULT_PHRASE = "velmar toskin"


def write_position_index(lines: DataFrame, path: str) -> DataFrame:
    """Write every word with its line and position in that line, and return the persisted index.

    Each task sorts and writes its own rows, so the build needs no shuffle, regardless of word
    skew. A search reads only the partitions and pages that contain its terms.
    """
    positions = lines.select(
        posexplode(lower_tokens("line")).alias("offset", "word"),
        "line_id",
        "folder",
        "file_name",
    ).selectExpr("word", "line_id", "offset + 1 AS word_no", "folder", "file_name")
    bucketed = positions.withColumn("shelf", word_bucket(col("word")))
    return write_table(
        bucketed, path, partition_by=["shelf"], sort_by=["word"], arranged=True
    )


def find_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Return ``(line_id, word_no, folder, file_name)`` for the start of each phrase match.

    Each posting is shifted by its word's offset in the phrase to give a candidate start position.
    A position produced by every word is a match, so a phrase of any length needs one aggregation.
    """
    words = tokenize_query(phrase)
    if not words:
        raise ValueError("the phrase has no words")
    starts = (
        index.filter(bucketed_word_predicate(words))
        .select("*", posexplode(lit(words)).alias("offset", "phrase_word"))
        .filter(col("word") == col("phrase_word"))
        .selectExpr("line_id", "word_no - offset AS word_no", "folder", "file_name")
    )
    return (
        starts.groupBy(*starts.columns)
        .count()
        .filter(col("count") == len(words))
        .drop("count")
    )


def phrase_search(
    spark: SparkSession, data_dir: str, phrase: str = DEFAULT_PHRASE
) -> DataFrame:
    """Build a positional index and find every occurrence of a phrase."""
    lines = read_table(spark, data_dir, "text_lines")
    return find_phrase(
        write_position_index(lines, scratch_path(spark, "positions")), phrase
    )

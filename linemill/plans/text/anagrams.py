"""Anagram grouping and suggestions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower, rtrim, trim

from linemill.functions.text import lower_tokens, sorted_characters
from linemill.operators.joins import skew_aware_join
from linemill.operators.lists import concat_per_key
from linemill.runtime.scratch import Snapshot, materialize
from linemill.sources.lines import read_table

_TRAILING_PUNCTUATION = ".,:?"


def group_anagrams(word_lines: DataFrame) -> DataFrame:
    """Return ``(signature, word_count, words)`` for each anagram group.

    Each line is treated as one word, and duplicates are kept.
    """
    signatures = word_lines.filter(col("line").isNotNull()).select(
        sorted_characters("line").alias("signature"), "line"
    )
    groups = concat_per_key(signatures, ["signature"], "line", ",")
    return groups.selectExpr(
        "signature", "member_count AS word_count", "members AS words"
    )


def suggest_listed_anagrams(text_lines: DataFrame, word_lines: DataFrame) -> DataFrame:
    """Return out-of-vocabulary words, each with its alphabetically first listed anagram, if any."""
    word_counts = (
        text_lines.select(explode(lower_tokens("line")).alias("token"))
        .groupBy(rtrim("token", lit(_TRAILING_PUNCTUATION)).alias("word"))
        .agg(count("*").alias("occurrences"))
        .filter(col("word") != "")
    )
    vocabulary = word_lines.dropna(subset="line").select(
        lower(trim("line")).alias("word")
    )
    vocabulary = materialize(vocabulary.distinct())
    signature = sorted_characters("word").alias("signature")
    anagrams = vocabulary.groupBy(signature).agg(
        count("*").alias("anagram_count"), F.min("word").alias("suggestion")
    )
    # Spark would push an anti join below the aggregation, where a frequent word is a hot key.
    flagged = word_counts.join(
        vocabulary.withColumn("is_listed", lit(True)), "word", "left"
    )
    unlisted = flagged.filter(col("is_listed").isNull()).select(
        "word", "occurrences", signature
    )
    return (
        skew_aware_join(
            materialize(unlisted), Snapshot(anagrams), ["signature"], "left"
        )
        .fillna(0, "anagram_count")
        .select("word", "occurrences", "anagram_count", "suggestion")
    )


def unlisted_word_anagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corpus words missing from the word lists, and suggest an anagram from those lists."""
    return suggest_listed_anagrams(
        read_table(spark, data_dir, "text_lines"),
        read_table(spark, data_dir, "word_lines"),
    )

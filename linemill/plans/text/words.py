"""Word statistics for a text corpus."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    ln,
)

from linemill.functions.text import (
    substring_after,
    substring_before,
    lower_tokens,
    tokens,
)
from linemill.operators.joins import skew_aware_join
from linemill.operators.ranking import top_n_rows
from linemill.operators.sketches import find_frequent_values
from linemill.plans.text.per_file import count_per_file
from linemill.runtime.scratch import Snapshot, materialize
from linemill.sources.lines import read_table

# Round scores to this many decimals when ranking, so that floating-point noise cannot break a tie.
SCORE_DECIMALS = 9


def explode_words(lines: DataFrame) -> DataFrame:
    """Tokenize lines into one ``word`` per row, preserving case."""
    return lines.select(explode(tokens("line")).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Return case-sensitive word counts as ``(word, occurrences)``."""
    return explode_words(lines).groupBy("word").agg(count("*").alias("occurrences"))


def term_frequencies(
    lines: DataFrame, document: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Count lowercased words per document, returning ``(word, *document, occurrences)``."""
    return (
        lines.select(explode(lower_tokens("line")).alias("word"), *document)
        .groupBy("word", *document)
        .agg(count("*").alias("occurrences"))
    )


def extract_keywords(frequencies: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each file's top words by TF-IDF, given the output of :func:`term_frequencies`."""
    frequencies = materialize(frequencies)
    file_count = frequencies.select(count_distinct("file_name")).scalar()
    doc_freqs = Snapshot(
        frequencies.groupBy("word").agg(count("*").alias("files_with_word"))
    )
    scored = skew_aware_join(frequencies, doc_freqs, ["word"], "left").withColumn(
        "score", col("occurrences") * ln(file_count / col("files_with_word"))
    )
    order = [F.round("score", SCORE_DECIMALS).desc(), "word"]
    return top_n_rows(scored, order, top_n, per=["file_name"]).select(
        "file_name", "place", "word", "occurrences", "score"
    )


def count_word_cooccurrences(
    lines: DataFrame, max_distance: int = 2, min_count: int = 5
) -> DataFrame:
    """Count unordered pairs of distinct words at most ``max_distance`` apart within a line."""
    words = col("words")
    shifted = {
        f"next_{offset}": F.slice(words, offset + 1, array_size(words))
        for offset in range(1, max_distance + 1)
    }
    # Words never contain spaces, and one key is smaller than two in the hash table and shuffle.
    pair_key = concat_ws(" ", least("word", "other"), greatest("word", "other"))
    return (
        lines.select(lower_tokens("line").alias("words"))
        .select(inline(arrays_zip(words, *shifted.values())).alias("word", *shifted))
        .select("word", explode(array(*shifted)).alias("other"))
        .filter(col("word") != col("other"))
        .groupBy(pair_key.alias("pair"))
        .agg(count("*").alias("pair_count"))
        .filter(col("pair_count") >= min_count)
        .select(
            substring_before("pair", " ").alias("word_a"),
            substring_after("pair", " ").alias("word_b"),
            "pair_count",
        )
    )


def term_frequency_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in each document, giving the inverted index in long format."""
    return count_per_file(read_table(spark, data_dir, "text_lines"), term_frequencies)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords of each document by TF-IDF."""
    return extract_keywords(term_frequency_by_file(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collocations: word pairs that co-occur within two positions at least five times."""
    return count_word_cooccurrences(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts of words that make up at least 0.1% of the corpus, in fixed memory."""
    words = explode_words(read_table(spark, data_dir, "text_lines"))
    return find_frequent_values(words, "word", share=0.001).withColumnRenamed(
        "total", "total_words"
    )

"""File jobs for text documents, word lists and citation lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, struct, transform

from linemill.functions.text import tokens
from linemill.jobs.registry import job, run_on_tables
from linemill.operators.lists import concat_per_key
from linemill.operators.map_reduce import Rule, map_reduce
from linemill.plans.text.anagrams import group_anagrams
from linemill.plans.text.index import WordIndex, build_posting_lists
from linemill.plans.text.phrases import find_phrase, write_position_index
from linemill.plans.text.words import count_words
from linemill.runtime.scratch import materialize
from linemill.sources.delimited import read_delimited, write_delimited
from linemill.sources.lines import read_lines
from linemill.sources.records import read_key_values
from linemill.sources.tables import write_table


@job
def word_count(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Count word occurrences and write one line per word with its count."""
    counts = count_words(read_lines(spark, texts))
    write_delimited(counts, output)
    return read_delimited(spark, output, counts.schema)


@job
def inverted_index(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Write each lowercased word with its posting list of ``file_name:count`` entries."""
    posting_lists = materialize(build_posting_lists(read_lines(spark, texts)))
    write_delimited(posting_lists, output, fields=["word", "postings"])
    return posting_lists


@job
def anagram_groups(spark: SparkSession, word_lists: str, output: str) -> DataFrame:
    """Write each anagram group's sorted-character signature and comma-separated words."""
    groups = materialize(group_anagrams(read_lines(spark, word_lists)))
    write_delimited(groups, output, fields=["signature", "words"])
    return groups


@job
def cited_by_lists(
    spark: SparkSession, citations: str, output: str, *, separator: str = ","
) -> DataFrame:
    """Invert ``citing,cited`` pairs and write each cited document with the documents citing it."""
    grouped = concat_per_key(
        read_key_values(spark, citations, separator), ["value"], "key", ","
    )
    cited_by = materialize(grouped).selectExpr(
        "value AS cited", "member_count AS citation_count", "members AS citing_list"
    )
    write_delimited(cited_by, output, fields=["cited", "citing_list"])
    return cited_by


def run_map_reduce(
    spark: SparkSession,
    texts: str,
    output: str,
    emit: Rule,
    reduce: Rule,
    merge: Rule | None = None,
) -> DataFrame:
    """Run :func:`map_reduce` on the input lines with custom rules and overwrite ``output``."""
    result = map_reduce(
        read_lines(spark, texts), "line", emit=emit, reduce=reduce, merge=merge
    )
    write_delimited(result, output, escape=True)
    return read_delimited(spark, output, result.schema, escape=True)


@job
def word_length_profile(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Write the occurrence count and lexicographically first and last word per word length."""

    def build_profile(count: Column, first_word: Column, last_word: Column) -> Column:
        return struct(
            count.alias("occurrences"),
            first_word.alias("first_word"),
            last_word.alias("last_word"),
        )

    def emit(line: Column) -> Column:
        return transform(
            tokens(line),
            lambda word: struct(length(word), build_profile(lit(1), word, word)),
        )

    def merge(agg: Column) -> Column:
        return build_profile(
            F.sum(agg.occurrences), F.min(agg.first_word), F.max(agg.last_word)
        )

    result = run_map_reduce(
        spark, texts, output, emit, lambda agg: array(merge(agg)), merge
    )
    return result.withColumnRenamed("key", "word_length")


@job
def index_add(
    spark: SparkSession, texts: str, output: str, *, delivery: str
) -> DataFrame:
    """Add documents to the word index at the output path, skipping an already indexed delivery."""
    index = WordIndex(spark, output)
    index.add(read_lines(spark, texts), delivery)
    return index.postings()


@job
def index_withdraw(spark: SparkSession, names: str, output: str) -> DataFrame:
    """Remove the documents listed one per line from the word index at the output path."""
    index = WordIndex(spark, output)
    index.withdraw(read_lines(spark, names).select(col("line").alias("file_name")))
    return index.postings()


@job
def index_search(
    spark: SparkSession,
    index: str,
    output: str,
    *,
    searches: Sequence[str],
    hits: int = 10
) -> DataFrame:
    """Search a word index and write the top-ranked documents for each query to a table."""
    return write_table(WordIndex(spark, index).search(searches, hits), output)


@job
def positions_build(spark: SparkSession, texts: str, output: str) -> DataFrame:
    """Build a positional index for phrase searches."""
    return write_position_index(read_lines(spark, texts, numbered=True), output)


@job
def positions_search(
    spark: SparkSession, positions: str, output: str, *, phrase: str
) -> DataFrame:
    """Search a positional index for a phrase and write all matches to a table."""
    return write_table(find_phrase(spark.read.parquet(positions), phrase), output)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`word_count` on the documents in ``data_dir``."""
    return run_on_tables(spark, "word_count", data_dir, "text_lines")


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`inverted_index` on the documents in ``data_dir``."""
    return run_on_tables(spark, "inverted_index", data_dir, "text_lines")


def anagram_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`anagram_groups` on the word lists in ``data_dir``."""
    return run_on_tables(spark, "anagram_groups", data_dir, "word_lines")


def cited_by_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`cited_by_lists` on the citations in ``data_dir``."""
    return run_on_tables(spark, "cited_by_lists", data_dir, "citation_lines")


def word_length_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`word_length_profile`, a custom map-reduce job, on ``data_dir``."""
    return run_on_tables(spark, "word_length_profile", data_dir, "text_lines")

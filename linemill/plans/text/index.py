"""Inverted indexes: formatted posting lists, and a persisted, incremental search index."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from linemill.functions.text import TOKEN_PATTERN, lower_tokens
from linemill.operators.lists import concat_per_key
from linemill.operators.ranking import top_n_rows
from linemill.plans.text.per_file import count_per_file
from linemill.plans.text.words import SCORE_DECIMALS, term_frequencies
from linemill.runtime.scratch import materialize, scratch_path
from linemill.runtime.session import create_local_dataframe
from linemill.sources.lines import read_table
from linemill.sources.stored_table import PartitionSpec, StoredTable

# Tokens are never empty, so the posting for the empty string can store the document length.
_DOC_LENGTH_SENTINEL = ""
_NUM_BUCKETS = 16

DEFAULT_SEARCH_QUERIES = ("velmar", "velmar toskin", "toskin ruvane")


def tokenize_query(query: str) -> list[str]:
    """Lowercase and tokenize a query in the same way as the indexed text."""
    return re.findall(TOKEN_PATTERN, query.lower())


def word_bucket(word: Column) -> Column:
    """Return a word's hash bucket, which is the partition key of a persisted index."""
    return pmod(xxhash64(word), lit(_NUM_BUCKETS)).cast("string")


def bucketed_word_predicate(words: Sequence[str]) -> Column:
    """Build a predicate that matches the index rows for ``words`` and allows partition pruning."""
    buckets = [word_bucket(lit(word)) for word in words]
    return col("shelf").cast("string").isin(buckets) & col("word").isin(list(words))


def build_posting_lists(lines: DataFrame) -> DataFrame:
    """Return ``(word, file_count, postings)``, with ``file_name:count`` entries sorted by name."""
    entries = materialize(term_frequencies(lines)).withColumn(
        "entry", concat_ws(":", "file_name", "occurrences")
    )
    posting_lists = concat_per_key(
        entries, ["word"], "entry", " ", order_by="file_name"
    )
    return posting_lists.selectExpr(
        "word", "member_count AS file_count", "members AS postings"
    )


class WordIndex:
    """A persisted inverted index of term frequencies, with documents identified by file name.

    Adding a batch writes only its postings, and a delete writes only the deleted file names. The
    index is partitioned by word hash and sorted by word within each partition, so a search reads
    only the pages that contain its terms.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = "word string, file_name string, occurrences bigint"
        buckets = PartitionSpec("shelf", word_bucket(col("word")))
        self._table = StoredTable(
            spark, path, schema, ["file_name"], _sum_occurrences, buckets
        )

    def add(self, lines: DataFrame, delivery: str) -> None:
        """Index ``lines``, unless the batch ID ``delivery`` has already been applied."""
        if not self._table.is_applied(delivery):
            self._table.merge(
                count_per_file(lines, _build_postings), change_id=delivery
            )

    def withdraw(self, documents: DataFrame) -> None:
        """Delete all postings for the documents listed in the ``file_name`` column."""
        self._table.delete(documents)

    def postings(self) -> DataFrame:
        """Return all postings as ``(word, file_name, occurrences)``."""
        return self._table.read(col("word") != _DOC_LENGTH_SENTINEL)

    def documents(self) -> DataFrame:
        """Return ``(file_name, length)`` for each document with at least one word."""
        lengths = self._table.read(bucketed_word_predicate([_DOC_LENGTH_SENTINEL]))
        return lengths.selectExpr("file_name", "occurrences AS length")

    def word_totals(self) -> DataFrame:
        """Return ``(word, file_count, occurrences)`` aggregated over all documents."""
        per_word = self.postings().groupBy("word")
        return per_word.agg(
            count("*").alias("file_count"), F.sum("occurrences").alias("occurrences")
        )

    def search(
        self, searches: Sequence[str], top_n: int = 10, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return ``(search_text, place, file_name, score)`` for each query's top BM25 matches."""
        terms = sorted(
            {(query, word) for query in searches for word in tokenize_query(query)}
        )
        documents = self.documents()
        document_count, mean_length = documents.agg(count("*"), avg("length")).first()
        matches = self._table.read(bucketed_word_predicate([word for _, word in terms]))

        # Both broadcast tables have at most one row per query term.
        query_terms = create_local_dataframe(
            self._spark, terms, "search_text string, word string"
        )
        doc_freq = count("*")
        idf = ln(1 + (document_count - doc_freq + 0.5) / (doc_freq + 0.5))
        weights = matches.groupBy("word").agg(idf.alias("rarity"))

        tf = col("occurrences")
        saturation = k1 * (1 - b + b * col("length") / lit(mean_length))
        scores = (
            matches.join(documents, "file_name")
            .join(broadcast(weights), "word")
            .join(broadcast(query_terms), "word")
            .groupBy("search_text", "file_name")
            .agg(
                F.sum(col("rarity") * (k1 + 1) * tf / (tf + saturation)).alias("score")
            )
        )
        order = [F.round("score", SCORE_DECIMALS).desc(), "file_name"]
        top_hits = top_n_rows(scores, order, top_n, per=["search_text"])
        return top_hits.select("search_text", "place", "file_name", "score")


def _build_postings(lines: DataFrame) -> DataFrame:
    words = col("words")
    weight = when(col("word") == _DOC_LENGTH_SENTINEL, col("length")).otherwise(1)
    entries = (
        lines.select("file_name", lower_tokens("line").alias("words"))
        .select("file_name", "words", array_size(words).alias("length"))
        .withColumn("word", explode(array_append(words, _DOC_LENGTH_SENTINEL)))
        .withColumn("occurrences", weight)
    )
    return _sum_occurrences(entries)


def _sum_occurrences(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("word", "file_name").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return totals.filter(col("occurrences") > 0)


def ranked_file_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCH_QUERIES
) -> DataFrame:
    """Build a persisted index of the corpus, and return ranked results for each keyword query."""
    index = WordIndex(spark, scratch_path(spark, "word_index"))
    index.add(read_table(spark, data_dir, "text_lines"), delivery="text_lines")
    return index.search(searches)

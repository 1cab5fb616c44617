"""Document quality scoring with a sparse rule ensemble over text statistics.

Statistics and rules are both native Spark expressions, so scoring is a single scan with no
shuffle or Python UDF. Scores depend only on the text.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    size,
    split,
    struct,
    xxhash64,
)

from linemill.llm.corpus import WORD_PATTERN, hash_sample, read_corpus
from linemill.llm.rule_ensemble import RuleEnsemble
from linemill.operators.columns import evaluate_once

QUALITY_THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000
_FOLDS = 5
_SYMBOL_PATTERN = r"[!#$%&*+<=>@\\^_{|}~]+"


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a rule ensemble on ``labels`` of ``(doc_id, quality)``, where quality is 0 or 1.

    Uses at most ``max_rows`` labelled documents, sampled by a hash of their id. Labels with a
    null id or quality are skipped. If there are no labelled documents, every score is 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = hash_sample(
        labels.select("doc_id", "quality").dropna(), sample_key, max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        with_statistics(labelled_docs)
        .select("row.doc_id", "row.quality", "statistics")
        .orderBy(sample_key, "quality", "statistics")
        .limit(max_rows)
        .select("quality", "statistics.*")
        .toArrow()
    )
    matrix = np.column_stack([column.to_numpy() for column in sample.columns]).astype(
        float
    )
    return RuleEnsemble.fit(sample.column_names[1:], matrix[:, 1:], matrix[:, 0])


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including duplicates and rows with a null id.

    Scores range from 0 to 1. Null text is scored as an empty string, whose statistics are all 0.
    Texts are never truncated.
    """
    return _with_scores(docs, model).select("row.doc_id", "score")


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all input columns."""
    return _with_scores(docs, model).filter(col("score") >= threshold).select("row.*")


def with_statistics(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct alongside a ``statistics`` struct for its text."""
    text = coalesce("row.text", lit(""))
    tokenized_docs = evaluate_once(
        docs.select(struct("*").alias("row")),
        characters=length(text),
        words=regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines=array_remove(split(text, "\n"), ""),
    )
    statistics = _text_statistics(text, col("characters"), col("words"), col("lines"))
    fields = (value.cast("double").alias(name) for name, value in statistics.items())
    return evaluate_once(tokenized_docs, statistics=struct(*fields)).select(
        "row", "statistics"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0


def corpus_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit a quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label, flagging holdout rows for evaluation."""
    scores = score_quality(
        read_corpus(spark, data_dir), corpus_quality_model(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _with_scores(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    return with_statistics(docs).withColumn(
        "score", model.probability(col("statistics"))
    )


def _text_statistics(
    text: Column, char_count: Column, words: Column, lines: Column
) -> dict[str, Column]:
    """Build length, repetition and character-class features that need no vocabulary."""

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def char_ratio(char_class: str) -> Column:
        matches = regexp_extract_all(text, lit(f"[{char_class}]+"), 0)
        return ratio(length(array_join(matches, "")), char_count)

    def count_per_word(char: str) -> Column:
        occurrences = octet_length(text) - octet_length(replace(text, lit(char)))
        return ratio(occurrences, size(words))

    short_words = F.filter(words, lambda word: length(word) <= 3)
    doubled_words = F.filter(words, lambda word, i: word == get(words, i - 1))
    punctuated_lines = F.filter(
        lines, lambda line: right(rtrim(line), lit(1)).isin(*'.!?"')
    )
    return {
        "words": size(words),
        "word_length": ratio(length(concat_ws("", words)), size(words)),
        "short_word_share": ratio(size(short_words), size(words)),
        "distinct_word_share": ratio(size(array_distinct(words)), size(words)),
        "doubled_word_share": ratio(size(doubled_words), size(words)),
        "words_per_line": ratio(size(words), size(lines)),
        "distinct_line_share": ratio(size(array_distinct(lines)), size(lines)),
        "closed_line_share": ratio(size(punctuated_lines), size(lines)),
        "stops_per_word": count_per_word("."),
        "commas_per_word": count_per_word(","),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio("0-9"),
        "symbols_per_word": ratio(
            regexp_count(text, lit(_SYMBOL_PATTERN)), size(words)
        ),
    }

"""Topic classification of text files with multinomial naive Bayes.

The model is stored as two tables and applied with joins, so it scales to any vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    expr,
    lit,
    ln,
    log1p,
    min_by,
    xxhash64,
)

from linemill.functions.text import base_name
from linemill.operators.columns import union_all
from linemill.operators.joins import skew_aware_join
from linemill.operators.ranking import top_n_rows
from linemill.plans.text.words import term_frequencies
from linemill.runtime.scratch import Snapshot, materialize
from linemill.sources.lines import FILE_KEYS, read_table

HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class TopicClassifier:
    """A trained multinomial naive Bayes model.

    ``topics`` holds each topic's log ``prior`` and the log probability of a word unseen in that
    topic. ``evidence`` holds the ``lift`` over that log probability for each observed word and
    topic pair. Its rows with a null topic list the vocabulary.
    """

    topics: Snapshot
    evidence: Snapshot

    @classmethod
    def train(
        cls, lines: DataFrame, files: DataFrame, smoothing: float = 0.5
    ) -> "TopicClassifier":
        """Train on the lines of ``files``, using each file's ``topic`` as its label."""
        labelled = skew_aware_join(lines, files.select(*FILE_KEYS, "topic"), FILE_KEYS)
        evidence = Snapshot(
            term_frequencies(labelled, ["topic"])
            .groupingSets([["word", "topic"], ["word"]], "word", "topic")
            .agg(F.sum("occurrences").alias("uses"))
            .withColumn("lift", log1p(col("uses") / smoothing)),
            vocabulary=count_if(col("topic").isNull()),
        )
        vocab_size = max(evidence.metrics["vocabulary"], 1)
        topics = (
            files.selectExpr("topic", "1 AS files", "0L AS uses")
            .unionByName(
                evidence.rows.dropna().selectExpr("topic", "0 AS files", "uses")
            )
            .groupBy("topic")
            .agg(
                ln(F.sum("files")).alias("prior"),
                (-ln(F.sum("uses") / smoothing + vocab_size)).alias("unused_word"),
            )
        )
        return cls(
            Snapshot(topics, commonest=expr("min(struct(-prior, topic)).topic")),
            evidence,
        )

    def predict(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Classify ``files`` by their lines, adding ``predicted_topic`` and ``margin``.

        The candidates are the topics that share a word with the file. A file that shares none
        gets the most common topic. ``margin`` is the log odds against the runner-up, if any.
        """
        file_lines = skew_aware_join(
            lines, files.select(*FILE_KEYS), FILE_KEYS, "left_semi"
        )
        frequencies = materialize(term_frequencies(file_lines, FILE_KEYS))
        lifts = (
            skew_aware_join(frequencies, self.evidence, ["word"])
            .groupBy(*FILE_KEYS, "topic")
            .agg(
                expr("sum(occurrences * lift) AS lift"),
                F.sum("occurrences").alias("words"),
            )
        )
        in_vocab_count = F.max("words").over(Window.partitionBy(*FILE_KEYS))
        log_likelihood = (
            col("prior") + col("lift") + in_vocab_count * col("unused_word")
        )
        scored = skew_aware_join(lifts, self.topics, ["topic"], "left").select(
            *FILE_KEYS, col("topic").alias("best"), log_likelihood.alias("likelihood")
        )
        top_two = top_n_rows(
            scored, [desc_nulls_last("likelihood"), "best"], 2, per=FILE_KEYS
        )
        best_topics = top_two.groupBy(*FILE_KEYS).agg(
            min_by("best", "place").alias("best"),
            expr("max(likelihood) - max(if(place = 2, likelihood, NULL)) AS margin"),
        )
        predicted = coalesce("best", lit(self.topics.metrics["commonest"]))
        return files.join(best_topics, FILE_KEYS, "left").select(
            *files.columns, predicted.alias("predicted_topic"), "margin"
        )


def classify_held_out_files(lines: DataFrame) -> DataFrame:
    """Classify the files whose first ``line_id`` is divisible by five, training on the rest."""
    files = _get_topic_labels(lines)
    is_held_out = col("first_line_id") % HOLDOUT_MODULUS == 0
    model = TopicClassifier.train(lines, files.filter(~is_held_out))
    return model.predict(lines, files.filter(is_held_out).drop("first_line_id")).drop(
        "margin"
    )


def find_mislabelled_files(lines: DataFrame) -> DataFrame:
    """Return the non-blank files whose predicted topic differs from their folder's label.

    Uses two-fold cross-validation, so no file is scored by a model that was trained on it.
    A small ``margin`` indicates a low-confidence prediction, for example on a short file.
    """
    lines = lines.filter(col("line").rlike(r"\S"))
    files = _get_topic_labels(lines).drop("first_line_id")
    in_first_fold = xxhash64(*FILE_KEYS) < 0
    first_fold = files.filter(in_first_fold)
    second_fold = files.filter(~in_first_fold)
    predictions = union_all(
        TopicClassifier.train(lines, train_files).predict(lines, test_files)
        for train_files, test_files in (
            (first_fold, second_fold),
            (second_fold, first_fold),
        )
    )
    return predictions.filter(col("predicted_topic") != col("topic"))


def _get_topic_labels(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its folder name as the ``topic`` label."""
    files = lines.groupBy(*FILE_KEYS).agg(F.min("line_id").alias("first_line_id"))
    return materialize(files.withColumn("topic", base_name("folder")))


def file_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic classifier on folder labels, and return predictions for held-out files."""
    return classify_held_out_files(read_table(spark, data_dir, "text_lines"))


def misfiled_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the text files that appear to be in the wrong folder, with their predicted topic."""
    return find_mislabelled_files(read_table(spark, data_dir, "text_lines"))

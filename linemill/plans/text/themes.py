"""Topic modelling of unlabelled files with latent Dirichlet allocation (LDA)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    ln,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)

from linemill.operators.joins import skew_aware_join
from linemill.operators.ranking import top_n_rows
from linemill.operators.topics import fit_topic_model
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot, materialize, scratch_path
from linemill.runtime.session import create_local_dataframe
from linemill.sources.lines import FILE_KEYS, read_table

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A word's weight is halved at this document frequency: rare words give little co-occurrence signal.
_HALF_WEIGHT_DOC_FREQUENCY = 4


@dataclass(frozen=True)
class Themes:
    """The top words of each topic and the topic distribution of each file.

    ``words`` is ``(theme, place, word, weight)``; ``mixes`` is ``(*FILE_KEYS, theme, share)``.
    """

    words: DataFrame
    mixes: DataFrame


def discover_themes(
    lines: DataFrame,
    num_topics: int = 10,
    *,
    own_slots: int = 16_000,
    words_per_topic: int = 10,
    iterations: int = 15,
    seed: int = 1,
) -> Themes:
    """Fit a topic model to per-file word counts, ignoring case and punctuation.

    Each iteration samples files with replacement, drawing about as many as the corpus has. All
    words are included, but very common and very rare ones are down-weighted. The model size is
    still bounded: the ``own_slots`` words with the highest document frequency each get a dedicated
    feature, and the rest are hashed into at most that many shared features.
    Each file's topic distribution sums to 1; a file with no words gets a uniform distribution.
    """
    word = explode(regexp_extract_all(lower("line"), lit(_WORD_PATTERN), 0)).alias(
        "word"
    )
    frequencies = materialize(
        lines.select(*FILE_KEYS, word)
        .groupBy(*FILE_KEYS, "word")
        .agg(count("*").alias("occurrences"))
    )
    file_id = monotonically_increasing_id().cast("double")
    files = Snapshot(lines.select(*FILE_KEYS).distinct().withColumn("label", file_id))
    doc_freqs = Snapshot(frequencies.groupBy("word").agg(count("*").alias("files")))
    if not doc_freqs.count:
        empty_words = create_local_dataframe(
            lines.sparkSession, [], "theme int, place int, word string, weight double"
        )
        null_distribution = lit(None).cast("array<double>")
        return Themes(
            empty_words,
            _explode_theme_distributions(
                files.rows.withColumn("mix", null_distribution), num_topics
            ),
        )

    num_features = min(doc_freqs.count, 2 * own_slots)
    vocabulary = Snapshot(
        _build_vocabulary(doc_freqs.rows, files.count, own_slots, num_features)
    )
    weighted = skew_aware_join(
        skew_aware_join(frequencies, vocabulary, ["word"]), files, FILE_KEYS
    )
    vectors = _build_sparse_vectors(weighted, num_features)
    model = fit_topic_model(
        vectors,
        num_topics,
        num_features,
        iterations=iterations,
        mix_prior=0.5,
        term_prior=0.5,
        seed=seed,
    )

    feature_names = vocabulary.rows.groupBy("slot").agg(
        expr("max(struct(files, word)).word AS word")
    )
    top_terms = create_local_dataframe(
        lines.sparkSession,
        model.leading_terms(words_per_topic),
        "theme int, place int, slot int, weight double",
    )
    words = top_terms.join(feature_names, "slot").select(
        "theme", "place", "word", "weight"
    )
    distributions = files.rows.join(model.mixes(vectors), "label", "left")
    return Themes(words, _explode_theme_distributions(distributions, num_topics))


def _build_vocabulary(
    doc_freqs: DataFrame, file_count: int, own_slots: int, num_features: int
) -> DataFrame:
    """Add each word's feature index (``slot``) and its ``weight``, which is never zero."""
    doc_freq = col("files")
    top_words = top_n_rows(doc_freqs, [doc_freq.desc(), "word"], own_slots).select(
        "word", "place"
    )
    hashed_index = own_slots + pmod(
        F.hash("word"), lit(max(num_features - own_slots, 1))
    )
    weight = (
        ln((file_count + 1) / doc_freq)
        * doc_freq
        / (doc_freq + _HALF_WEIGHT_DOC_FREQUENCY)
    )
    return doc_freqs.join(top_words, "word", "left").select(
        "word",
        doc_freq,
        coalesce(col("place") - 1, hashed_index).alias("slot"),
        weight.alias("weight"),
    )


def _build_sparse_vectors(weighted: DataFrame, num_features: int) -> DataFrame:
    """Build one sparse vector per file ``label``, passed to MLlib as LIBSVM to bypass Python."""
    spark = weighted.sparkSession
    entries = sort_array(collect_list(struct("slot", "amount")))
    formatted = transform(
        entries, lambda entry: concat_ws(":", entry.slot + 1, entry.amount)
    )
    rows = (
        weighted.groupBy("label", "slot")
        .agg(expr("sum(occurrences * weight) AS amount"))
        .repartition(settings.get_shuffle_partitions(spark), "label")
        .groupBy("label")
        .agg(concat_ws(" ", "label", formatted).alias("row"))
    )
    path = scratch_path(spark, "vectors")
    rows.select("row").write.text(path)
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)


def _explode_theme_distributions(
    distributions: DataFrame, num_topics: int
) -> DataFrame:
    distribution = coalesce("mix", array_repeat(lit(1 / num_topics), num_topics))
    return distributions.select(
        *FILE_KEYS, posexplode(distribution).alias("theme", "share")
    )


def corpus_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model, and return each file's topic distribution with each topic's top words."""
    themes = discover_themes(read_table(spark, data_dir, "text_lines"))
    top_words = sort_array(collect_list(struct("place", "word")))["word"]
    labels = themes.words.groupBy("theme").agg(
        array_join(top_words, " ").alias("leading_words")
    )
    # Safe to broadcast: there is one label per topic, regardless of corpus size.
    return themes.mixes.join(broadcast(labels), "theme", "left").select(
        *FILE_KEYS, "theme", "share", "leading_words"
    )

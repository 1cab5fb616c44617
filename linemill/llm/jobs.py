"""Parquet-to-Parquet jobs that expose the corpus operators through ``python -m linemill.llm``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linemill.jobs.registry import job
from linemill.llm import quality
from linemill.llm.exact_dedup import drop_exact_duplicates
from linemill.llm.jaccard_join import JaccardJoin
from linemill.llm.mixing import Mix, weights_by_name
from linemill.llm.multiset_hash import MultisetHash, to_hex
from linemill.llm.pii import fit_pii_model, redact_pii
from linemill.llm.pii_examples import generate_synthetic_examples
from linemill.llm.repeats import remove_repeats
from linemill.llm.sentence_pieces import SentencePieces
from linemill.llm.token_files import TokenFiles
from linemill.llm.url_filter import filter_allowed_pages
from linemill.runtime import filesystem
from linemill.sources.layouts import Field, SplitLayout
from linemill.sources.records import read_records
from linemill.sources.tables import write_table

_URL_RULE_LAYOUT = SplitLayout([Field("verdict", 1), Field("rule", 2)])


@job
def corpus_filter_urls(
    spark: SparkSession, pages: str, rules: str, output: str, *, default: str = "allow"
) -> DataFrame:
    """Filter pages by URL using a text file of rules such as ``block example.org/ads/``."""
    url_rules = read_records(spark, rules, _URL_RULE_LAYOUT)
    return write_table(
        filter_allowed_pages(spark.read.parquet(pages), url_rules, default), output
    )


@job
def corpus_filter_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    output: str,
    *,
    threshold: float = quality.QUALITY_THRESHOLD,
) -> DataFrame:
    """Filter documents with a quality model trained on labels, and save it to ``_model.json``."""
    docs = spark.read.parquet(documents)
    model = quality.fit_quality_model(docs, spark.read.parquet(labels))
    filtered_docs = write_table(
        quality.filter_by_quality(docs, model, threshold), output
    )
    filesystem.write_note(spark, f"{output}/_model.json", model.to_json())
    return filtered_docs


@job
def corpus_drop_copies(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case."""
    return write_table(drop_exact_duplicates(spark.read.parquet(documents)), output)


@job
def corpus_drop_near_copies(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    width: int = 5,
    percent: int = 75,
) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on word shingle similarity."""
    join = JaccardJoin(spark.read.parquet(documents), width, percent)
    return write_table(join.representatives(), output)


@job
def corpus_cut_repeats(
    spark: SparkSession, documents: str, output: str, *, min_bytes: int = 200
) -> DataFrame:
    """Write each document's repeated spans and the bytes that remain after removing them."""
    return write_table(remove_repeats(spark.read.parquet(documents), min_bytes), output)


@job
def corpus_redact(spark: SparkSession, documents: str, output: str) -> DataFrame:
    """Redact PII in each document by replacing it with its entity type."""
    docs = spark.read.parquet(documents)
    model = fit_pii_model(generate_synthetic_examples(docs))
    return write_table(docs.withColumn("text", redact_pii(col("text"), model)), output)


@job
def corpus_fingerprints(
    spark: SparkSession, documents: str, output: str, *, lanes: int = 64
) -> DataFrame:
    """Write a fingerprint for each document that is independent of paragraph order."""
    fingerprint = to_hex(MultisetHash(lanes).of(col("text"))).alias("fingerprint")
    return write_table(
        spark.read.parquet(documents).select("doc_id", fingerprint), output
    )


@job
def corpus_mix(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    weights: Sequence[str],
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match target weights given as ``source=weight``."""
    pairs = (entry.rpartition("=") for entry in weights)
    weighting = weights_by_name({source: float(weight) for source, _, weight in pairs})
    mix = Mix(weighting, max_epochs, budget_share, seed)
    return write_table(mix.apply(spark.read.parquet(documents)), output)


@job
def corpus_encode_pieces(
    spark: SparkSession, documents: str, output: str, *, model: str, threads: int = 2
) -> DataFrame:
    """Encode documents with a SentencePiece model file; write token ids and validation results."""
    encoded = SentencePieces(model, threads).encode_verified(
        spark.read.parquet(documents)
    )
    return write_table(encoded, output)


@job
def corpus_token_files(
    spark: SparkSession, documents: str, output: str, *, tokenizer: str, end_id: int = 0
) -> DataFrame:
    """Tokenize all documents into a new directory of token files, using a tokenizer JSON file."""
    files = TokenFiles(spark, output)
    files.write(spark.read.parquet(documents), tokenizer, end_id)
    return files.index()

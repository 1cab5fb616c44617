"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage is a function ``(spark, docs, data_dir)``. Its result is materialized as Parquet and read
back as the next stage's input, so losing an executor recomputes at most part of one stage. All
stages except the last preserve the input columns. See the docstring of each stage's operator for
how it handles nulls, empty texts, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from linemill.llm.corpus import read_corpus, releasing_shuffles
from linemill.llm.exact_dedup import drop_exact_duplicates
from linemill.llm.jaccard_join import JaccardJoin
from linemill.llm.mixing import STANDARD_MIX
from linemill.llm.quality import corpus_quality_model, filter_by_quality
from linemill.llm.sentence_pieces import encode_documents
from linemill.runtime.scratch import clear_scratch, materialize
from linemill.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the labels in ``data_dir``."""
    return filter_by_quality(docs, corpus_quality_model(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.75 over five-word shingles.
    """
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight."""
    return STANDARD_MIX.apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, with parity and round-trip checks."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the materialized result."""
    docs = read_corpus(spark, data_dir)
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the table of token ids")
    args = parser.parse_args()
    spark = build_session("corpus_pipeline")
    try:
        run(spark, args.data_dir).write.parquet(args.output)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()

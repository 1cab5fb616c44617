"""Exact deduplication using counting quotient filters.

Each partition counts short fingerprints of its texts in one filter per shard of the fingerprint
space. Only the filters are shuffled and merged. Texts whose fingerprint occurs more than once
are then compared byte for byte; all others are known to be unique.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    conv,
    count,
    left,
    lit,
    sha2,
    shiftright,
)

from linemill.llm.batches import flatten_bytes, run_starts
from linemill.llm.corpus import (
    ascii_lower,
    read_corpus,
    releasing_shuffles,
    row_key,
    replicate_rows,
    text_or_empty,
)
from linemill.llm.quotient_filter import QuotientFilter
from linemill.operators.joins import skew_aware_join
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot

_MAX_FINGERPRINT_BITS = 60
_FINGERPRINTS_PER_SHARD = 1_000_000
_MERGE_BATCH_SIZE = 4 * 2**20


def find_exact_duplicates(docs: DataFrame, extra_bits: int = 12) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are byte-identical after ASCII lowercasing; null is treated as
    empty. Each group keeps the row with the largest id, with null ids ranked lowest. Rows with
    the same id and text all count towards the group size and get the same ``kept`` flag. Empty
    input returns no rows.

    About one in ``2 ** extra_bits`` unique texts is a false positive that costs an extra
    comparison. The result is always exact.
    """
    return _flag_duplicates(docs, extra_bits).select(
        col("key.id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, extra_bits: int = 12) -> DataFrame:
    """Return exactly one kept row per :func:`find_exact_duplicates` group, with all columns."""
    kept_by_digest = (
        _flag_duplicates(docs, extra_bits).filter("kept").groupBy("text_sha256")
    )
    copy_counts = kept_by_digest.agg(F.max("key").alias("key"), lit(1).alias("copies"))
    return replicate_rows(docs, copy_counts, row_key())


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, num_shards: int
) -> DataFrame:
    """Return the ``fingerprint`` values, all below ``2 ** bits``, that occur more than once."""
    low_bits = max(bits - (num_shards - 1).bit_length(), 0)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in _batch_fingerprints(batches):
            distinct, counts = np.unique(values, return_counts=True)
            shard_ids, low = np.divmod(distinct, 1 << low_bits)
            starts = run_starts(shard_ids)
            filters = [
                QuotientFilter.build(
                    low[start:stop], counts[start:stop], low_bits
                ).to_bytes()
                for start, stop in pairwise([*starts, len(low)])
            ]
            yield pa.record_batch({"shard": shard_ids[starts], "filter": filters})

    def merge_filters(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filters, buffered_bytes = [], 0
        for data in (value.as_py() for batch in batches for value in batch["filter"]):
            filters.append(QuotientFilter.from_bytes(data))
            buffered_bytes += len(data)
            if buffered_bytes > _MERGE_BATCH_SIZE:
                filters = [QuotientFilter.merge(filters)]
                buffered_bytes = 0
        low, counts = QuotientFilter.merge(filters).entries()
        yield pa.record_batch(
            {"fingerprint": key[0].as_py() << low_bits | low[counts > 1]}
        )

    filters = fingerprints.select("fingerprint").mapInArrow(
        build_filters, "shard bigint, filter binary"
    )
    return filters.groupBy("shard").applyInArrow(merge_filters, "fingerprint bigint")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document in the corpus to the one kept from its exact-duplicate group."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def _flag_duplicates(docs: DataFrame, extra_bits: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    with releasing_shuffles(spark):
        digest = arrow_udf(_lowercase_digests, "string")("text")
        digests = Snapshot(texts.select("key", digest.alias("text_sha256")))
        bits = min(
            max(digests.count.bit_length() + extra_bits, 1), _MAX_FINGERPRINT_BITS
        )
        digest_prefix = conv(
            left("text_sha256", lit(_MAX_FINGERPRINT_BITS // 4)), 16, 10
        )
        fingerprint = shiftright(
            digest_prefix.cast("bigint"), _MAX_FINGERPRINT_BITS - bits
        )
        rows = digests.rows.withColumn("fingerprint", fingerprint)

        num_shards = max(
            settings.get_shuffle_partitions(spark),
            digests.count // _FINGERPRINTS_PER_SHARD,
        )
        duplicates = Snapshot(find_duplicate_fingerprints(rows, bits, num_shards))
        candidate_keys = skew_aware_join(
            rows, duplicates, ["fingerprint"], "left_semi"
        ).select("key")
        candidates = skew_aware_join(
            texts, Snapshot(candidate_keys.distinct()), ["key"], "left_semi"
        )
        groups = Snapshot(_group_identical_texts(candidates))
    return (
        skew_aware_join(digests.rows, groups, ["text_sha256"], "left")
        .withColumn("keep_id", coalesce("keep_id", "key.id"))
        .withColumn("kept", col("keep_id").eqNullSafe(col("key.id")))
        .fillna(1, "group_size")
    )


def _group_identical_texts(texts: DataFrame) -> DataFrame:
    """Group by ASCII-lowercased text. Map-side aggregation shuffles each text once per task."""
    return (
        texts.groupBy(ascii_lower(col("text")).alias("folded"))
        .agg(F.max("key.id").alias("keep_id"), count("*").alias("group_size"))
        .select(sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def _lowercase_digests(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    digests = [
        hashlib.sha256(data[start:stop]).hexdigest()
        for start, stop in pairwise(offsets)
    ]
    return pa.array(digests, pa.string())


def _batch_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints, split into multiple arrays if the partition is large."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy())
        size += len(batch)
        if size >= _FINGERPRINTS_PER_SHARD:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)

"""Exact substring deduplication of long passages using run-length indexes.

The corpus is too large to index in one task, so texts are segmented such that identical windows
share an anchor. Segments whose anchor occurs only once cannot repeat and are pruned. The rest are
deduplicated with a count and grouped by anchor into blocks. Each block gets a run-length
Burrows-Wheeler index, whose matching statistics identify the repeated bytes. Skewed anchors, with
too many distinct segments for one block, are split by re-segmenting with longer anchors.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from linemill.llm.anchors import MAX_WINDOW_BYTES, MIN_ANCHOR_BYTES, segment_by_anchor
from linemill.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    ranges,
    slice_batches,
    rebatch_by_group,
)
from linemill.llm.corpus import (
    ROW_KEY_TYPE,
    read_corpus,
    releasing_shuffles,
    row_key,
    text_or_empty,
)
from linemill.llm.run_length_index import RunLengthIndex
from linemill.operators.columns import union_all
from linemill.operators.joins import skew_aware_join
from linemill.runtime import settings
from linemill.runtime.scratch import Snapshot

_SLICE_BYTES = 2**20
_BLOCK_BYTES = 250_000
_SEGMENT_BATCH_SIZE = 4096
_SEGMENT_SCHEMA = (
    f"key {ROW_KEY_TYPE}, start bigint, anchor bigint, bytes binary, copies bigint"
)
_CLEANED_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, anchor_segments: int = 1000
) -> DataFrame:
    """Remove repeated passages from each document.

    Returns ``doc_id``, ``n_bytes``, the removed byte ``spans`` and the ``kept`` bytes per row.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere
    in the input, including in the same document. All occurrences are removed, so duplicate rows
    lose all their text unless it is shorter than ``min_bytes``. Spans are maximal and may end
    inside a multi-byte character. Null text is treated as empty, ids may be null or duplicated,
    and empty input returns no rows.

    Anchors with more than ``anchor_segments`` distinct segments are split, which does not affect
    the result.
    """
    if not MIN_ANCHOR_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must lie from {MIN_ANCHOR_BYTES} to {MAX_WINDOW_BYTES}"
        )
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    anchor_lengths = [
        max(MIN_ANCHOR_BYTES, round(min_bytes * ratio)) for ratio in (0.32, 0.8, 1)
    ]
    with releasing_shuffles(docs.sparkSession):
        unique_segments = Snapshot(
            _find_unique_segments(texts, min_bytes, anchor_lengths[0])
        )
        strings = texts.join(unique_segments.rows, "key", "left").withColumn(
            "copies", lit(1).cast("bigint")
        )
        repeated_spans = _find_repeated_spans(
            strings, min_bytes, anchor_lengths, anchor_segments
        )
        unique_segments.discard()
    return texts.join(repeated_spans.rows, "key", "left").mapInArrow(
        _remove_spans, _CLEANED_SCHEMA
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of repeated text per document, with a checksum of the remaining bytes."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _find_unique_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return per-text start offsets of segments whose anchor occurs once. No text is shuffled."""
    schema = "anchor bigint, occurrences int, id bigint, content bigint, start int"
    return (
        texts.mapInArrow(partial(_list_anchors, window, anchor_bytes), schema)
        .groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            *(F.max(name).alias(name) for name in ("id", "content", "start")),
        )
        .filter("occurrences = 1")
        .repartition("id", "content")
        .groupBy("id", "content")
        .agg(collect_list("start").alias("lone"))
        .select(struct("id", "content").alias("key"), "lone")
    )


def _find_repeated_spans(
    strings: DataFrame, window: int, anchor_lengths: Sequence[int], anchor_segments: int
) -> Snapshot:
    """Find repeated spans in ``(key, bytes, copies, lone)`` rows and return ``(key, marks)``.

    The last anchor length equals the window, where each anchor has very few distinct segments.
    """
    anchor_bytes, *remaining_lengths = anchor_lengths
    segments = Snapshot(
        strings.mapInArrow(
            partial(_split_segments, window, anchor_bytes), _SEGMENT_SCHEMA
        )
    )
    segment_counts = segments.rows.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    distinct_segments = Snapshot(segment_counts)
    segments_to_index = distinct_segments.rows.withColumn("key", _segment_key())
    span_dfs = []
    if remaining_lengths:
        anchor_counts = segments_to_index.groupBy("anchor").count()
        skewed_anchors = Snapshot(
            anchor_counts.filter(col("count") > anchor_segments).drop("count")
        )
        if skewed_anchors.count:
            skewed_segments = skew_aware_join(
                segments_to_index, skewed_anchors, ["anchor"], "left_semi"
            )
            skewed_segments = skewed_segments.withColumn(
                "lone", lit(None).cast("array<int>")
            )
            skewed_spans = _find_repeated_spans(
                skewed_segments, window, remaining_lengths, anchor_segments
            )
            span_dfs.append(skewed_spans.rows.select("key", inline("marks")))
            segments_to_index = skew_aware_join(
                segments_to_index, skewed_anchors, ["anchor"], "left_anti"
            )
    span_dfs.append(
        segments_to_index.repartition(
            settings.get_shuffle_partitions(strings.sparkSession), "anchor"
        )
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_long_matches, window),
            f"key {ROW_KEY_TYPE}, begin int, end int",
        )
    )
    segment_spans = Snapshot(union_all(span_dfs).withColumnRenamed("key", "segment"))
    distinct_segments.discard()

    segment_offsets = segments.rows.select(
        "key", "start", _segment_key().alias("segment")
    )
    absolute_span = expr(
        "named_struct('begin', int(start + begin), 'end', int(start + end))"
    )
    joined_spans = skew_aware_join(segment_offsets, segment_spans, ["segment"])
    repeated_spans = Snapshot(
        joined_spans.groupBy("key").agg(collect_set(absolute_span).alias("marks"))
    )
    segments.discard()
    segment_spans.discard()
    return repeated_spans


def _segment_key() -> Column:
    return struct(col("anchor").alias("id"), xxhash64("bytes").alias("content"))


def _list_anchors(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        segments = segment_by_anchor(
            *flatten_bytes(batch["bytes"]), window, anchor_bytes
        )
        keys = batch["key"].take(segments.rows)
        yield pa.record_batch(
            {
                "anchor": segments.anchors,
                "occurrences": segments.recurring.astype(np.int32) + 1,
                "id": keys.field("id"),
                "content": keys.field("content"),
                "start": segments.starts.astype(np.int32),
            }
        )


def _split_segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        segments = segment_by_anchor(data, offsets, window, anchor_bytes)
        positions = offsets[segments.rows] + segments.starts
        pruned_positions = (
            offsets[_parent_indices(batch["lone"])] + batch["lone"].flatten().to_numpy()
        )
        candidate_indices = np.flatnonzero(
            ~np.isin(positions, pruned_positions, kind="table")
        )
        for start in range(0, len(candidate_indices), _SEGMENT_BATCH_SIZE):
            indices = candidate_indices[start : start + _SEGMENT_BATCH_SIZE]
            row_indices = segments.rows[indices]
            lengths = segments.lengths[indices]
            content = data[ranges(positions[indices], lengths)]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "start": segments.starts[indices],
                    "anchor": segments.anchors[indices],
                    "bytes": binary_array(content, lengths_to_offsets(lengths)),
                    "copies": batch["copies"].take(row_indices),
                }
            )


def _find_long_matches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_group(batches, "anchor", "bytes", _BLOCK_BYTES):
        data, offsets = flatten_bytes(block["bytes"])
        match_lengths = RunLengthIndex(
            data, offsets, block["copies"].to_numpy()
        ).matching_statistics()
        positions = np.flatnonzero(match_lengths >= window)
        row_indices, begins, ends = _merge_spans(
            offsets, positions, positions + match_lengths[positions]
        )
        yield pa.record_batch(
            {
                "key": block["key"].take(row_indices),
                "begin": (begins - offsets[row_indices]).astype(np.int32),
                "end": (ends - offsets[row_indices]).astype(np.int32),
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bytes", _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        raw_spans, base_offsets = (
            batch["marks"].flatten(),
            offsets[_parent_indices(batch["marks"])],
        )
        begins, ends = (
            base_offsets + raw_spans.field(name).to_numpy() for name in ("begin", "end")
        )
        order = np.argsort(begins)
        row_indices, begins, ends = _merge_spans(offsets, begins[order], ends[order])

        boundaries = np.concatenate(
            [[0], np.column_stack([begins, ends]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        span_offsets = np.searchsorted(begins, offsets)
        output_offsets = offsets - lengths_to_offsets(ends - begins)[span_offsets]
        spans = [begins - offsets[row_indices], ends - offsets[row_indices]]
        spans = pa.StructArray.from_arrays(spans, ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("id"),
                "n_bytes": np.diff(offsets),
                "spans": list_array(spans, span_offsets),
                "kept": binary_array(data[keep_mask], output_offsets),
            }
        )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each list element."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _merge_spans(
    offsets: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent sorted spans per row into ``(row_indices, begins, ends)``."""
    row_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(begins, offsets))
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(begins), bool)
    is_new_span[1:] = (begins[1:] > max_ends[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return (
        row_indices[is_new_span],
        begins[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
    )

"""Assign texts to cells (candidate blocks) so that any two similar texts share at least one.

This uses prefix filtering over a global shingle order, rarest first. If two texts are similar,
each has at least the required fraction of its shingles at or after their first shared shingle. A
text is therefore assigned only to the cells of its prefix shingles, which excludes boilerplate,
and a mostly unique text is assigned to none. A shingle's cell id is the lowest id of the texts
containing it, so the many shingles of a near-duplicate group map to only a few cells.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from linemill.llm.batches import (
    binary_array,
    lengths_to_offsets,
    run_starts,
    mix64,
    slice_batches,
    stable_argsort,
)
from linemill.llm.shingles import shingle_sets
from linemill.runtime import settings

_BUCKET_SHINGLES = 1_000_000
_POSTINGS_BATCH_SIZE = 4 * 2**20
_MAX_FREQUENT_TOKENS = 2**20
_SAMPLED_TEXTS_PER_FREQUENT_TOKEN = 25
_FREQUENT_TOKEN_CLASS = 64
_BUCKETS_PER_PART = 2


def assign_cells(
    texts: DataFrame, shingle_count: int, width: int, percent: int
) -> DataFrame:
    """Return ``(cell, text_id, size, reach)`` for distinct ``(text_id, text, size)`` rows.

    ``reach`` is an upper bound on the text's overlap with any text whose first shared cell is
    this one. ``shingle_count`` is the sum of ``size`` over ``texts``.
    """
    num_tasks = settings.get_shuffle_partitions(texts.sparkSession)
    num_buckets = num_tasks * max(
        1, math.ceil(shingle_count / _BUCKET_SHINGLES / num_tasks)
    )
    num_partitions = max(num_tasks, num_buckets // _BUCKETS_PER_PART)
    frequent = _estimate_frequent_tokens(texts, width)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _POSTINGS_BATCH_SIZE):
            yield _build_postings(batch, width, num_buckets, frequent)

    def find_shared(postings: pa.Table) -> pa.Table:
        return _find_shared_shingles(postings, num_partitions, frequent)

    shared = (
        texts.select("text_id", "text")
        .mapInArrow(emit_postings, "bucket int, tokens binary, holders binary")
        .repartitionById(num_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            find_shared, "part int, holders binary, frequencies binary, cells binary"
        )
    )
    sizes = texts.selectExpr(
        f"int(pmod(text_id, {num_partitions})) AS part", "text_id", "size"
    )
    shared, sizes = (
        df.repartition(num_partitions, "part").groupBy("part") for df in (shared, sizes)
    )
    return shared.cogroup(sizes).applyInArrow(
        partial(_prefix_cells, percent),
        "cell bigint, text_id bigint, size bigint, reach bigint",
    )


@dataclass(frozen=True)
class _FrequentTokens:
    """Sorted ``tokens`` that would skew a bucket, with their frequency classes and cells."""

    tokens: np.ndarray
    frequencies: np.ndarray
    cells: np.ndarray

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of frequent tokens in ``tokens`` and their indices in this table."""
        indices = np.searchsorted(self.tokens, tokens)
        in_bounds = np.flatnonzero(indices < len(self.tokens))
        positions = in_bounds[self.tokens[indices[in_bounds]] == tokens[in_bounds]]
        return positions, indices[positions]


def _estimate_frequent_tokens(texts: DataFrame, width: int) -> _FrequentTokens:
    """Estimate the most frequent tokens from a sample, up to about a million tokens (16 MB).

    These come last in the global order, sorted by estimated frequency. Any order gives exact
    results, so sampling affects only how the work is distributed.
    """

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _POSTINGS_BATCH_SIZE):
            shingles, sizes = shingle_sets(batch["text"], width)
            text_ids = np.repeat(batch["text_id"].to_numpy(), sizes)
            yield pa.record_batch(
                {"token": _tokens(shingles).astype(np.int64), "holder": text_ids}
            )

    min_hot_rows = settings.get_min_hot_rows(texts.sparkSession)
    fraction = min(1.0, _SAMPLED_TEXTS_PER_FREQUENT_TOKEN / min_hot_rows)
    frequent = (
        texts.select("text_id", "text")
        .sample(fraction, seed=0)
        .mapInArrow(explode_tokens, "token bigint, holder bigint")
        .groupBy("token")
        .agg(count("*").alias("texts"), F.min("holder").alias("cell"))
        .filter(col("texts") > min_hot_rows * fraction)
        .orderBy(desc("texts"), "token")
        .limit(_MAX_FREQUENT_TOKENS)
        .toArrow()
        .sort_by("token")
    )
    tokens, counts, cells = (column.to_numpy() for column in frequent.columns)
    return _FrequentTokens(
        tokens.astype(np.uint32), _FREQUENT_TOKEN_CLASS + np.frexp(counts)[1], cells
    )


def _tokens(shingles: np.ndarray) -> np.ndarray:
    """Truncate hashes to 32 bits. A collision in a bucket only inflates a shingle's frequency."""
    return shingles.astype(np.uint32)


def _build_postings(
    batch: pa.RecordBatch, width: int, num_buckets: int, frequent: _FrequentTokens
) -> pa.RecordBatch:
    """Build one packed row of postings per bucket.

    Frequent tokens do not need counting, so they are bucketed by text id to avoid skew.
    """
    shingles, sizes = shingle_sets(batch["text"], width)
    tokens = _tokens(shingles)
    text_ids = np.repeat(batch["text_id"].to_numpy(), sizes)
    bucket_hashes = shingles >> 32
    frequent_positions, _ = frequent.find(tokens)
    bucket_hashes[frequent_positions] = mix64(
        text_ids[frequent_positions].view(np.uint64)
    )
    return _packed(
        "bucket", bucket_hashes % num_buckets, tokens=tokens, holders=text_ids
    )


def _packed(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per key, with each column's values packed into a binary field."""
    order = stable_argsort(keys)
    starts = run_starts(keys[order])
    offsets = np.append(starts, len(order))
    values = {
        name: binary_array(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch({key_name: keys[order[starts]].astype(np.int32), **values})


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _find_shared_shingles(
    postings: pa.Table, num_partitions: int, frequent: _FrequentTokens
) -> pa.Table:
    """Return frequency classes and cells of a bucket's shared shingles, packed by text partition."""
    tokens = _unpack_column(postings["tokens"], np.uint32)
    order = stable_argsort(tokens)
    tokens = tokens[order]
    text_ids = _unpack_column(postings["holders"], np.int64)[order]
    starts = run_starts(tokens)
    counts = np.diff(starts, append=len(order))
    # Shingles in exactly two texts get their own class, so a chance match with a third text
    # does not add a cell to a duplicate pair.
    frequencies = np.frexp(counts - 1)[1]
    cells = np.minimum.reduceat(text_ids, starts)
    positions, indices = frequent.find(tokens[starts])
    frequencies[positions], cells[positions] = (
        frequent.frequencies[indices],
        frequent.cells[indices],
    )
    is_shared = frequencies > 0
    text_ids = text_ids[np.repeat(is_shared, counts)]
    batch = _packed(
        "part",
        text_ids % num_partitions,
        holders=text_ids,
        frequencies=np.repeat(
            frequencies[is_shared].astype(np.uint8), counts[is_shared]
        ),
        cells=np.repeat(cells[is_shared], counts[is_shared]),
    )
    return pa.table(batch)


def _prefix_cells(percent: int, shared: pa.Table, texts: pa.Table) -> pa.Table:
    """Return the cells of the prefix shingles for each text in one partition.

    A shingle is in the prefix if at least ``percent`` of the text's shingles sort at or after it.
    """
    texts = texts.sort_by("text_id")
    ids = texts["text_id"].to_numpy()
    sizes = texts["size"].to_numpy()
    text_idx = np.searchsorted(ids, _unpack_column(shared["holders"], np.int64))
    shared_counts = np.bincount(text_idx, minlength=len(ids))
    shared_counts[100 * shared_counts < percent * sizes] = 0
    is_candidate = shared_counts[text_idx] > 0
    text_idx = text_idx[is_candidate]
    cells = _unpack_column(shared["cells"], np.int64)[is_candidate]
    order = np.lexsort(
        (cells, _unpack_column(shared["frequencies"], np.uint8)[is_candidate], text_idx)
    )
    text_idx, cells = text_idx[order], cells[order]
    max_overlap = lengths_to_offsets(shared_counts)[text_idx + 1] - np.arange(
        len(text_idx)
    )
    rows = pa.table(
        {
            "cell": cells,
            "text_id": ids[text_idx],
            "size": sizes[text_idx],
            "reach": max_overlap,
        }
    )
    prefix_rows = rows.filter(100 * max_overlap >= percent * sizes[text_idx])
    grouped = prefix_rows.group_by(["cell", "text_id", "size"], use_threads=False)
    return grouped.aggregate([("reach", "max")]).rename_columns({"reach_max": "reach"})

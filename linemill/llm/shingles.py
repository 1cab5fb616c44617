"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linemill.llm.batches import (
    GOLDEN_GAMMA,
    chain,
    eight_byte_windows,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
    mix64,
    slice_bounds,
)

_HASH_BATCH_SIZE = 2**19


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the count per text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    shingles = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for start, stop in slice_bounds(texts, _HASH_BATCH_SIZE):
        distinct, counts = _deduplicate_per_text(
            *_hash_shingles(*_words(texts[start:stop]), width)
        )
        shingles.append(distinct)
        sizes.append(counts)
    return np.concatenate(shingles), np.concatenate(sizes)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    lowercased = pc.ascii_lower(texts).cast(pa.string()).fill_null("")
    data, offsets = flatten_bytes(pc.binary_join_element_wise(lowercased, "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    block_counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, block_counts) + 8 * ranges(0, block_counts)
    remaining = (np.repeat(ends, block_counts) - block_starts).astype(np.uint64)
    word_bytes = eight_byte_windows(data)[block_starts] << 64 - 8 * np.minimum(
        remaining, 8
    )
    hashes = np.add.reduceat(
        mix64(word_bytes + remaining * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts)[:-1],
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def _hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text counts, zero-padding short texts to one full shingle."""
    offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = word_hashes
    hashes = padded
    for shift in range(1, width):
        hashes = chain(hashes[:-1], padded[shift:])
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return hashes[ranges(offsets[:-1], shingle_counts)], shingle_counts


def _deduplicate_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(counts)
    for segment in np.split(values, offsets[1:-1]):
        segment.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])

"""Helpers for processing Arrow batches in bounded-size slices within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_ROW_BYTES = 64


def slice_bounds(values: pa.Array, max_bytes: int) -> list[tuple[int, int]]:
    """Return consecutive row ranges of at most ``max_bytes``, not counting each first value."""
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return list(
        pairwise([*run_starts(np.cumsum(sizes) // max_bytes).tolist(), len(values)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``max_bytes`` in ``column``."""
    for batch in batches:
        for start, stop in slice_bounds(batch[column], max_bytes):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer ``key`` so that no group spans batches.

    Each output batch has at most ``max_bytes`` in ``column``, unless it is a single group.
    The caller must bound the group size.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        group_starts = run_starts(combined[key].to_numpy())
        sizes = pc.binary_length(combined[column]).to_numpy() + 1
        byte_offsets = lengths_to_offsets(sizes)[np.append(group_starts, len(combined))]
        group = 0
        while group < len(group_starts):
            end_group = (
                np.searchsorted(byte_offsets, byte_offsets[group] + max_bytes, "right")
                - 1
            )
            next_group = max(end_group, group + 1)
            if next_group < len(group_starts):
                yield combined[group_starts[group] : group_starts[next_group]]
            else:
                pending = [combined[group_starts[group] :]]
            group = next_group
    yield from pending


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, treating nulls as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array split at the element ``offsets``, without copying ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit keys, packing key and index into one integer for speed."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def eight_byte_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two already mixed hashes into the hash of the ordered pair."""
    return (first ^ first >> 29) * GOLDEN_GAMMA + second

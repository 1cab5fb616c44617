"""Split texts into overlapping segments using minimizers (Roberts et al., 2004).

A window's anchor (minimizer) is its fixed-length substring with the smallest hash. It depends
only on the window's bytes, so identical windows have the same anchor regardless of position.
Consecutive windows with the same anchor form one segment.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from linemill.llm.batches import chain, eight_byte_windows, ranges, run_starts, mix64

MIN_ANCHOR_BYTES = 8
MAX_WINDOW_BYTES = 2**15

_CHUNK_BYTES = 2**15
_POSITION_MASK = np.uint64(_CHUNK_BYTES + MAX_WINDOW_BYTES - 1)


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's source row, offset in the text, length and anchor hash.

    ``recurring`` flags segments whose anchor occurs more than once, so they may contain
    internal repeats.
    """

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    recurring: np.ndarray


def segment_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> Segments:
    """Split texts into segments shorter than two windows, with each window in exactly one."""
    changes, positions, anchors = _find_anchor_changes(data, window_bytes, anchor_bytes)
    limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([changes[run_starts(anchors)], offsets, limits]))
    rows = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    segment_counts = np.where(
        bounds[:-1] < limits[rows], -(-np.diff(bounds) // window_bytes), 0
    )

    rows = np.repeat(rows, segment_counts)
    first_window = np.repeat(bounds[:-1], segment_counts) + window_bytes * ranges(
        0, segment_counts
    )
    last_window = (
        np.minimum(first_window + window_bytes, np.repeat(bounds[1:], segment_counts))
        - 1
    )
    first_change, last_change = (
        np.searchsorted(changes, [first_window, last_window], "right") - 1
    )
    return Segments(
        rows=rows,
        starts=first_window - offsets[rows],
        lengths=last_window - first_window + window_bytes,
        anchors=anchors[first_change],
        recurring=positions[first_change] != positions[last_change],
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    """Return the window offsets where the anchor changes, with its new position and hash."""
    results = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - window_bytes + 1, _CHUNK_BYTES):
        chunk = data[base : base + _CHUNK_BYTES + window_bytes - 1]
        ngram_hashes = mix64(
            eight_byte_windows(chunk)[: len(chunk) - MIN_ANCHOR_BYTES + 1]
        )
        hashes = _sliding_reduce(
            ngram_hashes, anchor_bytes - MIN_ANCHOR_BYTES, MIN_ANCHOR_BYTES, chain
        )
        keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_reduce(keys, window_bytes - anchor_bytes, 1, np.minimum)
        changes = run_starts(min_keys)
        positions = (min_keys[changes] & _POSITION_MASK).view(np.int64)
        results.append(
            np.stack(
                [base + changes, base + positions, hashes[positions].view(np.int64)]
            )
        )
    return np.concatenate(results, axis=1)


def _sliding_reduce(
    values: np.ndarray, extend_by: int, span: int, combine: Callable
) -> np.ndarray:
    """Extend each value's window by ``extend_by`` positions, at most doubling ``span`` per step."""
    while extend_by:
        step = min(span, extend_by)
        values = combine(values[:-step], values[step:])
        span, extend_by = span + step, extend_by - step
    return values

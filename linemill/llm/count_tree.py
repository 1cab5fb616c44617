"""An R-tree over count vectors for exact set similarity search (Zhang, Li, Wang et al., 2017).

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima. Computed against the upper
corner of a bounding box, the same sum bounds the overlap with every set in the box, which allows
whole subtrees to be pruned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linemill.llm.batches import lengths_to_offsets, ranges

_FAN_OUT = 8
_FEWEST_GROUPS, _MOST_GROUPS = 16, 4096


class CountVectorTree:
    """Index for finding sets whose Jaccard similarity to a probe set is at least ``percent``.

    ``tokens`` concatenates the sorted hashes of each non-empty set, and ``sizes`` holds the set
    sizes. ``reach`` is a precomputed upper bound on each set's overlap with any other set.
    """

    def __init__(
        self, tokens: np.ndarray, sizes: np.ndarray, reach: np.ndarray, percent: int
    ):
        self._tokens = tokens
        self._sizes = sizes
        self._reach = reach
        self._percent = percent
        self._offsets = lengths_to_offsets(sizes)
        # The bound is tight when the number of buckets is close to the set size.
        num_buckets = min(max(len(tokens) // len(sizes), _FEWEST_GROUPS), _MOST_GROUPS)
        bins = np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + (
            tokens % num_buckets
        ).view(np.int64)
        counts = np.bincount(bins, minlength=len(sizes) * num_buckets)
        self._points = counts.astype(np.int32).reshape(-1, num_buckets)
        self._order = order = self._packed(np.arange(len(sizes)))
        self._levels = [_BoundingBoxes(self._points[order], sizes[order], reach[order])]
        while len(self._levels[0]) > _FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def candidates(self, probe: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of the sets in ``mask`` that survive pruning for set ``probe``."""
        nodes = np.arange(len(self._levels[0]))
        for level, child_level in zip(self._levels, self._levels[1:], strict=False):
            child_starts = self._promising(level, nodes, probe) * _FAN_OUT
            nodes = ranges(
                child_starts, np.minimum(len(child_level) - child_starts, _FAN_OUT)
            )
        nodes = nodes[mask[self._order[nodes]]]
        return self._order[self._promising(self._levels[-1], nodes, probe)]

    def partners(self, probe: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Verify :meth:`candidates` by exact overlap; return matching indices and similarities."""
        candidates = self.candidates(probe, mask)
        sizes = self._sizes[candidates]
        probe_tokens = self._tokens[self._offsets[probe] : self._offsets[probe + 1]]
        other_tokens = self._tokens[ranges(self._offsets[candidates], sizes)]
        is_shared = (
            probe_tokens[np.searchsorted(probe_tokens[:-1], other_tokens)]
            == other_tokens
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union_sizes = len(probe_tokens) + sizes - overlaps
        is_match = 100 * overlaps >= self._percent * union_sizes
        return candidates[is_match], (overlaps / union_sizes)[is_match]

    def _promising(
        self, boxes: _BoundingBoxes, nodes: np.ndarray, probe: int
    ) -> np.ndarray:
        max_overlap = np.minimum(boxes.upper[nodes], self._points[probe]).sum(axis=1)
        max_overlap = np.minimum(
            max_overlap, np.minimum(boxes.reach[nodes], self._reach[probe])
        )
        min_union = self._sizes[probe] + np.maximum(
            boxes.least_size[nodes] - max_overlap, 0
        )
        return nodes[100 * max_overlap >= self._percent * min_union]

    def _packed(self, indices: np.ndarray) -> np.ndarray:
        """Order sets for bulk loading by recursively splitting on the highest-variance axis."""
        if len(indices) <= _FAN_OUT:
            return indices
        coordinates = np.column_stack([self._sizes[indices], self._points[indices]])
        ordered = indices[np.argsort(coordinates[:, coordinates.var(axis=0).argmax()])]
        split = 1 << (len(indices) - 1).bit_length() - 1
        return np.concatenate(
            [self._packed(ordered[:split]), self._packed(ordered[split:])]
        )


@dataclass(frozen=True)
class _BoundingBoxes:
    """One tree level. Pruning needs only the minimum set size from each box's lower corner."""

    upper: np.ndarray
    least_size: np.ndarray
    reach: np.ndarray

    def __len__(self) -> int:
        return len(self.reach)

    def parents(self) -> _BoundingBoxes:
        child_starts = np.arange(0, len(self), _FAN_OUT)
        return _BoundingBoxes(
            np.maximum.reduceat(self.upper, child_starts),
            np.minimum.reduceat(self.least_size, child_starts),
            np.maximum.reduceat(self.reach, child_starts),
        )

"""A run-length Burrows-Wheeler index of a multiset of strings (Gagie, Navarro and Prezza, 2018).

The rows are the sorted suffixes of all strings, and the Burrows-Wheeler transform (BWT) holds the
symbol preceding each suffix. Only the BWT runs are stored, with suffix array samples for each run's
first and last row. Duplicate strings extend existing runs without adding new ones, so the index
size depends only on the distinct content.
"""

import numpy as np

from linemill.llm.batches import (
    eight_byte_windows,
    lengths_to_offsets,
    ranges,
    run_starts,
)

_SYMBOL_BITS = 9


class RunLengthIndex:
    """Index of the strings in ``data`` delimited by ``offsets``, each repeated ``copies`` times."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        self._offsets, self._copies = offsets, copies
        self._lengths = lengths = np.diff(offsets)
        # Terminate each string with the sentinel 0, which sorts first and never matches.
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        self._remaining = -ranges(-lengths, lengths + 1)
        self._windows = eight_byte_windows(symbols.astype(np.uint8))

        suffix_array = _build_suffix_array(symbols, self._remaining)
        bwt = symbols[suffix_array - 1]
        starts = run_starts(bwt)
        self.run_symbols = bwt[starts]
        self.run_lengths = np.add.reduceat(
            np.repeat(copies, lengths + 1)[suffix_array], starts
        )
        self.first_samples = suffix_array[starts]
        self.last_samples = suffix_array[np.append(starts[1:], len(suffix_array)) - 1]

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All strings are traversed backward through the index in lockstep. A suffix's longest match
        is in the row directly above or below it. If that row is in the same run, the next
        LF-mapping step extends the match by one. At a run boundary, the new neighbour is the
        sampled boundary of another run, so the precomputed match length is used.
        """
        run_offsets = lengths_to_offsets(self.run_lengths)
        lf_starts, run_lcp_above, run_lcp_below = self._run_steps()
        longest_first = np.argsort(-self._lengths, kind="stable")
        rows = lengths_to_offsets(self._copies)[longest_first]
        positions = self._offsets[longest_first + 1]
        lcp_above, lcp_below = np.zeros((2, len(rows)), np.int64)
        match_lengths = np.empty(self._offsets[-1], np.int64)
        steps = np.arange(self._lengths.max())
        for num_active in np.searchsorted(-self._lengths[longest_first], -steps):
            rows = rows[:num_active]
            positions = positions[:num_active] - 1
            runs = np.searchsorted(run_offsets, rows, "right") - 1
            offset_in_run = rows - run_offsets[runs]
            is_run_end = offset_in_run == self.run_lengths[runs] - 1
            lcp_above = np.where(
                offset_in_run == 0, run_lcp_above[runs], lcp_above[:num_active] + 1
            )
            lcp_below = np.where(
                is_run_end, run_lcp_below[runs], lcp_below[:num_active] + 1
            )
            rows = lf_starts[runs] + offset_in_run
            match_lengths[positions] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _run_steps(self) -> np.ndarray:
        """Return each run's LF-mapped first row and boundary longest common prefix (LCP) lengths.

        LF mapping keeps the rows of a run contiguous and orders the runs by symbol.
        """
        order = np.argsort(self.run_symbols, kind="stable")
        ends = self.last_samples[order[:-1]] - 1
        starts = self.first_samples[order[1:]] - 1
        lcps = np.pad(self._common_prefixes(ends, starts), 1)
        steps = np.empty((3, len(order)), np.int64)
        steps[:, order] = (
            lengths_to_offsets(self.run_lengths[order])[:-1],
            lcps[:-1],
            lcps[1:],
        )
        return steps

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(self._remaining[left], self._remaining[right])
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        offset = 0
        while len(active):
            diff_bits = (
                self._windows[left[active] + offset]
                ^ self._windows[right[active] + offset]
            )
            lengths[active] += np.bitwise_count(~diff_bits & diff_bits - 1) // 8
            offset += 8
            active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
        return np.minimum(lengths, max_lengths)


def _build_suffix_array(symbols: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, breaking ties by position.

    Each 64-bit sort key packs as many ranks as will fit.
    """
    position_bits = len(symbols).bit_length()
    positions = np.arange(len(symbols), dtype=np.uint64)
    # Pack the position into the key when it fits, since a plain sort is faster than an argsort.
    payload_bits = position_bits if 3 * position_bits <= 64 else 0
    ranks = symbols.astype(np.uint64)
    rank_bits = _SYMBOL_BITS
    depth = 1
    while True:
        keys = ranks.copy()
        ranks_per_key = (64 - payload_bits) // rank_bits
        for shift in range(depth, ranks_per_key * depth, depth):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (remaining[:-shift] > shift)
        if payload_bits:
            keys = np.sort(keys << payload_bits | positions)
            order = (keys & (1 << payload_bits) - 1).view(np.int64)
            keys = keys >> payload_bits
        else:
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
        depth = depth * ranks_per_key
        rank_bits = position_bits
        if depth >= remaining.max():
            return order
        ranks[order] = lengths_to_offsets(keys[1:] != keys[:-1])

"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

A fingerprint's high bits (the quotient) select its home slot, and only the low bits (the
remainder) are stored. Remainders with the same quotient form a sorted run at or after their home
slot. Full fingerprints can be enumerated in order, so filters of any size merge losslessly.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from linemill.llm.batches import lengths_to_offsets, ranges, run_starts

_HEADER_FORMAT = "<BBQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DIGIT_BITS = 8
_MAX_LOAD_FACTOR = 0.9


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each ``quotient_bits + remainder_bits`` bits wide (at most 62).

    ``occupied`` marks the quotients that have a run, and ``run_ends`` the last slot of each run.
    A repeated remainder is followed by a variable-length encoding of ``count - 1``, in slots
    flagged by ``counters``, so a billion copies take five slots.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> QuotientFilter:
        """Build a filter from one or more sorted, distinct ``fingerprints`` of ``bits`` bits."""
        extra_counts = counts - 1
        num_digits = -(-np.frexp(extra_counts)[1] // _DIGIT_BITS)
        offsets = lengths_to_offsets(1 + num_digits)
        quotient_bits = min(int(offsets[-1] / _MAX_LOAD_FACTOR).bit_length(), bits)
        remainder_bits = bits - quotient_bits
        quotients, remainders = np.divmod(fingerprints, 1 << remainder_bits)
        # Place each entry in its home slot or, on collision, directly after the previous entry.
        positions = offsets[:-1] + np.maximum.accumulate(quotients - offsets[:-1])

        size = max(1 << quotient_bits, positions[-1] + num_digits[-1] + 1)
        occupied, run_ends, counters = np.zeros((3, size), bool)
        slots = np.zeros(size, _slot_type(remainder_bits))
        occupied[quotients] = True
        run_ends[(positions + num_digits)[run_starts(quotients) - 1]] = True
        slots[positions] = remainders
        counters[ranges(positions + 1, num_digits)] = True
        shifted = np.repeat(extra_counts, num_digits) >> _DIGIT_BITS * ranges(
            0, num_digits
        )
        slots[counters] = shifted % (1 << _DIGIT_BITS)
        return cls(quotient_bits, remainder_bits, occupied, run_ends, counters, slots)

    @classmethod
    def merge(cls, filters: Sequence[QuotientFilter]) -> QuotientFilter:
        """Merge ``filters`` into one, summing the counts of matching fingerprints."""
        entries = [qf.entries() for qf in filters]
        fingerprints, counts = map(np.concatenate, zip(*entries, strict=True))
        order = np.argsort(fingerprints, kind="stable")
        starts = run_starts(fingerprints[order])
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.build(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts), bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(home_slots, np.append(0, stops[:-1]))
        used_slots = ranges(starts, stops - starts)
        values = self.slots[used_slots].astype(np.int64)
        entry_starts = np.flatnonzero(~self.counters[used_slots])
        quotients = np.repeat(home_slots, stops - starts)[entry_starts]
        digit_indices = ranges(-1, np.diff(entry_starts, append=len(used_slots)))
        count_terms = np.where(
            digit_indices < 0, 1, values << _DIGIT_BITS * digit_indices.clip(0)
        )
        return quotients << self.remainder_bits | values[entry_starts], np.add.reduceat(
            count_terms, entry_starts
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header, three metadata bits per slot, and the slot values."""
        header = struct.pack(
            _HEADER_FORMAT, self.quotient_bits, self.remainder_bits, len(self.slots)
        )
        flags = np.packbits([self.occupied, self.run_ends, self.counters])
        return header + flags.tobytes() + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter produced by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        packed = np.frombuffer(data, np.uint8, -(-3 * size // 8), _HEADER_BYTES)
        flags = np.unpackbits(packed, count=3 * size).view(bool).reshape(3, size)
        slots = np.frombuffer(
            data, _slot_type(remainder_bits), size, _HEADER_BYTES + len(packed)
        )
        return cls(quotient_bits, remainder_bits, *flags, slots)


def _slot_type(remainder_bits: int) -> np.dtype:
    return np.min_scalar_type((1 << remainder_bits) - 1)

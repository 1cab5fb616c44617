"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

The first level stores the least significant chunk of every value, the second stores the next
chunk of values that need one, and so on. Each level's continuation bitmap marks those values,
and its rank directory locates them in the next level. Random access therefore takes a few
array lookups, without decoding neighboring values.

Binary layout (little-endian, with each section padded to a multiple of eight bytes)::

    uint64 level count, then uint64 width and uint64 count for each level
    per level:  count chunks of width bits, plus four padding bytes
                except in the last level, the bitmap in 256-bit blocks
                and a uint32 per block: the number of set bits before it
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 4
_BLOCK_BITS = 64 * _BLOCK_WORDS
_FLAG_COST_BITS = 1 + 32 / _BLOCK_BITS
# Four chunks of an even width up to 16 are byte-aligned and fit in one 64-bit word.
_CHUNK_WIDTHS = range(2, 17, 2)
_GROUP_SIZE = 4
_PADDING_BYTES = 4


def optimal_chunk_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that minimize the encoded size of ``values``."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, tuple[int, ...]]] = {}
    for bit_offset in reversed(range(0, max_bits, 2)):
        count = (
            np.count_nonzero(values >= 1 << bit_offset) if bit_offset else len(values)
        )
        candidates = []
        for width in _CHUNK_WIDTHS:
            suffix_cost, suffix_widths = best.get(bit_offset + width, (0, ()))
            cost = count * (width + _FLAG_COST_BITS * bool(suffix_widths)) + suffix_cost
            candidates.append((cost, (width, *suffix_widths)))
        best[bit_offset] = min(candidates)
    return best[0][1]


def encode(values: np.ndarray) -> bytes:
    """Encode ``values`` using the optimal chunk width for each level."""
    values = values.astype(np.uint32, copy=False)
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for depth, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_packed(values & (1 << width) - 1, width))
        if depth < len(widths):
            has_next = values >= 1 << width
            sections += _encode_rank_bitmap(has_next)
            values = values[has_next] >> width
    sections.insert(0, np.array(header, "<u8").tobytes())
    return b"".join(section + bytes(-len(section) % 8) for section in sections)


class AddressableCodes:
    """A view of encoded bytes. For a memory-mapped file, only accessed pages are read."""

    def __init__(self, data: bytes | memoryview):
        reader = AlignedBufferReader(data)
        num_levels = int(reader.take("<u8", 1)[0])
        self._levels: list[_Level] = []
        for width, count in reader.take("<u8", 2 * num_levels).reshape(-1, 2).tolist():
            chunks = reader.take(
                "u1", -(-count // _GROUP_SIZE) * width // 2 + _PADDING_BYTES
            )
            num_blocks = (
                -(-count // _BLOCK_BITS) if len(self._levels) + 1 < num_levels else 0
            )
            bitmap = reader.take("<u8", num_blocks * _BLOCK_WORDS)
            self._levels.append(
                _Level(width, count, chunks, bitmap, reader.take("<u4", num_blocks))
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at ``positions`` in constant time per value."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must lie from 0 to {len(self) - 1}")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if level is not self._levels[-1]:
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift += level.width
        return values

    def to_numpy(self) -> np.ndarray:
        """Decode all values. A sequential scan needs no rank lookups."""
        values = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            high_bits, values = values, level.all_chunks()
            flags = np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
            values[np.flatnonzero(flags.view(bool))] |= high_bits << level.width
        return values


class AlignedBufferReader:
    """A sequential reader of eight-byte-aligned arrays in a buffer."""

    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, dtype: str, count: int) -> np.ndarray:
        """Read the next ``count`` values without copying."""
        values = np.frombuffer(self.rest, dtype, count)
        self.rest = self.rest[values.nbytes + -values.nbytes % 8 :]
        return values


@dataclass(frozen=True)
class _Level:
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        windows = np.ndarray(len(self.chunks) - 3, "<u4", self.chunks, strides=(1,))
        byte_offset, bit_offset = np.divmod(indices * self.width, 8)
        return (
            windows[byte_offset] >> bit_offset.astype(np.uint32) & (1 << self.width) - 1
        )

    def all_chunks(self) -> np.ndarray:
        groups = np.empty((-(-self.count // _GROUP_SIZE), _GROUP_SIZE), np.uint32)
        for slot in range(min(_GROUP_SIZE, self.count)):
            byte_offset, bit_offset = divmod(slot * self.width, 8)
            windows = np.ndarray(
                len(groups), "<u4", self.chunks, byte_offset, (self.width // 2,)
            )
            groups[:, slot] = windows >> bit_offset & (1 << self.width) - 1
        return groups.ravel()[: self.count]

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[indices // 64] >> (indices % 64).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index using the rank directory and in-block popcounts."""
        block, offset = np.divmod(indices, _BLOCK_BITS)
        prefix_bits = (
            (offset[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        words = self.bitmap.reshape(-1, _BLOCK_WORDS)[block]
        counts = np.bitwise_count(words << 64 - prefix_bits)
        return self.ranks[block] + counts.sum(axis=1, dtype=np.int64)


def _packed(chunks: np.ndarray, width: int) -> bytes:
    groups = np.pad(chunks, (0, -len(chunks) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    words = np.zeros(len(groups), "<u8")
    for slot in range(_GROUP_SIZE):
        words |= groups[:, slot].astype(np.uint64) << slot * width
    return words.view(np.uint8).reshape(-1, 8)[:, : width // 2].tobytes() + bytes(
        _PADDING_BYTES
    )


def _encode_rank_bitmap(flags: np.ndarray) -> list[bytes]:
    bitmap = np.packbits(
        np.pad(flags, (0, -len(flags) % _BLOCK_BITS)), bitorder="little"
    )
    block_counts = (
        np.bitwise_count(bitmap.view("<u8")).reshape(-1, _BLOCK_WORDS).sum(axis=1)
    )
    return [
        bitmap.tobytes(),
        (np.cumsum(block_counts) - block_counts).astype("<u4").tobytes(),
    ]

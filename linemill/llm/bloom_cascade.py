"""A Bloom filter cascade (Larisch et al., 2017), built and probed using only Spark expressions.

The first level holds the member keys. The second holds the first level's false positives from
the key universe, the third holds the members that pass the second, and so on until no false
positives remain. Membership tests are exact for every key in that universe.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    floor,
    forall,
    get,
    getbit,
    lit,
    pmod,
    split,
    transform,
    xxhash64,
)

from linemill.runtime.scratch import materialize

_WORD_BITS = 64


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level: a bit array stored as 64-bit ``words``, plus its hash seeds."""

    words: tuple[int, ...]
    seeds: tuple[int, ...]

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, error_rate: float, level: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized for ``num_keys`` values."""
        num_hashes = max(1, math.ceil(-math.log2(error_rate)))
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
        seeds = tuple(level * _WORD_BITS + i for i in range(num_hashes))
        bits = transform(
            lit(list(seeds)), lambda seed: _bit_index(col("key"), seed, num_words)
        )
        words_by_index = dict(
            keys.select(explode(bits).alias("bit"))
            .groupBy(expr(f"bit div {_WORD_BITS}"))
            .agg(expr(f"bit_or(shiftleft(1L, int(bit % {_WORD_BITS})))"))
            .collect()
        )
        return cls(tuple(words_by_index.get(i, 0) for i in range(num_words)), seeds)

    def may_contain(self, key: Column) -> Column:
        """Test membership, with possible false positives but no false negatives."""
        # The optimizer constant-folds this into a single array literal.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(seed: Column) -> Column:
            bit = _bit_index(key, seed, len(self.words))
            word = get(words, floor(bit / _WORD_BITS).cast("int"))
            return getbit(word, (bit % _WORD_BITS).cast("int")) == 1

        return forall(lit(list(self.seeds)), is_set)


@dataclass(frozen=True)
class BloomCascade:
    """Exact set membership for keys in a known universe.

    Uses about ``1.44 * log2(universe / members) + 6`` bits per member, which stays under 10 bytes
    even for very large universes. The caller must bound the number of members.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade. Both inputs need a non-null ``key`` column; duplicates are allowed."""
        num_keys = members.count()
        if not num_keys:
            return cls(())
        universe_size = universe.agg(approx_count_distinct("key")).first()[0]
        error_rate = min(0.5, num_keys / (math.sqrt(2) * max(universe_size, 1)))
        levels = [BloomFilter.build(members, num_keys, error_rate, level=0)]

        key = col("key")
        matches = universe.filter(levels[0].may_contain(key)).selectExpr(
            "key", "false AS listed"
        )
        labeled = matches.union(members.selectExpr("key", "true AS listed"))
        candidates = materialize(
            labeled.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        while True:
            false_positives = candidates.filter(col("listed") == (len(levels) % 2 == 0))
            num_keys = false_positives.count()
            if not num_keys:
                return cls(tuple(levels))
            levels.append(
                BloomFilter.build(false_positives, num_keys, 1 / 8, len(levels))
            )
            candidates = candidates.filter(levels[-1].may_contain(key))

    def contains(self, key: Column) -> Column:
        """Test membership: a member passes an odd number of levels before any rejects it."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.may_contain(key) & ~is_member
        return is_member


def _bit_index(key: Column, seed: Column, num_words: int) -> Column:
    return pmod(xxhash64(seed, key), lit(num_words * _WORD_BITS))

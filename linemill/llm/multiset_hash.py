"""Document fingerprints using additive multiset hashing (Bellare and Micciancio, 1997).

Each paragraph is hashed to a wide vector, and a text's fingerprint is the lane-wise sum of these
vectors modulo 2 ** 16. The fingerprint depends on how often each paragraph occurs but not on
their order, and paragraphs can be added or removed incrementally without rereading the text.

Half of the lanes are uniformly random and determine equality. In the other half, each paragraph
adds or subtracts the square root of its length, so the cosine similarity of two fingerprints
estimates the fraction of their text in shared paragraphs.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat_ws,
    expr,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from linemill.llm.batches import list_array

_MODULUS = 2**16
_PARAGRAPH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MultisetHash:
    """Compute fingerprints of ``2 * lanes`` integers, where ``lanes`` is a multiple of 8.

    The default makes accidental collisions negligible. Use 1,024 lanes for adversarial input.
    """

    lanes: int = 64

    def __post_init__(self) -> None:
        if self.lanes <= 0 or self.lanes % 8:
            raise ValueError("lanes must be a positive multiple of 8")

    def of(self, text: Column) -> Column:
        """Compute the fingerprint of a full text, treating each non-empty line as a paragraph.

        Null or empty text hashes to all zeros. The result is independent of other rows and columns.
        """
        lanes = self.lanes

        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            sums = np.zeros((len(texts), 2 * lanes), np.uint16)
            for total, text in zip(
                sums, texts.cast(pa.binary()).fill_null(b""), strict=True
            ):
                paragraphs = list(filter(None, text.as_py().split(b"\n")))
                for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
                    total += _sum_paragraph_hashes(
                        paragraphs[start : start + _PARAGRAPH_BATCH_SIZE], lanes
                    )
            return list_array(
                sums.ravel().astype(np.int32), np.arange(len(sums) + 1) * 2 * lanes
            )

        return arrow_udf(compute_fingerprints, "array<int>")(text)

    def insert(self, fingerprint: Column, paragraphs: Column) -> Column:
        """Return the fingerprint after inserting the text ``paragraphs`` at any position."""
        return zip_with(
            fingerprint, self.of(paragraphs), lambda a, b: (a + b) % _MODULUS
        )

    def delete(self, fingerprint: Column, paragraphs: Column) -> Column:
        """Return the fingerprint after removing the text ``paragraphs``."""
        return zip_with(
            fingerprint, self.of(paragraphs), lambda a, b: pmod(a - b, _MODULUS)
        )

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the fraction of text in shared paragraphs, from 0 to 1 (all shared)."""
        left = self._tallies(first)
        right = self._tallies(second)
        cosine = try_divide(
            _dot(left, right), sqrt(_squared_norm(left) * _squared_norm(right))
        )
        clamped = least(greatest(cosine, lit(0.0)), lit(1.0))
        return when(first == second, 1.0).otherwise(clamped)

    def of_groups(self, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute one combined ``fingerprint`` per group, such as a source or a whole snapshot.

        Groups with the same paragraphs match, regardless of how they are distributed across rows.
        """
        rows = docs.select(
            struct(*keys).alias("group"), self.of(col("text")).alias("lanes")
        )
        sum_exprs = ", ".join(
            f"int(sum(lanes[{n}]) % {_MODULUS})" for n in range(2 * self.lanes)
        )
        totals = rows.groupBy("group").agg(
            expr(f"array({sum_exprs})").alias("fingerprint")
        )
        return totals.select("group.*", "fingerprint")

    def _tallies(self, fingerprint: Column) -> Column:
        half_modulus = _MODULUS // 2
        lanes = F.slice(fingerprint, self.lanes + 1, self.lanes)
        return transform(
            lanes, lambda lane: (lane + half_modulus) % _MODULUS - half_modulus
        )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a hex string with four digits per lane."""
    return lower(
        concat_ws("", transform(fingerprint, lambda x: lpad(F.hex(x), 4, "0")))
    )


def _sum_paragraph_hashes(paragraphs: list[bytes], lanes: int) -> np.ndarray:
    size = 2 * lanes + lanes // 8
    digests = b"".join(
        [hashlib.shake_128(paragraph).digest(size) for paragraph in paragraphs]
    )
    rows = np.frombuffer(digests, np.uint8).reshape(-1, size)
    uniform_sums = rows[:, : 2 * lanes].view("<u2").sum(axis=0, dtype=np.int64)
    weights = np.sqrt(list(map(len, paragraphs))).round().astype(np.int64)
    signed_sums = (
        2 * weights @ np.unpackbits(rows[:, 2 * lanes :], axis=1) - weights.sum()
    )
    return np.concatenate([uniform_sums, signed_sums]).astype(np.uint16)


def _dot(first: Column, second: Column) -> Column:
    products = zip_with(first, second, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x)

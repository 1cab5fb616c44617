"""Tokenization with a word-level cache.

Many tokenizers never merge a visible character and the following space into one token. A text's
encoding is then the concatenation of its words' encodings, and because words repeat, most of them
can be served from a cache.
"""

import os
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linemill.llm.batches import binary_array, flatten_bytes, list_array, slice_bounds

T = TypeVar("T")
ID_LIST_TYPE = pa.list_(pa.int32())

_WORD_CACHE_BYTES = 8 * 2**20
_ENCODE_BATCH_SIZE = 2**17


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Cache the result of ``factory`` across tasks in each worker's copy of a broadcast variable."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def load_tokenizer(definition: str, num_threads: int) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled.

    The first call in a worker process fixes ``num_threads`` for all batch encoding in that process.
    """
    os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without adding special tokens."""
    chunks = [pa.array([], ID_LIST_TYPE)]
    for start, stop in slice_bounds(texts, _ENCODE_BATCH_SIZE):
        batch = tokenizer.encode_batch_fast(
            texts[start:stop].to_pylist(), add_special_tokens=False
        )
        chunks.append(pa.array([encoding.ids for encoding in batch], ID_LIST_TYPE))
    return pa.concat_arrays(chunks)


def follows_printable(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that follow visible ASCII or a two-byte character >= U+00C0."""
    mask = np.zeros(len(data), bool)
    mask[1:] = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    mask[2:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return mask


def word_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that are known to follow a visible character."""
    return follows_printable(data) & (data == ord(" "))


class CachedWordEncoder:
    """Encode texts word by word, passing only cache misses to ``encode``.

    A word starts at each byte flagged by ``find_boundaries``, except the last byte of a text. The
    cache is bounded and retains the earliest words seen, which tend to include the frequent ones.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        find_boundaries: Callable[[np.ndarray], np.ndarray] = word_spaces,
    ):
        self._encode = encode
        self._borders = find_boundaries
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(self._borders(data), False)
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(boundaries, offsets)
        return list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[first_word_indices]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for the distinct ``words``, encoding misses and updating the cache.

        The hash table is built on ``words``, the smaller side, and probed with the cached words.
        """
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        all_words = pa.concat_arrays([self._words, misses])
        ids = pa.concat_arrays([self._ids, self._encode(misses.cast(pa.string()))])
        num_cached = np.searchsorted(flatten_bytes(all_words)[1][1:], _WORD_CACHE_BYTES)
        self._words, self._ids = all_words[:num_cached], ids[:num_cached]
        return ids.take(cache_indices)

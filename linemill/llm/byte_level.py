"""A fast path for byte-level BPE tokenizers.

On short inputs, the tokenizers library spends most of its time on pre-tokenization and offset
tracking. A run of Latin letters is never split, so it can be passed directly to the BPE model.
"""

import codecs
import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from linemill.llm.wordwise import (
    ID_LIST_TYPE,
    CachedWordEncoder,
    encode_whole,
    follows_printable,
)

# Bytes that byte-level tokenizers map to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ž]+$"


def is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses only the standard byte-level regex pre-tokenization."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any({" ", "\n"} & set(token.content) for token in added_tokens)
    )


def build_byte_level_encoder(tokenizer: Tokenizer) -> CachedWordEncoder:
    """Build a cached encoder that produces the same token ids as ``tokenizer``.

    The tokenizer must satisfy :func:`is_plain_byte_level`.
    """
    added_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(
        char for char in string.punctuation if char not in added_chars
    )
    return CachedWordEncoder(
        partial(_encode_words, tokenizer), partial(_token_boundaries, punctuation)
    )


def _token_boundaries(marks: str, data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split positions.

    These are before a word's leading space, between a letter and a punctuation character in
    ``marks``, and between a single newline and a letter.
    """
    after_printable = follows_printable(data)
    is_letter = _byte_mask(string.ascii_letters, data)
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    boundaries = after_printable & (data == ord(" "))
    boundaries[1:] |= is_letter[:-1] & _byte_mask(marks, data[1:])
    boundaries[1:] |= after_printable[:-1] & (data[:-1] == ord("\n")) & is_letter[1:]
    return boundaries


def _byte_mask(characters: str, data: np.ndarray) -> np.ndarray:
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(bytearray(data).translate(table), bool)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    latin_words = words.filter(is_latin).cast(pa.binary()).to_pylist()
    mapped = (
        codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
        for word in latin_words
    )
    latin_ids = (
        [token.id for token in tokens]
        for tokens in map(tokenizer.model.tokenize, mapped)
    )
    parts = [
        encode_whole(tokenizer, words.filter(~is_latin)),
        pa.array(latin_ids, ID_LIST_TYPE),
    ]
    return pa.concat_arrays(parts).take(np.argsort(np.argsort(is_latin, kind="stable")))

"""Tests for directly addressable codes and the token files encoded with them."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linemill.llm.addressable_codes import (
    AddressableCodes,
    optimal_chunk_widths,
    encode,
)
from linemill.llm.byte_level import build_byte_level_encoder
from linemill.llm.corpus import read_corpus, tokenizer_file
from linemill.llm.token_files import TokenFiles, stored_token_checksums
from linemill.runtime.session import create_local_dataframe
from tests.llm.support import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

TOKENIZER_PATH = tokenizer_file("byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [" ", "  ", "\n", "\t", " ", " ", "\x1f", "a", "é", "中", "'s", "7", "."]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 32), min_size=1, max_size=6), st.integers(0, 1100))
def test_codes_round_trip_with_bulk_and_random_access(bit_lengths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2 ** rng.choice(bit_lengths, count)).astype(np.uint32)
    codes = AddressableCodes(encode(values))
    indices = rng.permutation(count)
    assert codes.to_numpy().tolist() == values.tolist()
    assert codes.take(indices).tolist() == values[indices].tolist()


def test_small_values_are_encoded_compactly():
    values = np.array([3] * 9900 + [50_000] * 100)
    assert optimal_chunk_widths(values) == (2, 14)
    assert len(encode(values)) < len(values) / 2
    with pytest.raises(IndexError):
        AddressableCodes(encode(values)).take([len(values)])


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join)))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoder = build_byte_level_encoder(TOKENIZER)
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        assert encoder(pa.array(texts, pa.string())).to_pylist() == expected


def test_fast_path_matches_reference_tokenizer_across_code_points():
    texts = [
        "{0}a{0}1{0}!{0} {0}{0}  {0}'s a{0}\nb {0}".format(chr(code_point))
        for code_point in range(0x300)
    ]
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert build_byte_level_encoder(TOKENIZER)(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "vocabulary", [TOKENIZER_PATH, tokenizer_file("word_bpe_49k.json")]
)
def test_edge_case_rows_round_trip_with_sequential_and_random_access(
    spark, tmp_path, vocabulary
):
    files = TokenFiles(spark, str(tmp_path / "a b"))
    tokenizer = Tokenizer.from_file(vocabulary)
    files.write(documents(spark, make_edge_case_rows()), vocabulary, end_id=9)
    rows = sorted(make_edge_case_rows(), key=lambda row: len((row[1] or "").encode()))
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    doc_tokens = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for _, text in rows
    ]
    start_offsets = accumulate(map(len, doc_tokens), initial=0)
    assert list(map(tuple, files.documents().orderBy("start").collect())) == [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(rows, start_offsets, doc_tokens, strict=False)
    ]
    token_stream = sum(doc_tokens, [])
    valid_positions = [*range(0, len(token_stream) - 1, 97), len(token_stream) - 1]
    positions_df = create_local_dataframe(
        spark,
        [(n,) for n in [-1, None, len(token_stream), *valid_positions]],
        "position bigint",
    )
    assert collect_sorted_rows(files.tokens_at(positions_df)) == [
        (n, token_stream[n]) for n in valid_positions
    ]


def test_empty_input_writes_empty_index_that_cannot_be_overwritten(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, []), TOKENIZER_PATH)
    (tmp_path / "tokens-0000000-of-a-lost-task.dac").write_bytes(b"half written")
    assert files.documents().count() == 0
    with pytest.raises(FileExistsError):
        files.write(documents(spark, []), TOKENIZER_PATH)


def test_sample_checksums_match_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, sample_dir).select("doc_id", "text")
    ):
        ids = np.array(
            [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(stored_token_checksums(spark, sample_dir)) == expected

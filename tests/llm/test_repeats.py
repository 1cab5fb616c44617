"""Test the run-length index and repeated passage removal against brute-force implementations."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.anchors import segment_by_anchor
from linemill.llm.batches import flatten_bytes
from linemill.llm.corpus import read_corpus
from linemill.llm.repeats import remove_repeats, repeated_passage_removal
from linemill.llm.run_length_index import RunLengthIndex
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

STRINGS = st.lists(st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 9])).map(
    b"".join
)


def remove_repeated_spans(rows, window_bytes):
    texts = [(text or "").encode() for _, text in rows]
    hashes = [
        [hash(text[n : n + window_bytes]) for n in range(len(text) - window_bytes + 1)]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + window_bytes] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        cleaned_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(text), list(map(tuple, spans.tolist())), cleaned_bytes


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(STRINGS, st.integers(1, 2)), min_size=1, max_size=5))
def test_index_runs_and_matching_statistics_agree_with_sorted_suffixes(string_counts):
    strings, counts = zip(*string_counts, strict=True)
    index = RunLengthIndex(*flatten_bytes(pa.array(strings)), np.array(counts))
    expanded_strings = [string for string, count in string_counts for _ in range(count)]
    suffixes = sorted(
        (string[n:], string_id, string[n - 1] + 1 if n else 0)
        for string_id, string in enumerate(expanded_strings)
        for n in range(len(string) + 1)
    )
    runs = [
        (symbol, len(list(run))) for symbol, run in groupby(row[2] for row in suffixes)
    ]
    assert list(zip(index.run_symbols, index.run_lengths, strict=True)) == runs

    def count_occurrences(prefix):
        return sum(row[0].startswith(prefix) for row in suffixes)

    input_suffixes = [string[n:] for string in strings for n in range(len(string))]
    for suffix, length in zip(input_suffixes, index.matching_statistics(), strict=True):
        assert count_occurrences(suffix[:length]) > 1
        assert length == len(suffix) or count_occurrences(suffix[: length + 1]) == 1


@pytest.mark.parametrize("anchor_bytes", [8, 13, 30, 40])
def test_segments_cover_all_windows_with_consistent_anchors(anchor_bytes):
    texts = [
        generate_text(Random(1), 30_000, vocabulary=3).encode(),
        b"",
        b"a" * 39,
        b"ab" * 200,
    ]
    segments = segment_by_anchor(*flatten_bytes(pa.array(texts)), 40, anchor_bytes)
    seen, anchor_by_window = [], {}
    for row, start, length, anchor, _ in zip(*vars(segments).values(), strict=True):
        for offset in range(start, start + length - 39):
            seen.append((row, offset))
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + 40], anchor)
                == anchor
            )
    assert seen == [
        (row, n) for row, text in enumerate(texts) for n in range(len(text) - 39)
    ]


def test_splitting_hot_anchors_preserves_results(spark, as_if_large):
    rng = Random(3)
    template, texts = generate_text(rng, 120), []
    for _ in range(150):
        offset = rng.randrange(len(template))
        texts.append(
            template[:offset]
            + generate_text(rng, 2)
            + template[offset:][: rng.randint(0, 200)]
        )
    rows = list(
        enumerate([*texts, *(generate_text(rng, 400, vocabulary=3) for _ in range(9))])
    )
    cleaned_df = remove_repeats(documents(spark, rows), min_bytes=40, anchor_segments=2)
    assert_rows_equal(collect_sorted_rows(cleaned_df), remove_repeated_spans(rows, 40))


def test_handles_edge_cases_overlaps_and_min_length_boundary(spark):
    passage = "".join(Random(1).choices("abcdefgh", k=900))
    texts = ["x" * 200, "y" * 201, "zé" * 700, passage[:200], f"<{passage[:200]}>"]
    texts += [f"({passage[300:499]})", f"[{passage[300:499]}]"]
    texts += [passage[600:], passage[600:750], passage[750:]]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=20)]
    assert_rows_equal(
        collect_sorted_rows(remove_repeats(documents(spark, rows))),
        remove_repeated_spans(rows, 200),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeats(documents(spark, []))) == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    assert collect_sorted_rows(repeated_passage_removal(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(cleaned_bytes),
            len(spans),
            sha256(cleaned_bytes).hexdigest(),
        )
        for doc_id, size, spans, cleaned_bytes in remove_repeated_spans(rows, 200)
    ]

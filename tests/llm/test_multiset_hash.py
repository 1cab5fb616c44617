"""Tests for multiset fingerprints computed by summing paragraph hashes."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from linemill.llm.multiset_hash import MultisetHash, to_hex
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import apply_column_function, collect_sorted_rows

HASH = MultisetHash()


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\na",
        "b\n\na\n",
        "a\nb\nb",
        "ab",
        "A\nb",
        *(text for _, text in make_edge_case_rows()),
    ]
    fingerprints = apply_column_function(
        spark, lambda text: to_hex(HASH.of(text)), texts
    )
    multisets = [sorted(filter(None, (text or "").split("\n"))) for text in texts]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        multisets.index(multiset) for multiset in multisets
    ]
    assert fingerprints[texts.index(None)] == "0" * 512


def test_incremental_insert_and_delete_match_recomputed_hash(spark):
    inserted = HASH.insert(HASH.of(lit("one\ntwo\ntwo")), lit("three\nfour"))
    updated = HASH.delete(inserted, lit("two\none"))
    recomputed = HASH.of(lit("four\ntwo\nthree"))
    assert spark.range(1).select(updated == recomputed).first()[0]


@pytest.mark.parametrize("shared", [0, 10, 30, 40])
def test_similarity_approximates_fraction_of_shared_paragraphs(spark, shared):
    rng = Random(shared)
    hasher = MultisetHash(lanes=1024)
    lines = [generate_text(rng, 40).replace("\n", " ") for _ in range(80)]
    first, second = (
        lit("\n".join(lines[start : start + 40])) for start in (0, 40 - shared)
    )
    similarity = (
        spark.range(1)
        .select(hasher.likeness(hasher.of(first), hasher.of(second)))
        .first()[0]
    )
    assert similarity == pytest.approx(shared / 40, abs=0.1)


def test_empty_text_is_similar_only_to_empty_or_null_text(spark):
    def similarity_to_empty(text):
        return HASH.likeness(HASH.of(text), HASH.of(lit("")))

    assert apply_column_function(spark, similarity_to_empty, [None, "", "text"]) == [
        1.0,
        1.0,
        0.0,
    ]


def test_group_fingerprint_matches_hash_of_concatenated_texts(spark):
    concatenated_text = "\n".join(text or "" for _, text in make_edge_case_rows())
    groups_df = HASH.of_groups(documents(spark, make_edge_case_rows()), ["key"])
    assert collect_sorted_rows(groups_df) == [
        ("key", *apply_column_function(spark, HASH.of, [concatenated_text]))
    ]
    assert collect_sorted_rows(HASH.of_groups(documents(spark, []), ["key"])) == []

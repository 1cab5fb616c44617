"""Tests for counting quotient filters and exact deduplication."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linemill.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_copy_groups,
    find_exact_duplicates,
)
from linemill.llm.quotient_filter import QuotientFilter
from linemill.llm.sql import EXACT_COPY_GROUPS_SQL
from tests.llm.support import assert_matches_corpus_sql, documents, make_edge_case_rows
from tests.support import assert_rows_equal, collect_sorted_rows

COUNTS = st.dictionaries(st.integers(0, 2**60), st.integers(1, 2**40), min_size=1)
ROWS = [
    *make_edge_case_rows(),
    (10, "É"),
    (11, "é"),
    *((n, "common" if n % 3 else f"rare {n}") for n in range(100, 400)),
]


def compute_expected_dedup_results(rows):
    normalized_texts = [(text or "").encode().lower() for _, text in rows]
    for (doc_id, _), normalized in zip(rows, normalized_texts, strict=True):
        ids = [
            row[0]
            for row, other in zip(rows, normalized_texts, strict=True)
            if other == normalized
        ]
        keep_id = max(set(ids) - {None}, default=None)
        yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
            normalized
        ).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(COUNTS, min_size=1, max_size=4), st.integers(0, 60))
def test_quotient_filter_merge_is_lossless(partitions, bits):
    filters, total_counts = [], Counter()
    for partition in partitions:
        counts = {value % 2**bits: count for value, count in partition.items()}
        total_counts.update(counts)
        quotient_filter = QuotientFilter.build(
            *np.array(sorted(counts.items())).T, bits
        )
        filters.append(QuotientFilter.from_bytes(quotient_filter.to_bytes()))
    assert list(zip(*QuotientFilter.merge(filters).entries(), strict=True)) == sorted(
        total_counts.items()
    )


@pytest.mark.parametrize("spare_bits", [12, -5], ids=["wide", "colliding"])
def test_duplicate_detection_is_exact_despite_fingerprint_collisions(
    spark, as_if_large, spare_bits
):
    result_df = find_exact_duplicates(documents(spark, ROWS), spare_bits)
    assert_rows_equal(
        collect_sorted_rows(result_df), compute_expected_dedup_results(ROWS)
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    keep_ids_by_digest = {
        digest: (keep_id,)
        for _, keep_id, _, _, digest in compute_expected_dedup_results(ROWS)
    }
    assert_rows_equal(
        collect_sorted_rows(deduped_df.select("doc_id")), keep_ids_by_digest.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(drop_exact_duplicates(documents(spark, []))) == []


def test_sample_matches_reference_sql(spark, sample_dir):
    groups_df = exact_copy_groups(spark, sample_dir)
    assert_matches_corpus_sql(groups_df, sample_dir, EXACT_COPY_GROUPS_SQL)

"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from linemill.llm.corpus import row_key, filter_and_deduplicate
from linemill.llm.count_tree import CountVectorTree
from linemill.llm.jaccard_join import JaccardJoin, near_duplicate_components
from linemill.llm.shingles import shingle_sets
from linemill.llm.sql import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    written_plans,
)


def shingles_of(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_similar_pairs(texts):
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(map(shingles_of, texts)), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    }


def compute_expected_components(rows):
    groups = [{n} for n in range(len(rows))]
    for i, j in find_similar_pairs([text for _, text in rows]):
        merged = groups[i] | groups[j]
        groups = [merged if n in merged else group for n, group in enumerate(groups)]
    return [
        (
            doc_id,
            len(shingles_of(text)),
            min({rows[n][0] for n in group} - {None}, default=None),
        )
        for (doc_id, text), group in zip(rows, groups, strict=True)
    ]


def generate_near_duplicates(seed):
    """Generate distinct texts above and below the similarity threshold, many sharing a preamble."""
    rng, texts = Random(seed), set()
    preamble = generate_text(rng, 25).split()
    for length, num_variants in [
        (8, 6),
        (30, 12),
        (60, 70),
        (60, 5),
        (200, 25),
        *[(20, 1)] * 30,
    ]:
        variants = [rng.choice([[], preamble]) + generate_text(rng, length).split()]
        for _ in range(num_variants - 1):
            words = list(rng.choice(variants))
            for _ in range(1 + length // 60):
                edit_pos = rng.randrange(len(words))
                words[edit_pos : edit_pos + rng.randint(0, 2)] = generate_text(
                    rng, 1
                ).split()
            variants.append(words)
        texts |= set(map(" ".join, variants))
    return rng.sample(sorted(texts), len(texts))


@pytest.mark.parametrize("seed", range(3))
def test_tree_prunes_most_pairs_without_false_negatives(seed):
    texts = generate_near_duplicates(seed)
    tokens, sizes = shingle_sets(pa.array(texts), 5)
    tree = CountVectorTree(tokens, sizes, sizes, 75)
    matches = {}
    num_candidates = 0
    for probe in range(len(texts)):
        mask = np.arange(len(texts)) > probe
        num_candidates += len(tree.candidates(probe, mask))
        matches |= {
            (probe, j): similarity
            for j, similarity in zip(*tree.partners(probe, mask), strict=True)
        }
    assert matches == find_similar_pairs(texts)
    assert num_candidates < len(texts) ** 2 / 10


def test_finds_all_pairs_with_split_cells_and_frequent_shingles(spark, as_if_large):
    # Filled-in forms are near-duplicates of the blank template, but not of each other.
    template = " ".join(f"field{n}" for n in range(44))
    forms = [
        template,
        *(template + "".join(f" own{n}-{m}" for m in range(10)) for n in range(30)),
    ]
    rows = list(enumerate(generate_near_duplicates(5) + forms))
    join = JaccardJoin(documents(spark, rows), chunk_texts=4)
    assert collect_sorted_rows(join.components()) == compute_expected_components(rows)
    expected = find_similar_pairs([text for _, text in rows])
    assert_rows_equal(
        collect_sorted_rows(join.pairs()),
        [(*pair, similarity) for pair, similarity in expected.items()],
    )


def test_handles_edge_cases_and_pair_exactly_at_threshold(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "a b c d e f g"),
        (21, "A b c d e f g h"),
        (22, "a b c d e f X"),
    ]
    docs_df = documents(spark, rows)
    join = JaccardJoin(docs_df)
    assert (21, 4, 20) in compute_expected_components(rows)
    assert_rows_equal(
        collect_sorted_rows(join.components()), compute_expected_components(rows)
    )
    deduped_df = join.representatives()
    assert deduped_df.columns == docs_df.columns
    expected_ids = [None, None, -(2**62), 1, 2, 3, 4, 7, 8, 9, 9, 20, 22, 2**62 + 1]
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == expected_ids
    assert {(None, 8), (2, 1), (21, 21)} <= set(collect_sorted_rows(join.copies()))


def test_heavily_edited_variants_are_not_compared_with_entire_group(spark):
    def make_variant(variant_id, positions):
        return " ".join(
            f"own{variant_id}" if n in positions else f"word{n}" for n in range(104)
        )

    near_duplicates = [make_variant(0, []), make_variant(1, [50])]
    rows = list(
        enumerate(
            near_duplicates
            + [make_variant(n, range(n + 3, n + 67, 16)) for n in range(2, 40)]
        )
    )
    with written_plans() as plans:
        actual = collect_sorted_rows(
            JaccardJoin(documents(spark, rows), chunk_texts=4).components()
        )
    assert actual == compute_expected_components(rows)
    assert (
        sum(
            "rangepartitioning(tile" in plan
            for plan_group in plans.values()
            for plan in plan_group
        )
        == 1
    )


def test_representatives_are_selected_without_shuffling_texts(spark):
    deduped_df = JaccardJoin(
        documents(spark, [(1, "a b"), (2, "A b"), (3, "c")])
    ).representatives()
    assert "Exchange hashpartitioning" not in get_physical_plan(deduped_df)
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [1, 3]


def test_representative_rows_are_deduplicated(spark, at_any_size):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b"), (None, "b"), (3, None)]
    )
    keys_df = docs_df.select(row_key().alias("key"))
    deduped_df = filter_and_deduplicate(
        docs_df, keys_df, keys_df.filter("NOT key.id <=> 2").distinct(), row_key()
    )
    assert [row[:2] for row in collect_sorted_rows(deduped_df)] == [
        (None, "b"),
        (1, "a"),
        (3, None),
    ]


def test_empty_input_has_no_components(spark):
    assert collect_sorted_rows(JaccardJoin(documents(spark, [])).components()) == []


def test_sample_matches_reference_sql(spark, sample_dir):
    components_df = near_duplicate_components(spark, sample_dir)
    assert_matches_corpus_sql(components_df, sample_dir, NEAR_DUPLICATE_COMPONENTS_SQL)

"""Tests for word statistics shuffles and consistent edge-case counts across plans.

All input text is synthetic.
"""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, raise_error

from linemill.plans.text import per_file
from linemill.plans.text.index import WordIndex, tokenize_query
from linemill.plans.text.per_file import count_per_file
from linemill.plans.text.words import (
    count_word_cooccurrences,
    term_frequencies,
    term_frequency_by_file,
)
from linemill.runtime import settings
from linemill.runtime.session import create_local_dataframe
from linemill.sources.lines import LINE_SCHEMA
from tests.support import (
    assert_rows_equal,
    get_max_partition_fraction,
    make_line_rows,
    create_lines_df,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    write_line_table,
    written_plans,
)

SHORT_FILES = {f"in/{n}.txt": [f"red fox{n}", "Red hen"] for n in range(200)}
EDGE_CASE_ROWS = [
    (1, "in", "a.txt", "Red fox\tred"),
    (1, "in", "a.txt", "Red fox\tred"),
    (2, "other", "a.txt", "fox, non\u00a0breaking \x0b"),
    (3, "in", "A.txt", "red"),
    (4, "in", "a.txt", None),
    (5, "in", "blank.txt", " \t"),
    (6, "in", "empty.txt", ""),
    (7, "in", None, "red hen red hen red"),
    (None, None, None, "hen"),
    (8, "in", "", "hen"),
]


@pytest.fixture(params=["gathered", "some_oversized", "list_is_full", "all_long"])
def in_any_plan(spark, monkeypatch, request):
    """Run a test with each file partitioning strategy."""
    if request.param == "list_is_full":
        monkeypatch.setattr(per_file, "_MOST_LISTED_FILES", 1)
    if request.param == "all_long":
        monkeypatch.setattr(per_file, "_SHORT_FILE_BYTES", 0)
    task_rows = "45" if request.param == "gathered" else "5"
    with session_settings(spark, {settings.TASK_ROWS_KEY: task_rows}):
        yield


@pytest.fixture
def with_small_tasks(spark):
    """Limit rows per task so that many, but not all, of the short files fit in one task."""
    with session_settings(spark, {settings.TASK_ROWS_KEY: "750"}):
        yield


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the key columns of each hash shuffle, last shuffle first."""
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in exchanges]


def compute_expected_frequencies(rows: list[tuple]) -> list[tuple]:
    counts = Counter(
        (word, file_name)
        for *_, file_name, line in rows
        for word in tokenize_query(line or "")
    )
    return [(*key, count) for key, count in counts.items()]


def test_short_file_postings_are_shuffled_only_by_index_partition(
    spark, tmp_path, with_small_tasks
):
    with written_plans() as plans:
        WordIndex(spark, str(tmp_path)).add(
            create_lines_df(spark, SHORT_FILES), "first"
        )
    [[plan]] = plans.values()
    assert extract_shuffle_keys(plan) == [["shelf"], ["file_name"]]
    assert {
        len(list(partition_dir.glob("part-*")))
        for partition_dir in tmp_path.rglob("shelf=*")
    } == {1}


def test_index_handles_edge_case_rows(spark, tmp_path, in_any_plan):
    index = WordIndex(spark, str(tmp_path))
    index.add(create_local_dataframe(spark, EDGE_CASE_ROWS, LINE_SCHEMA), "first")
    assert_rows_equal(
        collect_sorted_rows(index.postings()),
        compute_expected_frequencies(EDGE_CASE_ROWS),
    )
    assert collect_sorted_rows(index.documents()) == [
        (None, 6),
        ("", 1),
        ("A.txt", 1),
        ("a.txt", 9),
    ]


def test_index_skips_replayed_batches_and_always_adds_batches_without_id(
    spark, tmp_path
):
    index = WordIndex(spark, str(tmp_path))
    lines = create_lines_df(spark, ["red"])
    for batch_id in ("first", "", ""):
        index.add(lines, batch_id)
    index.add(lines.withColumn("line", raise_error("line").cast("string")), "first")
    assert collect_sorted_rows(index.postings()) == [("red", "lines.txt", 3)]


def test_short_file_term_frequencies_shuffle_only_before_explode(
    spark, tmp_path, with_small_tasks
):
    write_line_table(tmp_path / "text_lines.parquet", make_line_rows(SHORT_FILES))
    plan = get_physical_plan(term_frequency_by_file(spark, str(tmp_path)))
    assert extract_shuffle_keys(plan) == [["file_name"]]
    assert plan.index("Generate") < plan.index("Exchange")


def test_term_frequencies_handle_edge_case_rows(spark, tmp_path, in_any_plan):
    write_line_table(tmp_path / "text_lines.parquet", EDGE_CASE_ROWS)
    counts = term_frequency_by_file(spark, str(tmp_path))
    assert_rows_equal(
        collect_sorted_rows(counts), compute_expected_frequencies(EDGE_CASE_ROWS)
    )


def test_single_task_input_is_aggregated_before_shuffle(spark):
    counts = count_per_file(create_lines_df(spark, SHORT_FILES), term_frequencies)
    assert extract_shuffle_keys(get_physical_plan(counts)) == [["word", "file_name"]]


def test_long_files_are_aggregated_before_shuffle(spark, with_small_tasks):
    lines = create_lines_df(
        spark, {**SHORT_FILES, "in/book.txt": ["red fox " * 10_000]}
    )
    assert extract_shuffle_keys(
        get_physical_plan(count_per_file(lines, term_frequencies))
    ) == [["word", "file_name"]]


@pytest.mark.parametrize("name", ["large.txt", None])
def test_oversized_file_is_split_across_partitions(spark, as_if_large, name):
    rows = [
        *make_line_rows(SHORT_FILES),
        (0, "in", name, " ".join(f"w{n}" for n in range(400))),
    ]
    with session_settings(spark, {settings.TASK_ROWS_KEY: "200"}):
        counts = count_per_file(
            create_local_dataframe(spark, rows, LINE_SCHEMA), term_frequencies
        )
    assert extract_shuffle_keys(get_physical_plan(counts)) == [
        ["file_name"],
        ["word", "file_name"],
    ]
    assert (
        get_max_partition_fraction(counts.filter(col("file_name").eqNullSafe(name)))
        < 0.25
    )
    assert_rows_equal(collect_sorted_rows(counts), compute_expected_frequencies(rows))


def test_partition_count_scales_with_input_size(spark):
    lines = create_lines_df(spark, SHORT_FILES)
    with session_settings(spark, {settings.TASK_ROWS_KEY: "50"}):
        base_partitions, scaled_partitions = (
            count_per_file(df, term_frequencies).rdd.getNumPartitions()
            for df in (lines, lines.union(lines))
        )
    assert scaled_partitions >= 2 * base_partitions - 1


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_returns_no_counts(spark, texts):
    assert (
        collect_sorted_rows(
            count_per_file(create_lines_df(spark, texts), term_frequencies)
        )
        == []
    )


def test_cooccurrences_use_partial_aggregation_and_single_shuffle_key(spark):
    plan = get_physical_plan(
        count_word_cooccurrences(create_lines_df(spark, SHORT_FILES))
    )
    assert [len(keys) for keys in extract_shuffle_keys(plan)] == [1]
    assert plan.index("Exchange") < plan.index("partial_count")


@pytest.mark.parametrize("distance, min_count", [(1, 1), (2, 2), (3, 1)])
def test_cooccurrences_preserve_words_with_special_characters(
    spark, distance, min_count
):
    texts = [
        "ab c",
        "a bc",
        "a a\x00 a\x01 a\x0bb",
        "a\u00a0b \u3000 \U0001f98a \u0301e \uffff",
    ]
    rows = [*EDGE_CASE_ROWS, *make_line_rows(texts)]
    counts = Counter(
        tuple(sorted(pair))
        for words in (tokenize_query(line or "") for *_, line in rows)
        for offset in range(1, distance + 1)
        for pair in zip(words, words[offset:], strict=False)
        if pair[0] != pair[1]
    )
    actual_df = count_word_cooccurrences(
        create_local_dataframe(spark, rows, LINE_SCHEMA), distance, min_count
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_count
    )


def test_cooccurrences_replace_invalid_utf8(spark):
    # Deliberately invalid UTF-8: both words end in the lead byte of a multibyte sequence.
    lines = spark.range(1).select(lit(b"a\xe2 b\xf0").cast("string").alias("line"))
    assert collect_sorted_rows(count_word_cooccurrences(lines, min_count=1)) == [
        ("a\ufffd", "b\ufffd", 1)
    ]

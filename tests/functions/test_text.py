"""Tests for tokenization and field splitting."""

import random
import re

from linemill.functions import text
from linemill.functions.mail import provider_after_at, provider_before_first_dot
from tests.support import apply_column_function


def test_tokens_splits_on_only_five_delimiters(spark):
    lines = ["a A  a,", " x\ty\fz\r\n", "v\x0bt no\xa0break", "", None]
    assert apply_column_function(spark, text.tokens, lines) == [
        ["a", "A", "a,"],
        ["x", "y", "z"],
        ["v\x0bt", "no\xa0break"],
        [],
        None,
    ]


def test_lower_tokens_uses_unicode_case_mapping(spark):
    assert apply_column_function(spark, text.lower_tokens, ["ÉTÉ ΟΔΟΣ İ"]) == [
        ["été", "οδος", "i̇"]
    ]


def test_whitespace_fields_keeps_leading_and_drops_trailing_empty_field(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices(" \t\x0b\fa\x01é\xa0", k=n % 7)) for n in range(500)]
    stripped = [line.rstrip(" \t\x0b\f") for line in lines]
    expected = [re.split("[ \t\x0b\f]+", line) if line else [] for line in stripped]
    assert apply_column_function(spark, text.whitespace_fields, lines) == expected


def test_literal_separator_drops_only_trailing_empty_fields(spark):
    lines = ["a.*b", ".*a.*.*b.*.*", "a b"]
    fields = apply_column_function(
        spark, lambda line: text.separated_fields(line, ".*"), lines
    )
    assert fields == [["a", "b"], ["", "a", "", "b"], ["a b"]]


def test_substring_before_and_after_use_first_separator(spark):
    lines = ["3::8::7", "none", "::x", "😀::"]
    assert apply_column_function(
        spark, lambda line: text.substring_before(line, "::"), lines
    ) == ["3", "none", "", "😀"]
    assert apply_column_function(
        spark, lambda line: text.substring_after(line, "::"), lines
    ) == ["8::7", "", "x", ""]


def test_sorted_characters_sorts_by_code_point(spark):
    words = ["tea", "Tea", "😀～", ""]
    assert apply_column_function(spark, text.sorted_characters, words) == [
        "aet",
        "Tae",
        "～😀",
        "",
    ]


def test_is_full_match_rejects_partial_matches(spark):
    names = ["a.txt", "footxt", "a.txt.bak", "a.TXT", "log", "blog"]
    matches = apply_column_function(
        spark, lambda name: text.is_full_match(name, ".*txt|log"), names
    )
    assert matches == [True, True, False, False, True, False]


def test_email_provider_extraction(spark):
    # Synthetic addresses mapped to (provider before the first dot, provider after the at sign).
    expected = {
        "a@x.test": ("x", "x"),
        "a.b@x.test": (None, "x"),
        "www.x.test": ("www", None),
        "a@@x.test": ("@x", "@x"),
        "a@.test": ("", None),
        "a@host": (None, None),
    }
    before_first_dot = apply_column_function(spark, provider_before_first_dot, expected)
    after_at = apply_column_function(spark, provider_after_at, expected)
    assert list(zip(before_first_dot, after_at, strict=True)) == list(expected.values())

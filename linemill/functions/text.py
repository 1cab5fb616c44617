"""Column expressions for splitting lines into tokens and fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring_index,
    when,
)

# Only space, tab, LF, CR and form feed delimit tokens; vertical tab and Unicode spaces do not.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

_FIELD_PATTERN = r"\S+"
# Also matches the empty field before leading whitespace, but takes about 50% longer.
_INDENTED_FIELD_PATTERN = r"^(?=\s++\S)|\S+"


def tokens(text: Column | str) -> Column:
    """Split ``text`` into non-empty tokens, preserving order, punctuation and case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def lower_tokens(text: Column | str) -> Column:
    """Split ``text`` into lowercase tokens, preserving order."""
    return tokens(lower(text))


def whitespace_fields(text: Column | str) -> Column:
    """Split on runs of ASCII whitespace.

    Leading whitespace produces an empty first field, trailing whitespace is ignored, and a blank
    line has no fields.
    """
    return when(
        F.ascii(text) > ord(" "), regexp_extract_all(text, lit(_FIELD_PATTERN), 0)
    ).otherwise(regexp_extract_all(text, lit(_INDENTED_FIELD_PATTERN), 0))


def separated_fields(text: Column | str, separator: str) -> Column:
    """Split on a literal separator of any length, dropping trailing empty fields."""
    escaped = re.escape(separator)
    return split(regexp_replace(text, rf"(?<!{escaped})(?:{escaped})++\z", ""), escaped)


def substring_before(text: Column | str, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the text after the first separator, or an empty string if there is none."""
    return substr(
        text, length(substring_before(text, separator)) + (len(separator) + 1)
    )


def base_name(path: Column | str) -> Column:
    """Return the part of ``path`` after the last slash."""
    return substring_index(path, "/", -1)


def sorted_characters(text: Column | str) -> Column:
    """Sort the characters of ``text`` by ascending code point, giving a key shared by anagrams."""
    return array_join(sort_array(split(text, "")), "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether a regular expression matches all of ``text``."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")

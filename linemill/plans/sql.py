"""DuckDB SQL fragments for splitting lines and parsing values, shared by the ``sql`` modules."""

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"


def fields(text: str = "line") -> str:
    """Return SQL that splits ``text`` into whitespace-delimited fields."""
    return f"regexp_split_to_array(regexp_replace({text}, '{WHITESPACE_PATTERN}+$', ''), '{WHITESPACE_PATTERN}+')"


def tokens(text: str = "line") -> str:
    """Return SQL that extracts the non-whitespace tokens from ``text``."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def integer_sql(text: str, sql_type: str = "INTEGER") -> str:
    """Return SQL that strictly parses ``text`` as an integer, yielding NULL if invalid."""
    return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {sql_type}), NULL)"


def double_sql(text: str) -> str:
    """Return SQL that strictly parses ``text`` as a finite double, yielding NULL if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def timestamp_sql(text: str, time_format: str) -> str:
    """Return SQL that parses ``text`` as a timestamp, yielding NULL unless it round-trips."""
    value = f"try_strptime({text}, '{time_format}')"
    is_valid = f"strftime({value}, '{time_format}') = {text} AND year({value}) >= 1"
    return f"if({is_valid}, {value}, NULL)"


def signature(text: str) -> str:
    """Return SQL that sorts the characters of ``text`` by code point."""
    return f"array_to_string(list_sort(regexp_extract_all({text}, '(?s).')), '')"

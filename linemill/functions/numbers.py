"""Strict number parsing and integer arithmetic.

A plain cast also accepts surrounding spaces, ``NaN`` and suffixes such as ``1d``. These functions
return null for malformed or out-of-range input, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, regexp_replace, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_count(text: Column) -> Column:
    """Parse a non-negative 64-bit integer."""
    return when(to_long(text) >= 0, text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def digits_to_int(text: Column) -> Column:
    """Strip non-digit characters and parse the rest as an int, so ``1.5k`` becomes 15."""
    return to_int(regexp_replace(text, "[^0-9]", ""))


def divide_toward_zero(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero: -7 divided by 2 is -3."""
    return call_function("div", dividend, divisor)

"""Parsing and conversion of ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    minute,
    substring,
    try_make_timestamp_ntz,
    unix_date,
    unix_micros,
    when,
)

_HOUR_PATTERN = r"\A(?!0000)[0-9]{4} [0-9]{2} [0-9]{2} [0-9]{2}\z"
_HOUR_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3])\z"
_MINUTE_PATTERN = r"\A(?!0000)[0-9]{12}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_hour(text: Column) -> Column:
    """Parse ``yyyy MM dd HH``, returning null unless it is a valid Gregorian date and hour."""
    parts = _extract_ints(text, (1, 4), (6, 2), (9, 2), (12, 2))
    return when(
        text.rlike(_HOUR_PATTERN), try_make_timestamp_ntz(*parts, lit(0), lit(0))
    )


def to_hour_of_day(text: Column) -> Column:
    """Parse ``HH``, returning null unless it is two digits from 00 to 23."""
    return when(text.rlike(_HOUR_OF_DAY_PATTERN), text.try_cast("int"))


def to_minute(text: Column) -> Column:
    """Parse ``yyyyMMddHHmm``, returning null unless it is a valid Gregorian date and time."""
    parts = _extract_ints(text, (1, 4), (5, 2), (7, 2), (9, 2), (11, 2))
    return when(text.rlike(_MINUTE_PATTERN), try_make_timestamp_ntz(*parts, lit(0)))


def to_epoch_hours(timestamp: Column) -> Column:
    """Return whole hours since the Unix epoch, negative before 1970."""
    return unix_date(timestamp.cast("date")) * 24 + hour(timestamp)


def from_epoch_hours(hours: Column) -> Column:
    """Convert epoch hours to a timestamp. The inverse of :func:`to_epoch_hours`."""
    return expr(_EPOCH) + hours * expr("INTERVAL 1 HOUR")


def to_epoch_minutes(timestamp: Column) -> Column:
    """Return whole minutes since the Unix epoch, negative before 1970."""
    return to_epoch_hours(timestamp).cast("bigint") * 60 + minute(timestamp)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return expr(_EPOCH) + unix_micros(timestamp) * expr("INTERVAL 1 MICROSECOND")


def _extract_ints(text: Column, *spans: tuple[int, int]) -> list[Column]:
    return [substring(text, start, width).try_cast("int") for start, width in spans]

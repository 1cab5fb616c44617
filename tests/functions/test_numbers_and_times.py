"""Tests for strict parsing of numbers and timestamps."""

from datetime import datetime

import pytest

from linemill.functions import numbers, times
from linemill.functions.choices import bucket_index, map_value
from tests.support import apply_column_function, session_settings

_INVALID_NUMBERS = [
    "",
    " 1",
    "1 ",
    "1\n",
    "+",
    "--1",
    "1,5",
    "1d",
    "0x1",
    "١",
    "NaN",
    "Infinity",
    None,
]

PARSER_CASES = {
    numbers.to_int: {
        "007": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.0": None,
    },
    numbers.to_long: {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    numbers.to_count: {"0": 0, "-0": 0, "12": 12, "-1": None},
    numbers.to_double: {
        "7.": 7.0,
        ".5": 0.5,
        "-1.5E-4": -0.00015,
        ".": None,
        "1e999": None,
    },
    times.to_hour: {
        "2024 02 29 23": datetime(2024, 2, 29, 23),
        "2024 03 10 02": datetime(2024, 3, 10, 2),
        "1582 10 10 00": datetime(1582, 10, 10),
        "1900 02 29 00": None,
        "2024 01 01 24": None,
        "0000 01 01 00": None,
        "2024  1 01 00": None,
    },
    times.to_hour_of_day: {"00": 0, "23": 23, "24": None, "+1": None},
    times.to_minute: {
        "202412312359": datetime(2024, 12, 31, 23, 59),
        "202401010060": None,
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_accept_only_well_formed_input(spark, read, ansi):
    expected = PARSER_CASES[read] | dict.fromkeys(_INVALID_NUMBERS)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, read, expected) == list(expected.values())


def test_digits_to_int_ignores_non_digits(spark):
    texts = ["1.5k", "-3", "open", "99999999999"]
    assert apply_column_function(spark, numbers.digits_to_int, texts) == [
        15,
        3,
        None,
        None,
    ]


def test_epoch_hours_round_trip(spark):
    def parse_epoch_hours(text):
        return times.to_epoch_hours(times.to_hour(text))

    hours = ["1969 12 31 23", "1970 01 02 01", "0001 01 01 00", "9999 12 31 23"]
    assert apply_column_function(spark, parse_epoch_hours, hours)[:2] == [-1, 25]
    round_trip = apply_column_function(
        spark, lambda text: times.from_epoch_hours(parse_epoch_hours(text)), hours
    )
    assert round_trip == apply_column_function(spark, times.to_hour, hours)


def test_bucket_upper_bound_is_inclusive(spark):
    ages = ["-1", "20", "21", "50", "51", None]
    buckets = apply_column_function(
        spark, lambda age: bucket_index(age.cast("int"), (20, 50)), ages
    )
    assert buckets == [0, 0, 1, 1, 2, None]


def test_map_value_requires_exact_match(spark):
    genders = ["female", "Female", "male", None]
    assert apply_column_function(
        spark, lambda gender: map_value(gender, {"female": 0}, 1), genders
    ) == [0, 1, 1, 1]

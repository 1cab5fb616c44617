"""Tests for parsing lines with a declared layout. The malformed lines are synthetic."""

from datetime import datetime

from linemill.functions.numbers import to_int
from linemill.plans.weather.observations import HOURLY_TEMPERATURE_LAYOUT
from linemill.sources.layouts import Field, FixedWidthLayout, SplitLayout
from linemill.sources.lines import read_table
from tests.support import create_lines_df, get_physical_plan, make_weather_line

PAIR_LAYOUT = SplitLayout(
    [Field("a", 1, to_int), Field("b", 2, to_int, default="0")], exact=True
)


def collect_parsed_rows(layout, lines, *columns):
    return [
        tuple(row)
        for row in layout.parse(lines).orderBy("line_id").select(*columns).collect()
    ]


def test_split_layout_assigns_status_to_every_line(spark):
    lines = create_lines_df(spark, ["1 2", "1", "1 x", "1 2 3", " \t", "", None])
    assert collect_parsed_rows(PAIR_LAYOUT, lines, "a", "b", "status")[:2] == [
        (1, 2, "ok"),
        (1, 0, "defaulted"),
    ]
    statuses = [
        status for (status,) in collect_parsed_rows(PAIR_LAYOUT, lines, "status")
    ]
    assert statuses[2:] == ["bad_number", "long", "blank", "blank", "blank"]


def test_invalid_lenient_field_becomes_null_without_rejecting_line(spark):
    layout = SplitLayout([Field("a", 2, to_int, unreadable=None)])
    lines = create_lines_df(spark, ["k x", "k"])
    assert collect_parsed_rows(layout, lines, "a", "status") == [
        (None, "ok"),
        (None, "short"),
    ]


def test_fixed_width_status_reports_first_parse_error(spark):
    line = make_weather_line(datetime(2001, 2, 3, 4), 200)
    missing_value_line = make_weather_line(datetime(2001, 2, 3, 4), -9999)
    files = {
        "in/hrly_00007.txt": [
            line,
            missing_value_line,
            line[:18],
            "x" + line[1:],
            line[:17] + "?0",
        ],
        "in/short.txt": [line, " " * 70],
    }
    rows = collect_parsed_rows(
        HOURLY_TEMPERATURE_LAYOUT,
        create_lines_df(spark, files),
        "status",
        "station",
        "temperature",
    )
    assert rows[:2] == [("ok", "00007", 200), ("ok", "00007", None)]
    statuses = [status for status, *_ in rows[2:]]
    assert statuses == ["short", "bad_time", "bad_number", "bad_file_name", "blank"]


def test_fixed_widths_count_characters_not_bytes(spark):
    layout = FixedWidthLayout([Field("text", (3, 4))])
    lines = create_lines_df(spark, ["abcd", "abcdé", "abcé", "😀écd", "abé"])
    rows = collect_parsed_rows(layout, lines, "text", "status")
    assert rows == [
        ("cd", "ok"),
        ("cd", "ok"),
        ("cé", "ok"),
        ("cd", "ok"),
        ("é", "short"),
    ]


def test_plan_parses_each_number_once_and_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        PAIR_LAYOUT.records(read_table(spark, sample_dir, "number_lines")).select(
            "a", "b"
        )
    )
    assert plan.count("[0-9]++") == 2
    assert "ReadSchema: struct<line:string>" in plan

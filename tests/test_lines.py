"""Tests for fixed-width line parsing. All malformed input in this module is synthetic."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from climaloom.operators.lines import (
    clean_days,
    clean_lines,
    explode_slots_with_flags,
    observations,
    wide_days,
    with_lookback,
)
from tests.builders import STATION, make_line, make_lines_df, rows

EDGE_CASE_TEXT = st.text(" \t+-.0123456789e?é🌡\x00\x7f\x85 ", max_size=9)


def parse_integer(field):
    return int(field) if re.fullmatch(" *[+-]?[0-9]+ *", field) else None


def parse_line_reference(text):
    key = text[:11], parse_integer(text[11:15]), parse_integer(text[15:17]), text[17:21]
    return *key, *(
        parse_integer(text[start : start + 5]) for start in range(21, 269, 8)
    )


@st.composite
def damaged_lines(draw):
    text = make_line(
        draw(st.integers(-999, 9999)),
        draw(st.integers(0, 13)),
        draw(st.lists(st.integers(-9999, 99999))),
    )
    for offset, replacement in draw(
        st.lists(st.tuples(st.integers(0, 275), EDGE_CASE_TEXT), max_size=8)
    ):
        text = text[:offset] + replacement + text[offset + len(replacement) :]
    return text[: draw(st.none() | st.integers(0, 269))]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_lines(), min_size=20, max_size=30))
def test_parsing_matches_reference_on_malformed_lines(spark, texts):
    assert rows(wide_days(make_lines_df(spark, texts))) == [
        (i, *parse_line_reference(text)) for i, text in enumerate(texts, 1)
    ]


def test_only_space_padded_ascii_integers_parse_as_values(spark):
    fields = [
        "+12",
        "0012",
        "12   ",
        "-0",
        "",
        "1.5",
        "\t12",
        "12\x7f",
        "1 2",
        "--7",
        "١٢",
        "1e1",
        "+",
        -9999,
    ]
    days_df = explode_slots_with_flags(
        make_lines_df(spark, [make_line(2000, 1, fields)])
    )
    assert rows(days_df, "day", "value") == [(1, 12), (2, 12), (3, 12), (4, 0)]


def test_flags_use_character_offsets_not_byte_offsets(spark):
    text = make_line(2000, 1, [1, 2, 3, 4], flags={1: "é🌡?", 2: "T 7"})[
        : 21 + 3 * 8 + 5
    ]
    assert rows(
        explode_slots_with_flags(make_lines_df(spark, [text])),
        "value",
        "mflag",
        "qflag",
        "sflag",
    ) == [
        (1, "é", "🌡", "?"),
        (2, "T", None, "7"),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_observations_keep_duplicates_flagged_values_and_invalid_dates(spark):
    duplicate = make_line(2001, 2, {28: -15, 29: 20}, flags={28: " X "})
    texts = [
        duplicate,
        duplicate,
        make_line("20?1", 2, [7], "PRCP"),
        make_line(2001, 2, [7], "SNOW"),
        make_line(2001, 2),
        "",
    ]
    assert rows(
        observations(make_lines_df(spark, texts)),
        "day",
        "year",
        "date",
        "temperature",
        "precipitation",
    ) == [
        (1, None, None, None, 0.7),
        *[(28, 2001, date(2001, 2, 28), -1.5, None)] * 2,
        *[(29, 2001, None, 2.0, None)] * 2,
    ]


def test_daily_values_use_only_latest_line_per_key(spark):
    texts = [
        make_line(2001, 2, [1, 2, 3]),
        make_line(2001, " 2", {1: 10, 2: 20, 29: 30}, flags={1: "T 7", 2: " X "}),
        make_line(2001, 2, [5, 6], "PRCP"),
        make_line(2001, 2, [7], "TMIN"),
        make_line(2001, 2, [7], "TMIN")[:21],
    ]
    assert rows(clean_days(make_lines_df(spark, texts))) == [
        (STATION, date(2001, 2, 1), 1.0, None, 0.5),
        (STATION, date(2001, 2, 2), None, None, 0.6),
    ]


def test_lookback_uses_only_end_of_previous_calendar_month(spark):
    texts = [
        make_line(2001, month, range(100 * month + 1, 100 * month + 32))
        for month in (2, 3, 5)
    ]
    months_df = with_lookback(
        clean_lines(make_lines_df(spark, texts), "TMAX"), 2, "station_id"
    )
    assert rows(months_df.selectExpr("month", "slice(lead_in, 1, 3)")) == [
        (2, [-9999, -9999, 201]),
        (3, [227, 228, 301]),
        (5, [-9999, -9999, 501]),
    ]

"""Query tests on small synthetic inputs, with hand-calculated results on both sides of each threshold."""

import calendar
from datetime import date, timedelta

import pytest

from climaloom.queries import get_all_queries
from tests.builders import STATION, timestamp_at, make_line, make_line_rows, rows
from tests.datasets import write_tables

ELEMENT_CODES = [
    ("TMAX", "highest", "degC", 10, -900, 600),
    ("PRCP", "rain", "mm", 10, 0, None),
]


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a query and returns its sorted rows, with floats rounded to six decimals."""

    def run_query(name, lines, **tables):
        folder = write_tables(
            tmp_path,
            {
                "station_lines": make_line_rows(lines),
                "element_codes": ELEMENT_CODES,
                **tables,
            },
        )
        result_rows = rows(get_all_queries()[name](spark, str(folder)).toArrow())
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]

    return run_query


def make_station_rows(**coordinates):
    return [
        (station, latitude, longitude, 0.0, None)
        for station, (latitude, longitude) in coordinates.items()
    ]


def make_precipitation_lines(year, values, station):
    """Yield monthly PRCP lines with the values on consecutive days starting on 1 January."""
    values_by_date = {
        date(year, 1, 1) + timedelta(offset): value
        for offset, value in enumerate(values)
    }
    for month in range(1, 13):
        days = range(1, calendar.monthrange(year, month)[1] + 1)
        yield make_line(
            year,
            month,
            [values_by_date.get(date(year, month, day)) for day in days],
            "PRCP",
            station,
        )


TMAX_AND_PRCP_LINES = [
    *(
        make_line(2000, 1, [10, 20, 60], flags={3: " X "}),
        *[make_line(2000, 1, {9: 15}, "PRCP")] * 2,
    ),
    *(make_line(2000, 2, {30: 100}), make_line(2000, 2, [0], "PRCP")),
    *(
        make_line(2000, 3, [500]),
        make_line(2000, 3, [], "PRCP"),
        make_line(2000, 4, [7], "PRCP"),
        make_line(2000, 4, [7], "TMIN"),
    ),
    *(make_line("20?0", 13, [40]), make_line("????", 13, [-5], "PRCP")),
]


def test_monthly_aggregates_require_both_elements_and_include_all_raw_values(answer):
    assert answer("temp_precip_monthly", TMAX_AND_PRCP_LINES) == [
        (STATION, None, 13, 4.0, -0.5),
        (STATION, 2000, 1, 3.0, 3.0),
        (STATION, 2000, 2, 10.0, 0.0),
    ]


def test_yearly_aggregates_weight_months_equally(answer):
    assert answer("temp_precip_yearly", TMAX_AND_PRCP_LINES) == [
        (None, 4.0, -0.5),
        (2000, 6.5, 3.0),
    ]


def test_line_validation_reports_first_failing_rule(answer):
    full_line = make_line(2000, 1, [1] * 31, flags={31: "abc"})
    cases = [
        *(
            (text, None)
            for text in (
                full_line,
                full_line[:266],
                f"{full_line}  ",
                make_line(1000, 12),
                make_line(2000, 2, {29: 1}),
            )
        ),
        ("  ", "blank"),
        (full_line[:265], "bad_length"),
        (f"{full_line}x", "bad_length"),
        (make_line(999, 13, station="XA000000002"), "bad_station"),
        (make_line(999, 13), "bad_year"),
        (make_line(2000, 13, element="tmax"), "bad_month"),
        (make_line(2000, 0), "bad_month"),
        (make_line(2000, 1, ["1.5"], "tmax"), "unknown_element"),
        (make_line(1900, 2, {1: "1.5", 29: 1}), "bad_value"),
        (make_line(1900, 2, {29: 1}), "impossible_day"),
    ]
    input_rows = [
        (line_id, f"{STATION}.dly", text) for line_id, (text, _) in enumerate(cases)
    ]
    expected = [
        (line_id, f"{STATION}.dly", reason, text)
        for line_id, (text, reason) in enumerate(cases)
        if reason
    ]
    assert answer("line_validation", [], station_lines=input_rows) == expected


def test_percentile_thresholds_require_25_pooled_values_and_strict_exceedance(answer):
    # Only the window for 3 January contains all values 1 to 25. The third smallest is 3, and the 23rd is 23.
    lines = [make_line(1990 + i, 1, range(5 * i + 1, 5 * i + 6)) for i in range(5)]
    lines += [
        make_line(2020 + i, 1, {3: value, 4: 99}) for i, value in enumerate([2, 24])
    ]
    assert [row[2:] for row in answer("percentile_exceedance", lines)] == [
        *((year, 1, 0, 0) for year in range(1990, 1995)),
        (2020, 1, 0, 1),
        (2021, 1, 1, 0),
    ]


def test_precipitation_extremes_require_300_days_and_do_not_span_gaps(answer):
    # Four days of 10 mm, a negative value, five of 5 mm, 200 of 0.9 mm, one of 1 mm, and 90 without rain.
    values = [100] * 4 + [-1] + [50] * 5 + [9] * 200 + [10] + [0] * 90
    lines = [
        *make_precipitation_lines(2001, values, STATION),
        *make_precipitation_lines(2001, values[:-1], "XA000000002"),
    ]
    assert answer("precipitation_extremes", lines) == [
        (STATION, 2001, 300, 246.0, 10, 10.0, 25.0, 200)
    ]


def test_record_highs_and_lows_require_ten_prior_years_and_exclude_ties(answer):
    lines = [
        make_line(year, 1, [10, 10], element)
        for year in range(1990, 1999)
        for element in ("TMAX", "TMIN")
    ]
    lines += [make_line(1999, 1, [20, 20]), make_line(1999, 1, [0, 0], "TMIN")]
    lines += [
        make_line(2000, 1, [20, 21, 99]),
        make_line(2001, 1, [22, 22]),
        make_line(2001, 1, [0, -1], "TMIN"),
    ]
    assert answer("record_highs_lows", lines) == [
        (2000, 2, 1, 0, 0, None),
        (2001, 2, 2, 2, 1, 2.0),
    ]


def test_top_ten_anomalies_break_ties_by_date_and_exclude_zeros(answer):
    lines = [
        make_line(1990, 1, [100] * 14),
        make_line(2020, 1, [110] * 10 + [150, 100, 99, None, 999]),
    ]
    assert [row[2:] for row in answer("top_anomalies", lines)] == [
        ("cold", 1, STATION, date(2020, 1, 13), "TMAX", 9.9, -0.1),
        ("heat", 1, STATION, date(2020, 1, 11), "TMAX", 15.0, 5.0),
        *(
            ("heat", day + 1, STATION, date(2020, 1, day), "TMAX", 11.0, 1.0)
            for day in range(1, 10)
        ),
    ]


def test_reporting_gap_requires_at_least_seven_missing_days(answer):
    superseded = make_line(1999, 12, [1] * 31)
    flagged = make_line(2000, 2, {1: 1, 10: 1}, flags={1: " X "})
    lines = [superseded, make_line(1999, 12, {9: 1, 16: 1, 24: 1}), flagged]
    assert [row[2:] for row in answer("reporting_gaps", lines)] == [
        (date(1999, 12, 17), date(1999, 12, 23), 7),
        (date(1999, 12, 25), date(2000, 2, 9), 47),
    ]


def test_plausibility_checks_allow_boundary_values_and_flag_seven_day_repeats(answer):
    lines = [
        make_line(1990, 1, [600, 601, -900, -901]),
        make_line(1991, 1, [5, 5]),
        make_line(1991, 1, [5, 6, 9999], "TMIN"),
    ]
    lines += [
        make_line(1992, 1, [3] * 6 + [None, 3]),
        make_line(1992, 1, [0] * 9 + [99_999], "PRCP"),
    ]
    lines += [make_line(1993, 12, {31: 8}), make_line(1994, 1, [8] * 6)]
    assert [row[1:] for row in answer("implausible_values", lines)] == [
        (date(1990, 1, 2), "TMAX", "out_of_range", 601),
        (date(1990, 1, 4), "TMAX", "out_of_range", -901),
        (date(1991, 1, 2), "TMAX", "min_above_max", 5),
        (date(1991, 1, 2), "TMIN", "min_above_max", 6),
        *(
            (date(1993, 12, 31) + timedelta(day), "TMAX", "stuck", 8)
            for day in range(7)
        ),
    ]


def test_versions_are_ordered_by_issue_time_and_deletes_increment_version(answer):
    first, second, third, fourth = (make_line(2000, 1, [value]) for value in range(4))
    updates = [(9, "upsert", third, timestamp_at(1), timestamp_at(9))] * 2 + [
        (1, "UPSERT", first, timestamp_at(2), timestamp_at(2))
    ]
    updates += [
        (3, "upsert", fourth, timestamp_at(5), timestamp_at(5)),
        (2, "delete", first[:21], timestamp_at(5), timestamp_at(6)),
    ]
    assert [
        row[4:]
        for row in answer("line_version_history", [first, second], line_updates=updates)
    ] == [
        (0, second, None, timestamp_at(1)),
        (1, third, timestamp_at(1), timestamp_at(5)),
        (3, fourth, timestamp_at(5), None),
    ]


def test_outlier_is_over_six_degrees_from_median_of_at_least_two_neighbours(answer):
    readings = {
        STATION: [70, 71, 999],
        "XA000000002": [0, 0, 300],
        "XA000000003": [20, 20],
        "XAFARAWAY00": [900] * 3,
    }
    lines = [
        make_line(year, 1, values, station=s)
        for s in readings
        for year, values in ((1990, [0] * 3), (2020, readings[s]))
    ]
    stations = make_station_rows(
        **dict(zip(readings, [(0, 0), (0.1, 0), (0.2, 0), (3, 0)], strict=True))
    )
    assert answer("neighbour_outliers", lines, stations=stations) == [
        (STATION, date(2020, 1, 2), 7.1, 1.0, 2)
    ]


def test_breakpoint_requires_48_months_with_24_on_each_side(answer):
    # January data only. The first station steps up by 2 degrees after 20 of its 48 months, too early to split there.
    year_counts = {STATION: 48, "XA000000002": 48, "XB000000001": 47, "XB000000002": 47}
    lines = [
        make_line(1970 + i, 1, [0] * 20, station=station)
        for station, n in year_counts.items()
        for i in range(n)
    ]
    lines += [make_line(year, 1, [20] * 20) for year in range(1990, 2018)]
    stations = make_station_rows(
        **dict(zip(year_counts, [(1, 1), (4, 4), (6, 1), (6, 2)], strict=True))
    )
    assert answer("station_breakpoints", lines, stations=stations) == [
        (STATION, 48, 1994, 1, 1.666667, 33.333333),
        ("XA000000002", 48, 1994, 1, -1.666667, 33.333333),
    ]


def test_heat_events_connect_adjacent_cells_and_days_but_not_diagonals(answer):
    # With a mean of 1 and a standard deviation of 1, a reading of 3.1 degrees is extreme and 3.0 is not.
    coordinates = {
        "XAEAST00000": (1, 179),
        "XAWEST00000": (1, -179),
        "XAWESTTOO00": (2, -179),
        "XACORNER000": (6, -174),
    }
    recent_readings = [
        [31, 30, 30, 31],
        [31, 31, 10, 10],
        [10, 10, 10, 10],
        [10, 31, 10, 10],
    ]
    lines = [
        make_line(1990 + i, 1, [10 * i] * 4, station=station)
        for station in coordinates
        for i in range(3)
    ]
    lines += [
        make_line(2020, 1, values, station=station)
        for station, values in zip(coordinates, recent_readings, strict=True)
    ]
    assert answer(
        "regional_heat_events", lines, stations=make_station_rows(**coordinates)
    ) == [
        (date(2020, 1, 1), 0, -180, date(2020, 1, 2), 2, 3),
        (date(2020, 1, 2), 5, -175, date(2020, 1, 2), 1, 1),
        (date(2020, 1, 4), 0, 175, date(2020, 1, 4), 1, 1),
    ]


def test_sigma_clipping_repeats_until_all_values_are_within_three_sigma(answer):
    # Given n equal values, a single outlier has a z-score of n / sqrt(n + 1): 3.02 for n = 10 and 2.85 for n = 9.
    lines = [
        make_line(1990, 1, [0] * 10 + [10, 9000]),
        make_line(1990, 2, [0] * 9 + [100]),
    ]
    lines += [make_line(1990, 3, [5]), make_line(2011, 3, [9])]
    assert [row[1:] for row in answer("clipped_baseline", lines)] == [
        (1, "TMAX", 10, 2, 2, 0.0, 0.0),
        (2, "TMAX", 10, 0, 0, 1.0, 3.162278),
        (3, "TMAX", 1, 0, 0, 0.5, None),
    ]

"""Tests that stuck sensors are detected across month boundaries without sorting non-candidate days."""

from datetime import date, timedelta
from itertools import groupby

import pytest

from climaloom.operators.quality import implausible_values
from tests.builders import make_line, make_lines_df, rows, table
from tests.shuffles import LARGE_INPUT_SETTINGS, get_max_shuffle_rows


def make_series_lines(values_by_date):
    months = groupby(values_by_date, lambda day: (day.year, day.month))
    return [
        make_line(*month, {day.day: values_by_date[day] for day in days})
        for month, days in months
    ]


@pytest.mark.parametrize("stuck_days", [2, 5, 7, 40])
def test_stuck_run_is_detected_at_any_offset_from_month_boundary(spark, stuck_days):
    values_by_date, expected = {}, []
    for days_before in range(stuck_days + 1):
        for month, length in ((1, stuck_days), (7, stuck_days - 1)):
            run_dates = [
                date(1950 + days_before, month, 1) + timedelta(offset - days_before)
                for offset in range(length)
            ]
            values_by_date |= dict.fromkeys(run_dates, 50)
            expected += run_dates if length == stuck_days else []
    implausible_df = implausible_values(
        make_lines_df(spark, make_series_lines(values_by_date)),
        table(spark, "element_codes", []),
        stuck_days,
    )
    assert rows(implausible_df, "date", "problem") == [
        (day, "stuck") for day in expected
    ]


def test_short_runs_and_month_boundary_days_are_not_shuffled(spark, configure):
    configure(LARGE_INPUT_SETTINGS)
    texts = make_series_lines(
        {date(2000, 1, 1) + timedelta(offset): offset // 2 for offset in range(730)}
    )
    implausible_df = implausible_values(
        make_lines_df(spark, texts), table(spark, "element_codes", [])
    )
    assert rows(implausible_df) == []
    assert 0 < get_max_shuffle_rows(implausible_df) <= 3 * len(texts)

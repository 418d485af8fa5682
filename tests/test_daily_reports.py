"""Tests for reconciling daily reports with a long history of monthly lines."""

from datetime import date

from climaloom.queries.quality import reports_against_lines
from tests.builders import STATION, timestamp_at, make_line, make_line_rows, rows
from tests.datasets import write_tables
from tests.shuffles import LARGE_INPUT_SETTINGS, get_max_shuffle_rows


def test_months_without_reports_are_not_shuffled(spark, tmp_path, configure):
    configure(LARGE_INPUT_SETTINGS)
    tables = {
        "station_lines": make_line_rows(
            make_line(year, month, [1, 2])
            for year in range(1990, 2026)
            for month in range(1, 13)
        ),
        "line_updates": [
            (1, "upsert", make_line(2025, 1, [7, 2]), timestamp_at(1), timestamp_at(1))
        ],
        "daily_reports": [
            (year, STATION, date(year, 1, 1), "TMAX", 7, timestamp_at(2))
            for year in (1990, 2025, 2030)
        ],
    }
    comparison_df = reports_against_lines(spark, str(write_tables(tmp_path, tables)))
    assert rows(comparison_df) == [
        (STATION, 1990, 1, "TMAX", 0, 1, 0, 1, 0.6),
        (STATION, 2025, 1, "TMAX", 1, 0, 0, 1, 0.0),
        (STATION, 2030, 1, "TMAX", 0, 0, 1, 0, None),
    ]
    assert 0 < get_max_shuffle_rows(comparison_df) <= 3

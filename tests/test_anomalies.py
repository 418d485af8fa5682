"""Tests for baselines, anomaly scoring and classification, using cases small enough to verify by hand."""

import statistics
from datetime import date

import pytest

from climaloom.functions.calendar import Period
from climaloom.operators.baseline import calendar_days
from climaloom.operators.decades import (
    compute_class_counts,
    compute_class_totals,
    compare_heat_and_cold,
    count_scoring_outcomes,
)
from climaloom.operators.extremes import class_transitions, waves
from climaloom.operators.scoring import to_anomaly_table, score_observations
from tests.builders import make_line, make_lines_df, rows

# Every December and January day has mean 10.1 °C and standard deviation 0.3 °C. Neither is exactly representable as a float.
BASELINE_LINES = [
    make_line(1990 + i, month, [value] * 31)
    for i, value in enumerate((98, 101, 104))
    for month in (1, 12)
]


def test_baseline_period_bounds_are_inclusive(spark):
    lines_df = make_lines_df(
        spark,
        [make_line(year, 1, [year - 1900]) for year in (1980, 1981, 2010, 2011)]
        + [make_line("", 1, [5])],
    )
    assert rows(calendar_days(lines_df), "n_observations", "avg_temperature") == [
        (2, 9.55)
    ]
    assert rows(
        calendar_days(lines_df, Period(2011, 2011)),
        "n_observations",
        "stddev_temperature",
    ) == [(1, None)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period(2010, 1981)


def test_stddev_is_numerically_stable_for_large_near_equal_values(spark):
    values = [99999] * 500 + [99998]
    lines_df = make_lines_df(
        spark, [make_line(2000, 1, [value, 99999, -9998]) for value in values]
    )
    stddevs = [
        stddev
        for _, stddev in rows(calendar_days(lines_df), "day", "stddev_temperature")
    ]
    assert stddevs == [pytest.approx(statistics.stdev(values) / 10, rel=1e-12), 0, 0]


def test_score_exactly_at_threshold_gets_less_severe_class(spark):
    lines_df = make_lines_df(
        spark,
        [
            *BASELINE_LINES,
            make_line(2020, 1, [94, 95, 97, 98, 101, 104, 105, 107, 108]),
        ],
    )
    scored_df = to_anomaly_table(score_observations(lines_df)).filter("year = 2020")
    expected = [
        "extreme_cold",
        "cold",
        "cold",
        "normal",
        "normal",
        "normal",
        "heat",
        "heat",
        "extreme_heat",
    ]
    assert [
        anomaly_type
        for _, anomaly_type in rows(scored_df, "temperature", "anomaly_type")
    ] == expected


def test_unscorable_observations_default_to_normal(spark):
    degenerate_baseline = [
        make_line(1990, 3, [None, 10, 10]),
        make_line(1991, 3, [None, None, 10]),
    ]
    varying_baseline = [
        make_line(year, *args)
        for year in (1990, 1999)
        for args in ((3, [year], "PRCP"), ("??", [year]))
    ]
    target_lines = [
        make_line(2020, 3, [500] * 3),
        make_line(2020, 3, [9000], "PRCP"),
        make_line(2020, "??", [9000]),
    ]
    scored_df = score_observations(
        make_lines_df(spark, degenerate_baseline + varying_baseline + target_lines)
    ).filter("year = 2020")
    assert (
        rows(to_anomaly_table(scored_df), "z_score", "anomaly_type")
        == [(None, "normal")] * 5
    )
    assert dict(rows(count_scoring_outcomes(scored_df), "outcome", "count")) == {
        "no_baseline": 2,
        "single_value": 1,
        "no_spread": 1,
        "precipitation": 1,
    }


def test_decades_start_at_multiples_of_ten_and_are_nullable(spark):
    target_lines = [
        make_line(year, 1, [value])
        for year, value in ((2019, 111), (2020, 91), (-5, 101), ("19?4", 106))
    ]
    totals_df = compute_class_totals(
        score_observations(make_lines_df(spark, BASELINE_LINES + target_lines))
    )
    assert rows(compute_class_counts(totals_df)) == [
        (None, "heat", 1),
        (-10, "normal", 1),
        (1990, "normal", 186),
        (2010, "extreme_heat", 1),
        (2020, "extreme_cold", 1),
    ]
    assert rows(compare_heat_and_cold(totals_df)) == [
        (None, 1, 0, pytest.approx(0.5), None),
        (2010, 1, 0, pytest.approx(1), None),
        (2020, 0, 1, None, pytest.approx(-1)),
    ]


def test_consecutive_day_runs_span_year_boundaries_but_not_gaps(spark):
    target_lines = [
        make_line(2019, 12, {30: 105, 31: 120}),
        make_line(2020, 1, {1: 105, 3: 105, 31: 105}),
        make_line(2021, 1, [105]),
    ]
    lines_df = make_lines_df(spark, BASELINE_LINES + target_lines)
    assert rows(waves(lines_df), "start_date", "end_date", "extreme_days") == [
        (date(2019, 12, 30), date(2020, 1, 1), 1)
    ]
    assert rows(
        class_transitions(lines_df).filter("decade > 2000"),
        "decade",
        "from_type",
        "to_type",
        "count",
    ) == [
        (2010, "extreme_heat", "heat", 1),
        (2010, "heat", "extreme_heat", 1),
    ]


def test_scores_are_bitwise_identical_regardless_of_partitioning(spark):
    texts = [
        make_line(year, 1, [year * day % 401 for day in range(1, 32)])
        for year in range(1975, 2015)
    ]
    lines_df = make_lines_df(spark, texts)
    single_partition_rows, multi_partition_rows = (
        rows(to_anomaly_table(score_observations(lines_df.repartition(n))))
        for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows

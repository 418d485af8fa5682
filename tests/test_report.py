"""Tests for the report metrics and correlation statistics."""

import math

import pytest
from pyspark.sql.functions import col

from climaloom.functions.statistics import correlation_p_value
from climaloom.operators.decades import CLASS_SCHEMA
from climaloom.operators.report import (
    pivot_classes,
    decade_summary,
    compute_headline_figures,
    with_ratio,
)
from climaloom.operators.temp_precip import (
    describe_correlation,
    compute_network_correlation,
)
from tests.builders import rows

HEAT_COLD_SCHEMA = "decade int, heat_count bigint, cold_count bigint"


def test_ratio_rounds_half_up(spark):
    counts_df = spark.createDataFrame(
        [(1, 1005, 1000), (2, 1004, 1000), (3, 1, 8), (4, 5, 0), (5, 0, 5)],
        HEAT_COLD_SCHEMA,
    )
    assert [ratio for _, ratio in rows(with_ratio(counts_df), "decade", "ratio")] == [
        1.01,
        1.0,
        0.13,
        None,
        0.0,
    ]


def test_summary_compares_each_decade_with_previous_available_decade(spark):
    counts = [
        (None, 9, 1),
        (1950, 0, 4),
        (1960, 1, 4),
        (1990, 1001, 999),
        (2000, 3, 1),
        (2010, 5, 0),
        (2020, 4, 1),
    ]
    summary_df = decade_summary(spark.createDataFrame(counts, HEAT_COLD_SCHEMA))
    assert rows(
        summary_df, "decade", "ratio", "heat_pct", "dominance", "ratio_change_pct"
    ) == [
        (1950, 0.0, 0.0, "cold", None),
        (1960, 0.25, 20.0, "cold", None),
        (1990, 1.0, 50.05, "equal", 300.0),
        (2000, 3.0, 75.0, "heat", 200.0),
        (2010, None, 100.0, None, None),
        (2020, 4.0, 80.0, "heat", None),
    ]


def test_headline_figures_use_decade_order_not_row_order(spark):
    counts_df = spark.createDataFrame(
        [(2020, 30, 20), (None, 99, 1), (1980, 10, 20), (2000, 70, 10)],
        HEAT_COLD_SCHEMA,
    )
    assert rows(compute_headline_figures(counts_df)) == [
        (1980, 2020, 0.5, 1.5, 200.0, 30, 20, 70, 7.0)
    ]


def test_pivot_returns_null_for_missing_classes(spark):
    counts_df = spark.createDataFrame(
        [(1990, "heat", 3), (1990, "extreme_cold", 1), (None, "cold", 2)], CLASS_SCHEMA
    )
    assert rows(pivot_classes(counts_df)) == [(1990, 1, None, None, 3, None)]


@pytest.mark.parametrize(
    ("months", "correlation", "p_value"),
    [
        ([(1.0, 2.0)], None, None),
        ([(0.1, 2.0), (0.1, 3.0), (0.1, 5.0)], None, None),
        ([(1.0, 2.0), (2.0, 1.0)], -1.0, None),
        ([(float(x), 2.0 * x) for x in range(9)], 1.0, 0.0),
        ([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0)], 0.5, 2 / 3),
    ],
)
def test_correlation_is_null_when_undefined(spark, months, correlation, p_value):
    result_df = compute_network_correlation(
        spark.createDataFrame(months, "avg_tmax double, total_precip double")
    )
    assert rows(result_df, "correlation", "p_value", "n_samples") == [
        pytest.approx((correlation, p_value, len(months)))
    ]


def test_p_values_match_t_distribution_table(spark):
    # Degrees of freedom, critical value and two-sided p-value.
    critical_values = [
        (1, 12.706205, 0.05),
        (2, 9.924843, 0.01),
        (10, 2.228139, 0.05),
        (30, 3.645959, 0.001),
    ]
    critical_values.append((10**11, 1.959964, 0.05))
    samples = [(dof + 2, -t / math.sqrt(dof + t * t)) for dof, t, _ in critical_values]
    p_value = correlation_p_value(col("r"), col("n"))
    result_df = spark.createDataFrame(samples, "n bigint, r double").select(
        "n", p_value
    )
    assert [p for _, p in rows(result_df)] == pytest.approx(
        [p for _, _, p in critical_values], rel=1e-5
    )


def test_correlation_description_includes_strength_and_sign(spark):
    coefficients_df = spark.createDataFrame(
        [(None,), (-0.42,), (0.0,), (0.1,), (0.5,)], "r double"
    )
    assert [
        label
        for _, label in rows(
            coefficients_df.select("r", describe_correlation(col("r")))
        )
    ] == [
        "Undefined correlation",
        "Moderate negative correlation",
        "Negligible correlation",
        "Weak positive correlation",
        "Strong positive correlation",
    ]

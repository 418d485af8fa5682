"""Anomaly scoring of temperatures against each station's calendar-day baseline.

Lines are joined to the baseline once, at month level, before being exploded into daily rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from climaloom.functions.anomaly import anomaly_level, anomaly_type
from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import MISSING, TEMPERATURES, day_value_sql
from climaloom.operators.baseline import (
    MONTH_KEY,
    compute_month_sums,
    compute_normals,
    pack_normals,
)
from climaloom.operators.lines import filter_elements, slots, build_station_records
from climaloom.plans.shaping import join_copartitioned, join_summary


def with_scores(readings: DataFrame) -> DataFrame:
    """Score rows that have an `element`, a `day`, a raw `value` and the `means` and `stddevs` of their month.

    Adds `temperature`, `avg_temperature`, `stddev_temperature`, `anomaly`, `z_score` and the anomaly class as `level`.
    Precipitation rows must have a null baseline.
    """
    scored = readings.selectExpr(
        "*",
        "IF(element != 'PRCP', value / 10D, NULL) AS temperature",
        "means[day - 1] AS avg_temperature",
        "stddevs[day - 1] AS stddev_temperature",
        "value / 10D - means[day - 1] AS anomaly",
        "try_divide(value / 10D - means[day - 1], stddevs[day - 1]) AS z_score",
    )
    return scored.withColumn("level", anomaly_level("z_score"))


def anomalies_by_day() -> Column:
    """Return a line's daily anomalies as an array, null for days without a value or baseline. Requires `means`."""
    return expr(
        f"zip_with(values, means, (value, mean) -> IF(value != {MISSING}, value / 10D - mean, NULL))"
    )


def z_score_on(day: int | str) -> Column:
    """Return a line's z-score for the given day. Requires `means` and `stddevs`."""
    return expr(
        f"try_divide({day_value_sql(day)} / 10D - get(means, {day} - 1), get(stddevs, {day} - 1))"
    )


def score_against_baseline(lines: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score observations against a packed baseline. Precipitation and days without a baseline are classed as normal."""
    temperatures = join_summary(
        filter_elements(lines, *TEMPERATURES), baseline, MONTH_KEY, "left"
    )
    return with_scores(
        slots(
            temperatures.unionByName(
                filter_elements(lines, "PRCP"), allowMissingColumns=True
            )
        )
    )


def score_observations(lines: DataFrame, period: Period = BASELINE_PERIOD) -> DataFrame:
    """Score every observation against a baseline computed from the same lines."""
    return score_against_baseline(lines, compute_normals(lines, period))


def score_temperatures(lines: DataFrame, period: Period = BASELINE_PERIOD) -> DataFrame:
    """Like `score_observations`, but limited to temperature lines with a baseline. Use when only anomalies matter."""
    return with_scores(
        slots(
            join_summary(
                filter_elements(lines, *TEMPERATURES),
                compute_normals(lines, period),
                MONTH_KEY,
            )
        )
    )


def build_records_with_normals(
    lines: DataFrame, *elements: str, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Join `build_station_records` output to the packed baseline of its daily values, keeping station partitioning."""
    records = build_station_records(lines, *elements)
    return join_copartitioned(
        records,
        pack_normals(compute_month_sums(records, period)),
        "station_id",
        ["month", "element"],
    )


def score_daily_values(
    lines: DataFrame, *elements: str, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Score daily temperatures against the daily values in `period`. The result is partitioned by station."""
    return with_scores(
        slots(build_records_with_normals(lines, *elements, period=period))
    )


def to_anomaly_table(scored: DataFrame) -> DataFrame:
    """Project scored observations to the anomaly table schema."""
    return scored.select(
        "station_id",
        "date",
        "year",
        "month",
        "element",
        "temperature",
        "avg_temperature",
        "stddev_temperature",
        "anomaly",
        "z_score",
        anomaly_type().alias("anomaly_type"),
    )

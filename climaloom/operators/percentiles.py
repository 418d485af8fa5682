"""Warm and cool day counts based on baseline percentiles, which unlike z-scores assume no particular distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, when

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import MISSING, TEMPERATURES
from climaloom.operators.baseline import MONTH_KEY
from climaloom.operators.lines import slots, build_station_records
from climaloom.plans.shaping import join_copartitioned

# Dates are mapped to a non-leap year; 29 February is treated as 28 February.
_COMMON_YEAR = 2001
_COMMON_MONTH_LENGTH = f"day(last_day(make_date({_COMMON_YEAR}, month, 1)))"


def percentile_exceedance(
    lines: DataFrame, period: Period = BASELINE_PERIOD, min_pooled: int = 25
) -> DataFrame:
    """Count days above the 90th and below the 10th calendar-day percentile, per station, element and year."""
    records = build_station_records(lines, *TEMPERATURES)
    thresholds = _compute_percentile_thresholds(
        _collect_samples_by_day(records, period), min_pooled
    )
    days = slots(
        join_copartitioned(records, thresholds, "station_id", ["month", "element"])
    )
    return (
        days.selectExpr("*", "by_day[least(day, size(by_day)) - 1] AS limits")
        .groupBy("station_id", "element", "year")
        .agg(
            expr("int(count(limits.low)) AS n_days"),
            expr("int(count_if(value > limits.high)) AS warm_days"),
            expr("int(count_if(value < limits.low)) AS cool_days"),
        )
        .filter("n_days > 0")
    )


def _collect_samples_by_day(records: DataFrame, period: Period) -> DataFrame:
    """Collect `samples` per station and element: an array of values within `period` for each of the 365 days."""

    def day_samples_sql(day: str) -> str:
        return f"transform(years, year -> get(year, {day} - 1))"

    with_leap_day = f"IF(month = 2 AND day = 28, concat({day_samples_sql('28')}, {day_samples_sql('29')}), {day_samples_sql('day')})"
    by_day_sql = f"transform(sequence(1, {_COMMON_MONTH_LENGTH}), day -> array_compact({with_leap_day}))"
    baseline_values = collect_list(when(period.holds_year(), col("values"))).alias(
        "years"
    )
    monthly = (
        records.groupBy(*MONTH_KEY)
        .agg(baseline_values)
        .selectExpr(*MONTH_KEY, f"{by_day_sql} AS by_day")
    )
    series = monthly.groupBy("station_id", "element").agg(
        expr("map_from_entries(collect_list(struct(month, by_day))) AS months")
    )
    month_samples_sql = (
        f"coalesce(months[month], array_repeat(array(), {_COMMON_MONTH_LENGTH}))"
    )
    return series.selectExpr(
        "*",
        f"flatten(transform(sequence(1, 12), month -> {month_samples_sql})) AS samples",
    ).drop("months")


def _compute_percentile_thresholds(samples: DataFrame, min_pooled: int) -> DataFrame:
    """Compute `by_day` per station, element and month: each day's `low` and `high` over a centred five-day window."""
    window_samples_sql = ", ".join(
        f"samples[pmod(centre + {offset}, 365)]" for offset in range(-2, 3)
    )
    pooled = samples.selectExpr("*", "explode(sequence(0, 364)) AS centre").selectExpr(
        "*",
        f"sort_array(array_remove(concat({window_samples_sql}), {MISSING})) AS pool",
    )

    def decile_sql(decile: int) -> str:
        return f"IF(size(pool) >= {min_pooled:d}, get(pool, int(({decile} * size(pool) + 9) DIV 10 - 1)), NULL)"

    month = expr(f"month(date_add(DATE'{_COMMON_YEAR}-01-01', centre)) AS month")
    thresholds = pooled.select(
        "*",
        month,
        expr(
            f"struct(centre, {decile_sql(1)} AS low, {decile_sql(9)} AS high) AS limits"
        ),
    )
    return thresholds.groupBy(*MONTH_KEY).agg(
        expr("sort_array(collect_list(limits)) AS by_day")
    )

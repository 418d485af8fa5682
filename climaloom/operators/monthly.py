"""Monthly means, climate normals and anomalies computed from daily values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from climaloom.functions.calendar import BASELINE_PERIOD, Period, month_index
from climaloom.functions.layout import TEMPERATURES
from climaloom.operators.lines import clean_lines, compute_line_totals

MIN_DAYS_PER_MONTH = 20
MIN_YEARS_PER_NORMAL = 5

# Valid daily precipitation is 0 to 2000 mm, stored in tenths. Anything else is a measurement or transmission error.
PLAUSIBLE_RAIN_CONDITION = "value >= 0 AND value <= 20000"


def with_mean(totals: DataFrame, min_days: int = MIN_DAYS_PER_MONTH) -> DataFrame:
    """Keep `compute_line_totals` rows with at least `min_days` days and add `mean`, converted from tenths."""
    return totals.filter(col("n_days") >= min_days).selectExpr(
        "*", "try_divide(total, 10D * n_days) AS mean"
    )


def compute_monthly_means(lines: DataFrame, *elements: str) -> DataFrame:
    """Compute the `mean` of the daily values for each month with enough data."""
    return with_mean(compute_line_totals(clean_lines(lines, *elements)))


def climate_normal(mean_col: str, period: Period, *partition_cols: str) -> Column:
    """Average a monthly mean over `period` within each partition. Expects at most one row per partition and year."""
    baseline_value = when(period.holds_year(), col(mean_col))
    window = Window.partitionBy(*partition_cols)
    return when(
        count(baseline_value).over(window) >= MIN_YEARS_PER_NORMAL,
        avg(baseline_value).over(window),
    )


def monthly_anomalies(
    lines: DataFrame,
    period: Period = BASELINE_PERIOD,
    elements: tuple[str, ...] = TEMPERATURES,
) -> DataFrame:
    """Compute monthly mean temperatures per station, with `normal` and `anomaly` (null if too few baseline years)."""
    monthly = compute_monthly_means(lines, *elements).select(
        "station_id",
        "element",
        "year",
        "month",
        "n_days",
        col("mean").alias("mean_temperature"),
        climate_normal("mean", period, "station_id", "month", "element").alias(
            "normal"
        ),
    )
    return monthly.selectExpr("*", "mean_temperature - normal AS anomaly")


def compute_tmax_anomalies(
    lines: DataFrame, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Return the TMAX `anomaly` by `station_id`, `year` and `month`, used as input for trends, grids and maps."""
    anomalies = monthly_anomalies(lines, period, ("TMAX",)).filter(
        "anomaly IS NOT NULL"
    )
    return anomalies.select("station_id", "year", "month", "anomaly")


def pack_series(anomalies: DataFrame) -> DataFrame:
    """Return one row per station with its `first` and `last` month index and a `by_month` array with nulls for gaps."""
    entries = sort_array(collect_list(struct(month_index().alias("month"), "anomaly")))
    null_padding = "array_repeat(double(NULL), IF(i = 0, 0, entry.month - entries[i - 1].month - 1))"
    packed = anomalies.groupBy("station_id").agg(entries.alias("entries"))
    return packed.selectExpr(
        "station_id",
        "entries[0].month AS first",
        "element_at(entries, -1).month AS last",
        f"flatten(transform(entries, (entry, i) -> array_append({null_padding}, entry.anomaly))) AS by_month",
    )

"""Precipitation metrics: yearly extremes, monthly departures from normal and compound hot-dry months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from climaloom.functions.anomaly import is_above, is_below
from climaloom.functions.calendar import (
    BASELINE_PERIOD,
    MIN_DAYS_PER_YEAR,
    MONTHS,
    Period,
    decade,
)
from climaloom.functions.layout import MISSING
from climaloom.operators.baseline import MONTH_KEY, compute_normals
from climaloom.operators.lines import (
    clean_lines,
    compute_line_totals,
    filter_elements,
    slots,
    with_lookback,
)
from climaloom.operators.monthly import climate_normal, with_mean
from climaloom.plans.shaping import join_summary

WET_DAY_TENTHS = 10


def yearly_extremes(lines: DataFrame, min_days: int = MIN_DAYS_PER_YEAR) -> DataFrame:
    """Compute total precipitation, wet days, maximum 1-day and 5-day totals and longest dry spell per station-year."""
    days = slots(
        with_lookback(clean_lines(lines, "PRCP"), 4, "station_id", "year")
    ).filter("value >= 0")
    five_day_exprs = [f"lead_in[day + {offset}]" for offset in range(-1, 4)]
    monthly = days.groupBy("station_id", "year", "month", "month_length").agg(
        count("*").alias("n_days"),
        F.sum("value").alias("total"),
        F.max("value").alias("one_day"),
        expr(
            f"max(IF(least({', '.join(five_day_exprs)}) >= 0, {' + '.join(five_day_exprs)}, NULL)) AS five_days"
        ),
        expr(
            f"bit_or(IF(value < {WET_DAY_TENTHS}, 1L << (month_length - day), 0)) AS dry_bits"
        ),
    )
    # Encode the year as a bit string with 1 for each dry day; the longest dry spell is the longest run of ones.
    dry_days_sql = "map_from_entries(collect_list(struct(month, lpad(bin(dry_bits), month_length, '0'))))"
    month_bits_sql = ", ".join(f"coalesce(dry_days[{month}], '0')" for month in MONTHS)
    yearly = monthly.groupBy("station_id", "year").agg(
        expr("int(sum(n_days)) AS n_days"),
        expr("sum(total) / 10D AS total_precip"),
        expr("int(sum(n_days - bit_count(dry_bits))) AS wet_days"),
        expr("max(one_day) / 10D AS max_1day"),
        expr("max(five_days) / 10D AS max_5day"),
        expr(f"{dry_days_sql} AS dry_days"),
    )
    longest_spell_sql = (
        f"length(array_max(split(concat({month_bits_sql}), '0+'))) AS longest_dry_spell"
    )
    return (
        yearly.filter(col("n_days") >= min_days)
        .selectExpr("*", longest_spell_sql)
        .drop("dry_days")
    )


def compute_monthly_departures(
    lines: DataFrame, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Compare each station-month's observed precipitation with the baseline normal for the same days."""
    prcp_lines = filter_elements(lines, "PRCP").filter("year IS NOT NULL")
    days = slots(
        join_summary(prcp_lines, compute_normals(lines, period, ("PRCP",)), MONTH_KEY)
    ).filter("means[day - 1] IS NOT NULL")
    monthly = days.groupBy("station_id", "year", "month").agg(
        count("*").alias("n_observations"),
        expr("sum(value) / 10D AS total_precip"),
        expr("sum(means[day - 1]) AS expected_precip"),
    )
    total = col("total_precip")
    expected = col("expected_precip")
    return monthly.withColumns(
        {
            "anomaly": total - expected,
            "pct_of_normal": when(is_above(expected, 0), 100 * total / expected),
        }
    )


def count_hot_dry_months(
    lines: DataFrame, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Count months per decade that were hot (over 1 °C above normal), dry (under 50% of normal rainfall) or both.

    `dependence` is the ratio of observed hot-dry months to the number expected if the two were independent.
    """
    valid_condition = f"value >= 0 OR (value != {MISSING} AND element = 'TMAX')"
    monthly = (
        with_mean(
            compute_line_totals(clean_lines(lines, "TMAX", "PRCP"), valid_condition)
        )
        .repartition("station_id", "month")
        .groupBy("station_id", "year", "month")
        .agg(
            *(
                expr(f"max(IF(element = '{e}', mean, NULL)) AS {e.lower()}")
                for e in ("TMAX", "PRCP")
            )
        )
        .filter("tmax IS NOT NULL AND prcp IS NOT NULL")
    )
    classified = monthly.select(
        decade(),
        is_above(
            col("tmax") - climate_normal("tmax", period, "station_id", "month"), 1
        ).alias("hot"),
        is_below(
            col("prcp") - climate_normal("prcp", period, "station_id", "month") / 2, 0
        ).alias("dry"),
    )
    counts = (
        classified.filter("hot IS NOT NULL")
        .groupBy("decade")
        .agg(
            count("*").alias("n_months"),
            expr("count_if(hot) AS hot_months"),
            expr("count_if(dry) AS dry_months"),
            expr("count_if(hot AND dry) AS hot_dry_months"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(double(hot_dry_months) * n_months, double(hot_months) * dry_months) AS dependence",
    )

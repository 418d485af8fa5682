"""Monthly temperature anomalies by country, updated from the report feed and ranked against prior years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    struct,
    when,
)

from climaloom.functions.anomaly import billionths
from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import (
    LINE_KEY,
    MISSING,
    TEMPERATURES,
    country_code,
    day_value_sql,
)
from climaloom.operators.daily_reports import get_latest_reports, delay_days
from climaloom.operators.lines import clean_lines
from climaloom.operators.monthly import climate_normal, with_mean

_SERIES_KEY = ("country_code", "element", "month")


def aggregate_country_months(
    lines: DataFrame, reports: DataFrame, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Average station anomalies by country, element, year and month. `is_new` flags rows that include a report.

    The latest report is only used to fill a day that has no daily value. Future-dated reports never fill a day.
    """
    masked_reports = reports.withColumn(
        "reading", when(delay_days() >= 0, col("reading"))
    )
    monthly_reports = (
        get_latest_reports(
            masked_reports.filter(col("element_code").isin(*TEMPERATURES))
        )
        .filter("reading IS NOT NULL")
        .selectExpr(
            "*",
            "year(obs_date) AS year",
            "month(obs_date) AS month",
            "element_code AS element",
        )
        .groupBy(*LINE_KEY)
        .agg(expr("collect_list(struct(day(obs_date) AS day, reading)) AS reports"))
    )
    fill_values_sql = f"filter(coalesce(reports, array()), report -> {day_value_sql('report.day')} IS NULL).reading"
    totals = (
        clean_lines(lines, *TEMPERATURES)
        .join(monthly_reports, list(LINE_KEY), "full")
        .selectExpr("*", f"{fill_values_sql} AS added")
        .selectExpr(
            "*",
            f"filter(coalesce(values, array()), value -> value != {MISSING}) || added AS days",
        )
        .selectExpr(
            *LINE_KEY,
            "size(added) > 0 AS is_new",
            "size(days) AS n_days",
            "aggregate(days, 0L, (so_far, value) -> so_far + value) AS total",
        )
    )
    anomaly = col("mean") - climate_normal(
        "mean", period, "station_id", "month", "element"
    )
    station_months = with_mean(totals).withColumns(
        {"anomaly": anomaly, "country_code": country_code()}
    )
    return (
        station_months.filter("anomaly IS NOT NULL")
        .groupBy(*_SERIES_KEY, "year")
        .agg(
            count("*").alias("n_stations"),
            avg("anomaly").alias("anomaly"),
            bool_or("is_new").alias("is_new"),
        )
    )


def rank_new_months(country_months: DataFrame, countries: DataFrame) -> DataFrame:
    """Rank each new country-month against the same month in prior years, and find the most recent warmer year."""
    prior_years_window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_months = (
        country_months.withColumn("level", billionths(col("anomaly")))
        .withColumn(
            "earlier", collect_list(struct("year", "level")).over(prior_years_window)
        )
        .filter("is_new")
        .selectExpr(
            "*", "filter(earlier, other -> other.level > level).year AS warmer_years"
        )
    )
    return new_months.join(countries, "country_code", "left").selectExpr(
        "country_code",
        "element",
        "year",
        "month",
        "country_name",
        "n_stations",
        "anomaly",
        "size(earlier) AS n_earlier",
        "size(warmer_years) + 1 AS rank",
        "array_max(warmer_years) AS warmest_since",
    )

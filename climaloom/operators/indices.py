"""Annual temperature indices per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from climaloom.functions.calendar import MIN_DAYS_PER_YEAR, month_index
from climaloom.functions.layout import TEMPERATURES
from climaloom.operators.lines import clean_lines, slots, build_station_days
from climaloom.operators.neighbours import get_located_stations


def annual_indices(lines: DataFrame, min_days: int = MIN_DAYS_PER_YEAR) -> DataFrame:
    """Compute the standard temperature indices per station-year from days that have both TMAX and TMIN."""
    days = build_station_days(lines, *TEMPERATURES).filter(
        "tmax IS NOT NULL AND tmin IS NOT NULL"
    )
    # Thresholds are in tenths of a degree. Degree days use a base daily mean of 18 °C, i.e. tmax + tmin = 360.
    indices = days.groupBy("station_id", "year").agg(
        expr("int(count(*)) AS n_days"),
        expr("int(count_if(tmin < 0)) AS frost_days"),
        expr("int(count_if(tmax < 0)) AS ice_days"),
        expr("int(count_if(tmax > 250)) AS summer_days"),
        expr("int(count_if(tmin > 200)) AS tropical_nights"),
        expr("sum(tmax - tmin) / (10D * count(*)) AS mean_range"),
        expr("sum(greatest(360 - (tmax + tmin), 0)) / 20D AS heating_degree_days"),
        expr("sum(greatest((tmax + tmin) - 360, 0)) / 20D AS cooling_degree_days"),
    )
    return indices.filter(col("n_days") >= min_days)


def compute_frost_free_seasons(
    lines: DataFrame, stations: DataFrame, min_days: int = MIN_DAYS_PER_YEAR
) -> DataFrame:
    """Find the last frost before midyear, the first after it and the days in between, per located station and year.

    In the southern hemisphere, a year runs from July to June and is labelled by its starting calendar year. If a
    half-year has no frost, the season extends to that end of the year.
    """
    month_offsets = get_located_stations(stations).selectExpr(
        "station_id", "IF(latitude < 0, 6, 0) AS months_late"
    )
    tmin_lines = clean_lines(lines, "TMIN").join(month_offsets, "station_id")
    days = slots(
        tmin_lines.withColumn("local_month", month_index() - col("months_late"))
    )
    yearly = days.groupBy(
        "station_id", "months_late", expr("int(local_month DIV 12) AS year")
    ).agg(
        expr("int(count(*)) AS n_days"),
        expr("max(IF(value < 0 AND local_month % 12 < 6, date, NULL)) AS last_frost"),
        expr("min(IF(value < 0 AND local_month % 12 >= 6, date, NULL)) AS first_frost"),
    )
    season_start = "coalesce(last_frost + 1, make_date(year, months_late + 1, 1))"
    season_end = "coalesce(first_frost, make_date(year + 1, months_late + 1, 1))"
    return yearly.filter(col("n_days") >= min_days).selectExpr(
        "station_id",
        "year",
        "n_days",
        "last_frost",
        "first_frost",
        f"datediff({season_end}, {season_start}) AS frost_free_days",
    )

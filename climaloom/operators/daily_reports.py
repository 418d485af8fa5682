"""Transformations for daily reports: individual readings that stations send before a month is complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    datediff,
    expr,
    lit,
    map_from_entries,
)

from climaloom.functions.calendar import is_real_month, utc_date
from climaloom.functions.layout import (
    ELEMENTS,
    FILE_SUFFIX,
    LINE_KEY,
    MISSING,
    N_SLOTS,
    VALUE_WIDTH,
    country_code,
    format_line,
    day_value_sql,
)
from climaloom.operators.baseline import MONTH_KEY
from climaloom.operators.lines import clean_lines, filter_elements
from climaloom.operators.scoring import with_scores
from climaloom.plans.lineage import checkpoint
from climaloom.plans.shaping import prevent_inlining, skew_safe_semi_join


def latest_reading(condition: str = "true") -> Column:
    """Return an aggregate for the last received reading matching the SQL `condition`, or null if it is missing."""
    return expr(
        f"nullif(max(IF({condition}, struct(received_at, report_id, reading), NULL)).reading, {MISSING})"
    )


def delay_days() -> Column:
    """Return the days from observation to receipt (in UTC). The delay is negative for future-dated reports."""
    return datediff(utc_date("received_at"), "obs_date")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest `reading` per station, date and element. A correction to missing retracts the value."""
    key_cols = ["station_id", "obs_date", "element_code"]
    return (
        reports.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(latest_reading().alias("reading"))
    )


def _with_line_columns(reports: DataFrame) -> DataFrame:
    return reports.selectExpr(
        "*",
        "year(obs_date) AS year",
        "month(obs_date) AS month",
        "day(obs_date) AS day",
        "element_code AS element",
        f"nullif(reading, {MISSING}) AS value",
    )


def score_reports(reports: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score reports against a packed baseline, adding the `with_scores` columns. Missing readings get no score."""
    return with_scores(
        _with_line_columns(reports).join(baseline, list(MONTH_KEY), "left")
    )


def _group_by_month(readings: DataFrame) -> DataFrame:
    months = readings.groupBy(*LINE_KEY).agg(
        expr("collect_list(struct(day, value)) AS entries")
    )
    return months.select(
        *LINE_KEY, prevent_inlining(map_from_entries("entries")).alias("value_by_day")
    )


def pack_monthly_lines(reports: DataFrame) -> DataFrame:
    """Format the latest reports as station lines with a `file_name`, dropping rows the layout cannot represent."""
    fits_layout = (
        col("station_id").rlike(r"^[A-Za-z0-9]{11}\z")
        & col("element").rlike(r"^[A-Za-z0-9]{4}\z")
        & is_real_month()
        & col("value").between(MISSING + 1, 10**VALUE_WIDTH - 1)
    )
    return _group_by_month(
        _with_line_columns(get_latest_reports(reports)).filter(fits_layout)
    ).select(
        concat("station_id", lit(FILE_SUFFIX)).alias("file_name"),
        *LINE_KEY,
        format_line(col("value_by_day")).alias("line_text"),
    )


def filter_reported_lines(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Keep lines whose station, valid month and element have a report. Other months are dropped before the shuffle."""
    join_keys = checkpoint(
        _with_line_columns(reports).filter(is_real_month()).select(*LINE_KEY).distinct()
    )
    # Safe to broadcast: there are at most 108,000 valid months, regardless of report volume.
    months = broadcast(join_keys.select("year", "month").distinct())
    return skew_safe_semi_join(
        lines.join(months, ["year", "month"], "left_semi"), join_keys, LINE_KEY
    )


def compare_with_lines(reports: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile the latest readings with the lines' daily values, counting matches and mismatches per reported month."""
    readings = filter_elements(
        _with_line_columns(get_latest_reports(reports)), *ELEMENTS
    ).filter("value IS NOT NULL")
    monthly_reports = checkpoint(_group_by_month(readings))
    matched_lines = clean_lines(
        skew_safe_semi_join(lines, monthly_reports, LINE_KEY), *ELEMENTS
    )
    days = (
        monthly_reports.join(matched_lines, list(LINE_KEY), "left")
        .selectExpr("*", f"explode(sequence(1, {N_SLOTS})) AS day")
        .selectExpr(
            *LINE_KEY,
            "bigint(value_by_day[day]) AS reported",
            f"{day_value_sql('day')} AS recorded",
        )
    )
    return days.groupBy(*LINE_KEY).agg(
        expr("int(count_if(reported = recorded)) AS n_agreeing"),
        expr("int(count_if(reported != recorded)) AS n_differing"),
        expr(
            "int(count_if(reported IS NOT NULL AND recorded IS NULL)) AS n_only_reported"
        ),
        expr(
            "int(count_if(reported IS NULL AND recorded IS NOT NULL)) AS n_only_in_line"
        ),
        expr("max(abs(reported - recorded)) / 10D AS largest_difference"),
    )


def summarize_delays_by_country(reports: DataFrame) -> DataFrame:
    """Compute exact delay percentiles (in days) and counts of duplicate and future-dated reports per country."""
    valid_reports = reports.dropna(subset=["station_id", "obs_date"])
    deduped = valid_reports.groupBy(
        "report_id", country_code().alias("country_code"), delay_days().alias("delay")
    ).count()
    histogram = deduped.groupBy("country_code", "delay").agg(
        count("*").alias("n"), F.sum("count").alias("n_deliveries")
    )
    valid_delay_sql = "IF(delay >= 0, delay, NULL)"
    return histogram.groupBy("country_code").agg(
        expr("sum(n) AS n_reports"),
        expr("sum(n_deliveries - n) AS n_repeats"),
        expr("sum(IF(delay < 0, n, 0)) AS n_future"),
        expr(f"percentile({valid_delay_sql}, 0.5, n) AS median_days"),
        expr(f"percentile({valid_delay_sql}, 0.99, n) AS p99_days"),
        expr(f"max({valid_delay_sql}) AS max_days"),
    )

"""Correlation between monthly maximum temperature and monthly precipitation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, expr, lit, when

from climaloom.functions.statistics import correlation_p_value, pearson, slope
from climaloom.operators.lines import compute_line_totals, filter_elements

MIN_P_VALUE = 1e-12


def station_months(lines: DataFrame) -> DataFrame:
    """Compute `avg_tmax` and `total_precip` for each station-month with both TMAX and PRCP observations."""
    return (
        compute_line_totals(filter_elements(lines, "TMAX", "PRCP"))
        .filter("n_days > 0")
        .selectExpr("*", "element = 'TMAX' AS is_tmax")
        .groupBy("station_id", "year", "month")
        .agg(
            expr(
                "sum(IF(is_tmax, total, NULL)) / (10D * sum(IF(is_tmax, n_days, NULL))) AS avg_tmax"
            ),
            expr("sum(IF(is_tmax, NULL, total)) / 10D AS total_precip"),
        )
        .filter("avg_tmax IS NOT NULL AND total_precip IS NOT NULL")
    )


def summarize_by_year(monthly_stats: DataFrame) -> DataFrame:
    """Aggregate station-months by year into an unweighted mean temperature and total precipitation."""
    return monthly_stats.groupBy("year").agg(
        avg("avg_tmax").alias("yearly_avg_temp"),
        F.sum("total_precip").alias("yearly_total_precip"),
    )


def compute_network_correlation(monthly_stats: DataFrame) -> DataFrame:
    """Return one row with the correlation over all station-months, its p-value and a text interpretation."""
    r = col("correlation")
    summary = monthly_stats.agg(
        pearson("avg_tmax", "total_precip").alias("correlation"),
        count("*").alias("n_samples"),
    )
    return summary.withColumn(
        "p_value", correlation_p_value(r, col("n_samples"))
    ).select(
        lit("global").alias("analysis"),
        r,
        expr(f"IF(p_value < {MIN_P_VALUE}, 0, p_value) AS p_value"),
        "n_samples",
        describe_correlation(r).alias("interpretation"),
    )


def describe_correlation(r: Column) -> Column:
    """Label a correlation's strength and sign using the conventional thresholds of 0.1, 0.3 and 0.5 (Cohen, 1988)."""
    abs_r = F.abs(r)
    strength = (
        when(abs_r < 0.1, "Negligible")
        .when(abs_r < 0.3, "Weak")
        .when(abs_r < 0.5, "Moderate")
        .otherwise("Strong")
    )
    sign = when(r < 0, "negative").when(r > 0, "positive")
    return when(r.isNull(), "Undefined correlation").otherwise(
        concat_ws(" ", strength, sign, lit("correlation"))
    )


def correlate_by_station_month(
    monthly_stats: DataFrame, min_years: int = 10
) -> DataFrame:
    """Compute correlation and slope across years per station and calendar month, which controls for seasonality."""
    return (
        monthly_stats.filter("year IS NOT NULL AND month >= 1 AND month <= 12")
        .groupBy("station_id", "month")
        .agg(
            expr("int(count(*)) AS n_years"),
            pearson("avg_tmax", "total_precip").alias("correlation"),
            slope("avg_tmax", "total_precip").alias("slope"),
        )
        .filter(col("n_years") >= min_years)
    )

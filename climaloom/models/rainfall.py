"""Fit precipitation distributions to estimate extreme rainfall return levels and drought severity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    log1p,
    pandas_udf,
    row_number,
    when,
)

from climaloom.functions.calendar import BASELINE_PERIOD, MIN_DAYS_PER_YEAR, Period
from climaloom.functions.gamma import gamma_cdf, fit_shape, normal_quantile
from climaloom.operators.baseline import MONTH_KEY
from climaloom.operators.lines import clean_lines, compute_line_totals
from climaloom.operators.monthly import PLAUSIBLE_RAIN_CONDITION, with_mean

EULER_CONSTANT = 0.5772156649
MAX_INDEX = 3.09


def estimate_return_levels(
    lines: DataFrame, return_periods: Sequence[int] = (10, 100), min_years: int = 10
) -> DataFrame:
    """Estimate N-year daily rainfall return levels from an L-moments Gumbel fit to each station's annual maxima."""
    months = compute_line_totals(
        clean_lines(lines, "PRCP"), PLAUSIBLE_RAIN_CONDITION
    ).repartition("station_id")
    annual_maxima = months.groupBy("station_id", "year").agg(
        F.sum("n_days").alias("n_days"), F.max("highest").alias("wettest")
    )
    ranked = annual_maxima.where(col("n_days") >= MIN_DAYS_PER_YEAR).withColumn(
        "rank", row_number().over(Window.partitionBy("station_id").orderBy("wettest"))
    )
    # Rank r has r - 1 values below it and n - r above, so the pairwise differences can be summed without a self-join.
    stations = ranked.groupBy("station_id").agg(
        count("*").alias("n"),
        expr("avg(wettest) / 10 AS mean"),
        expr(
            "(2 * sum(bigint(rank) * wettest) - (count(*) + 1) * sum(wettest)) / 10 AS differences"
        ),
    )
    fitted = (
        stations.where(col("n") >= max(min_years, 2))
        .selectExpr("*", "differences / (n * (n - 1) * ln(2)) AS scale")
        .selectExpr(
            "station_id",
            "int(n) AS n_years",
            f"mean - {EULER_CONSTANT}D * scale AS location",
            "scale",
        )
    )
    levels = (
        f"location - scale * ln(-ln(1 - 1 / {years:d})) AS level_{years}"
        for years in return_periods
    )
    return fitted.selectExpr("*", *levels)


def compute_spi(
    lines: DataFrame,
    period: Period = BASELINE_PERIOD,
    min_days: int = 25,
    min_wet_months: int = 10,
) -> DataFrame:
    """Return each station-month's precipitation as a z-score, `precip_index`, under a gamma fit to its calendar month.

    This is the one-month Standardized Precipitation Index (McKee, Doesken and Kleist, 1993).
    """
    months = with_mean(
        compute_line_totals(clean_lines(lines, "PRCP"), PLAUSIBLE_RAIN_CONDITION),
        min_days,
    )
    window = Window.partitionBy(*MONTH_KEY)
    wet_precip = when(period.holds_year() & (col("total") > 0), col("mean"))
    is_dry = when(period.holds_year(), (col("total") == 0).cast("double"))
    can_fit = (count(wet_precip).over(window) >= min_wet_months) & (
        F.min(wet_precip).over(window) < F.max(wet_precip).over(window)
    )
    # Compute log(mean) - mean(log) in a form that avoids catastrophic cancellation when the values are nearly equal.
    relative_deviation = wet_precip / col("wet_mean") - 1
    fitted = (
        months.withColumns(
            {
                "dry_share": avg(is_dry).over(window),
                "wet_mean": avg(wet_precip).over(window),
            }
        )
        .withColumn("can_fit", can_fit)
        .where("can_fit")
        .withColumn(
            "log_gap", avg(relative_deviation - log1p(relative_deviation)).over(window)
        )
    )
    spi = pandas_udf(_precipitation_index, "double")(
        expr("mean / wet_mean"), "log_gap", "dry_share"
    )
    return fitted.select(
        "station_id",
        "year",
        "month",
        col("mean").alias("mean_precip"),
        spi.alias("precip_index"),
    )


def _precipitation_index(
    relative_rain: pd.Series, log_gap: pd.Series, dry_share: pd.Series
) -> pd.Series:
    unique_log_gaps, inverse_idx = np.unique(log_gap, return_inverse=True)
    shape = fit_shape(unique_log_gaps)[inverse_idx]
    probability = dry_share + (1 - dry_share) * gamma_cdf(
        shape, shape * relative_rain.to_numpy()
    )
    return pd.Series(
        normal_quantile(probability.to_numpy()).clip(-MAX_INDEX, MAX_INDEX)
    )

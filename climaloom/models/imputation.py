"""Impute missing daily maximum temperatures."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, make_date

from climaloom.functions.layout import (
    MISSING,
    TEMPERATURES,
    median_value,
    day_value_sql,
)
from climaloom.functions.statistics import root_mean_square
from climaloom.operators.lines import pivot_elements
from climaloom.operators.monthly import MIN_DAYS_PER_MONTH
from climaloom.plans.lineage import checkpoint
from climaloom.plans.linear import fit_linear

log = logging.getLogger(__name__)

HOLDOUT_DAY = 15

# Regression predictors, as (element, offset in days).
_PREDICTORS = (
    ("tmax", -2),
    ("tmax", -1),
    ("tmax", 1),
    ("tmax", 2),
    ("tmin", -1),
    ("tmin", 0),
    ("tmin", 1),
)

# Values more than this many tenths of a degree from the monthly median are ignored as measurement errors.
_MAX_DEPARTURE = 180


def impute_tmax(lines: DataFrame, holdout_day: int = HOLDOUT_DAY) -> DataFrame:
    """Return an `estimate` for each missing day and the `holdout_day` of every station-month with enough TMAX values.

    A single regression, trained on all remaining days, predicts a day's departure from the monthly median from the
    surrounding TMAX and TMIN departures. The holdout day is masked before any features are computed; its `actual`
    value is used only to compute the logged RMSE.
    """
    n_values = expr(f"size(filter(tmax, value -> value != {MISSING}))")
    masked_tmax = f"transform(tmax, (value, i) -> IF(i = {holdout_day - 1:d} OR value = {MISSING}, NULL, value))"
    months = checkpoint(
        pivot_elements(lines, *TEMPERATURES)
        .filter(n_values >= MIN_DAYS_PER_MONTH)
        .withColumns(
            {
                "hidden": expr(day_value_sql(holdout_day, "tmax")),
                "tmax": expr(masked_tmax),
            }
        )
        .withColumns(
            {f"{element}_level": median_value(element) for element in ("tmax", "tmin")}
        )
    )

    features = {
        f"witness_{i}": _departure_sql(*predictor)
        for i, predictor in enumerate(_PREDICTORS)
    }
    days = months.selectExpr("*", "explode(sequence(1, size(tmax))) AS day").selectExpr(
        "*",
        f"{_departure_sql('tmax', 0)} AS departure",
        *(f"{feature} AS {name}" for name, feature in features.items()),
    )
    departure = fit_linear(
        days.filter("tmax[day - 1] IS NOT NULL"), list(features), "departure"
    )
    estimates = days.filter("tmax[day - 1] IS NULL").select(
        "station_id",
        make_date("year", "month", "day").alias("date"),
        expr(f"IF(day = {holdout_day:d}, hidden / 10D, NULL) AS actual"),
        (col("tmax_level") / 10 + departure).alias("estimate"),
    )
    metrics = estimates.agg(
        count("actual"), root_mean_square(expr("estimate - actual"))
    ).first()
    log.info("%s hidden days: RMSE %s °C", *metrics)
    return estimates


def _departure_sql(element: str, offset: int) -> str:
    """Return SQL for the departure in degrees from the monthly median at `day` + `offset`; 0 if missing or an outlier."""
    tenths = f"(get({element}, day + {offset - 1}) - {element}_level)"
    return f"IF(abs({tenths}) <= {_MAX_DEPARTURE}, {tenths} / 10D, 0D)"

"""Forecast next-day maximum temperature from each station's history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from climaloom.functions.layout import MISSING, median_value
from climaloom.functions.statistics import root_mean_square
from climaloom.operators.lines import slots, build_station_records, with_lookback
from climaloom.plans.lineage import checkpoint
from climaloom.plans.linear import fit_linear

log = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2020

# Changes of more than this many degrees are treated as measurement errors.
_MAX_CHANGE = 15
_RECENT_DAYS = 10
_FEATURES = ("day_before", "recent", "climate")


def forecast_next_day(
    lines: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return a `forecast` for each daily TMAX from `first_test_year` on whose previous day has a value.

    A single linear model for all stations is trained on earlier years. It starts from the last value, unless that is
    an outlier, and regresses the next change on the differences to the preceding value, the recent mean, and the same
    month in earlier years. The test RMSE is logged alongside that of a persistence baseline.
    """
    month_window = Window.partitionBy("station_id", "month").orderBy("year")
    climatology = (
        avg(median_value()).over(
            month_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        / 10
    )
    records = build_station_records(lines, "TMAX").withColumn("climate", climatology)
    lookback_degrees = F.expr(
        f"transform(lead_in, value -> IF(value != {MISSING}, value / 10D, NULL))"
    )
    months = with_lookback(records, _RECENT_DAYS, "station_id").withColumn(
        "lead_in", lookback_degrees
    )
    days = _with_features(checkpoint(months))

    training = days.filter(col("year") < first_test_year)
    test = days.filter(col("year") >= first_test_year)
    change = fit_linear(training, [f"to_{feature}" for feature in _FEATURES], "change")
    forecasts = test.select(
        "station_id",
        "date",
        "actual",
        "previous",
        (col("start") + change).alias("forecast"),
    )

    errors = (
        root_mean_square(col(prediction) - col("actual"))
        for prediction in ("forecast", "previous")
    )
    metrics = forecasts.agg(F.count("*"), *errors).first()
    log.info(
        "%s forecasts: RMSE %s °C, against %s for repeating the day before", *metrics
    )
    return forecasts


def _with_features(months: DataFrame) -> DataFrame:
    """Return the base value `start`, the features and the target `change` for each day whose previous day has a value."""

    def lag_sql(n_days: int) -> str:
        return f"get(lead_in, slot + {_RECENT_DAYS - n_days})"

    def clip_sql(change: str) -> str:
        return f"least(greatest(coalesce({change}, 0), -{_MAX_CHANGE}), {_MAX_CHANGE})"

    lags = {f"ago_{n_days}": lag_sql(n_days) for n_days in range(2, _RECENT_DAYS + 1)}
    total = " + ".join(f"coalesce({name}, 0)" for name in lags)
    count = " + ".join(f"int({name} IS NOT NULL)" for name in lags)
    # If the last value is far from every available predictor, treat it as an outlier and use the nearest predictor.
    min_difference = (
        f"least({', '.join(f'abs({feature} - previous)' for feature in _FEATURES)})"
    )
    nearest = f"CASE least_gap {' '.join(f'WHEN abs({feature} - previous) THEN {feature}' for feature in _FEATURES)} END"
    return (
        slots(months)
        .selectExpr("*", "value / 10D AS actual", f"{lag_sql(1)} AS previous")
        .filter("previous IS NOT NULL")
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in lags.items()))
        .selectExpr(
            "*", "ago_2 AS day_before", f"try_divide({total}, {count}) AS recent"
        )
        .selectExpr("*", f"{min_difference} AS least_gap")
        .selectExpr("*", f"IF(least_gap > {_MAX_CHANGE}, {nearest}, previous) AS start")
        .selectExpr(
            "*",
            *(
                f"{clip_sql(f'{feature} - start')} AS to_{feature}"
                for feature in _FEATURES
            ),
        )
        .selectExpr("*", f"{clip_sql('actual - start')} AS change")
    )

"""Predict suspect temperature readings with a model trained on historical quality flags."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit

from climaloom.functions.calendar import is_real_month
from climaloom.functions.layout import (
    LINE_KEY,
    TEMPERATURES,
    median_value,
    slot_flag,
    day_value_sql,
)
from climaloom.operators.lines import (
    get_latest_lines,
    filter_elements,
    slots,
    with_values,
)
from climaloom.plans.linear import fit_logistic_weights, weighted_sum
from climaloom.plans.shaping import join_summary

FIRST_SCORED_YEAR = 2015

# Zero-based ordinal features, as name -> (SQL expression, number of levels). Raw values are in tenths of a degree.
_FEATURES = {
    # Absolute deviation from the monthly median, in bins of 3 °C.
    "departure": ("abs(value - median) DIV 30", 10),
    # The smaller of the absolute differences from the previous and next day.
    "jump": ("coalesce(least(abs(value - before), abs(value - after)), 0) DIV 30", 8),
    # Number of identical values among the four surrounding days.
    "repeats": (
        " + ".join(
            f"int(value <=> get(values, day + {offset - 1}))"
            for offset in (-2, -1, 1, 2)
        ),
        5,
    ),
    # Whether the day's TMIN exceeds its TMAX.
    "crossed": ("int(IF(element = 'TMAX', partner > value, partner < value))", 2),
}


def predict_quality_flags(
    lines: DataFrame, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return the probability (`score`) of failing a quality check for each dated temperature from `first_scored_year` on.

    A logistic regression is trained on earlier years, with features derived from the values alone. There are only 800
    feature combinations, so the training data is aggregated in one pass and the fit iterates on the counts.
    """
    temperatures = filter_elements(lines, *TEMPERATURES).where(is_real_month())
    training = _with_features(temperatures.where(col("year") < first_scored_year))
    score = _fit_logistic_regression(training.groupBy(*_FEATURES, "flagged").count())
    return _with_features(temperatures.where(col("year") >= first_scored_year)).select(
        "line_id",
        "day",
        "station_id",
        "element",
        F.expr("value / 10D AS temperature"),
        "flagged",
        score.alias("score"),
    )


def _with_features(lines: DataFrame) -> DataFrame:
    opposite_element = get_latest_lines(lines).selectExpr(
        "station_id",
        "year",
        "month",
        "IF(element = 'TMAX', 'TMIN', 'TMAX') AS element",
        "values AS partner_values",
    )
    paired = with_values(
        join_summary(lines, opposite_element, LINE_KEY, "left")
    ).withColumn("median", median_value())
    days = (
        slots(paired)
        .where("date IS NOT NULL")
        .withColumns(
            {
                "flagged": slot_flag("qflag").isNotNull(),
                "partner": F.expr(day_value_sql("day", "partner_values")),
                "before": F.expr(day_value_sql("day - 1")),
                "after": F.expr(day_value_sql("day + 1")),
            }
        )
    )
    return days.selectExpr(
        "*",
        *(
            f"int(least(coalesce({expr}, 0), {n_levels - 1})) AS {name}"
            for name, (expr, n_levels) in _FEATURES.items()
        ),
    )


def _fit_logistic_regression(counts: DataFrame) -> Column:
    """Return the fitted probability as an expression over the features, or 0.5 if either class is missing."""
    table = (
        counts.toArrow()
        .sort_by([(name, "ascending") for name in counts.columns])
        .to_pandas()
    )
    if table["flagged"].nunique() < 2:
        return lit(0.5)
    # Thermometer encoding gives each threshold its own weight, so a level unseen in training scores like the one below.
    thresholds = [
        (name, level)
        for name, (_, n_levels) in _FEATURES.items()
        for level in range(1, n_levels)
    ]
    features = np.column_stack(
        [np.ones(len(table)), *(table[name] >= level for name, level in thresholds)]
    )
    weights = fit_logistic_weights(
        features, table["flagged"].to_numpy(), table["count"].to_numpy()
    )
    log_odds = weighted_sum(
        ["1", *(f"int({name} >= {level})" for name, level in thresholds)], weights
    )
    return 1 / (1 + exp(-log_odds))

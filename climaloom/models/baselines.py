"""Alternatives to calendar-day mean baselines, for gross outliers, noisy series and stations with no history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, pandas_udf

from climaloom.functions.anomaly import TOLERANCE
from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.geo import CELL_KEY
from climaloom.functions.layout import TEMPERATURES
from climaloom.functions.statistics import clamp
from climaloom.operators.baseline import MONTH_KEY
from climaloom.operators.lines import (
    clean_lines,
    compute_line_totals,
    filter_elements,
    slots,
)
from climaloom.operators.neighbours import get_located_stations
from climaloom.plans.lineage import checkpoint
from climaloom.plans.linear import cross_products, fit_linear, to_symmetric_matrices

_CYCLE_TERMS = ("intercept", "cos1", "sin1", "cos2", "sin2")


def compute_sigma_clipped_baseline(
    lines: DataFrame, period: Period = BASELINE_PERIOD, max_z: float = 3
) -> DataFrame:
    """Compute mean and standard deviation per station, month and element after iterative sigma clipping at `max_z`.

    Clipping runs to convergence on a histogram of the raw values. The five-character field limits their cardinality,
    so the histogram stays small however many observations a station has, and the data is scanned only once.
    """
    in_period = (
        filter_elements(lines, *TEMPERATURES)
        .where(period.holds_year())
        .where("month >= 1 AND month <= 12")
    )
    value_counts = slots(in_period).groupBy(*MONTH_KEY, "value").count()
    histograms = value_counts.groupBy(*MONTH_KEY).agg(
        expr("collect_list(struct(value, count)) AS bars")
    )

    @pandas_udf(
        "n_kept bigint, n_removed bigint, rounds int, avg_temperature double, stddev_temperature double"
    )
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return _clip_histograms(values, counts, max_z)

    return histograms.withColumn("clipped", clip("bars.value", "bars.count")).select(
        *MONTH_KEY, "clipped.*"
    )


def _clip_histograms(
    values: pd.Series, counts: pd.Series, max_z: float
) -> pd.DataFrame:
    """Sigma-clip all histograms in a batch at once by concatenating them into flat arrays."""
    group = np.repeat(np.arange(len(values)), values.map(len))
    value = np.concatenate(values.tolist()).astype(float)
    count = np.concatenate(counts.tolist())
    n_initial = np.bincount(group, count)
    n_rounds = np.zeros(len(values), np.int32)
    while True:
        n = np.bincount(group, count)
        mean = np.bincount(group, count * value) / n
        deviation = np.abs(value - mean[group])
        stddev = np.sqrt(
            np.bincount(group, count * deviation**2) / np.maximum(n - 1, 1)
        )
        is_outlier = (
            (count > 0)
            & (stddev[group] > 0)
            & (deviation >= (max_z + TOLERANCE) * stddev[group])
        )
        if not is_outlier.any():
            break
        count[is_outlier] = 0
        n_rounds[np.unique(group[is_outlier])] += 1
    return pd.DataFrame(
        {
            "n_kept": n.astype(np.int64),
            "n_removed": (n_initial - n).astype(np.int64),
            "rounds": n_rounds,
            "avg_temperature": mean / 10,
            "stddev_temperature": np.where(n > 1, stddev / 10, np.nan),
        }
    )


def fit_seasonal_cycles(
    lines: DataFrame, period: Period = BASELINE_PERIOD, min_days: int = 365
) -> DataFrame:
    """Fit two annual harmonics to the daily values per station and element, returning the coefficients and `rmse`."""
    daily = slots(clean_lines(lines.where(period.holds_year()), *TEMPERATURES))
    terms = (
        daily.selectExpr(
            "station_id",
            "element",
            "month",
            "value",
            "2 * pi() * dayofyear(date) / 365.25D AS angle",
        )
        .selectExpr(
            "*",
            "1D AS intercept",
            "cos(angle) AS cos1",
            "sin(angle) AS sin1",
            "double(value) AS tenths",
        )
        .selectExpr("*", "2 * cos1 * cos1 - 1 AS cos2", "2 * sin1 * cos1 AS sin2")
    )
    series_stats = terms.groupBy("station_id", "element").agg(
        F.count("*").alias("n_days"),
        expr("bit_count(bit_or(1 << month)) AS n_months"),
        cross_products([*_CYCLE_TERMS, "tenths"]).alias("sums"),
    )
    solve_udf = pandas_udf(
        _solve_cycles, ", ".join(f"{name} double" for name in (*_CYCLE_TERMS, "rmse"))
    )
    eligible_series = series_stats.where(f"n_days >= {min_days:d} AND n_months = 12")
    return eligible_series.withColumn("fit", solve_udf("sums")).select(
        "station_id", "element", "n_days", "fit.*"
    )


def _solve_cycles(sums: pd.Series) -> pd.DataFrame:
    gram = to_symmetric_matrices(np.stack(sums), len(_CYCLE_TERMS) + 1)
    xx = gram[:, :-1, :-1]
    xy = gram[:, :-1, -1]
    yy = gram[:, -1, -1]
    n = gram[:, 0, 0]
    # Centring on the rounded mean is exact and avoids catastrophic cancellation when the residual is small.
    offset = np.rint(xy[:, 0] / n)
    yy = yy - offset * (2 * xy[:, 0] - offset * n)
    xy = xy - offset[:, None] * xx[:, 0]
    coefficients = np.linalg.solve(xx, xy[..., None])[..., 0]
    rmse = np.sqrt(np.maximum(yy - (coefficients * xy).sum(axis=1), 0) / n)
    coefficients[:, 0] += offset
    return pd.DataFrame(
        np.column_stack([coefficients, rmse]) / 10, columns=[*_CYCLE_TERMS, "rmse"]
    )


def estimate_normals_from_location(
    lines: DataFrame,
    stations: DataFrame,
    period: Period = BASELINE_PERIOD,
    min_days: int = 100,
) -> DataFrame:
    """Return each located station's monthly TMAX `normal`, if available, and an `estimate` from its location alone.

    A global regression on latitude, elevation and season is corrected per grid cell using its stations' residuals.
    Stations whose id ends in 3 or 7 are `held_out` of training, to measure the model's error.
    """
    monthly_totals = compute_line_totals(
        clean_lines(lines.where(period.holds_year()), "TMAX")
    )
    normal_expr = f"IF(sum(n_days) >= {min_days:d}, try_divide(sum(total), 10 * sum(n_days)), NULL) AS normal"
    normals = monthly_totals.groupBy(*MONTH_KEY).agg(expr(normal_expr))
    station_months = get_located_stations(stations).selectExpr(
        "station_id",
        "latitude",
        *CELL_KEY,
        "right(station_id, 1) IN ('3', '7') AS held_out",
        "IF(elevation > -500 AND elevation < 9000, elevation / 1000, NULL) AS known_height",
        "explode(sequence(1, 12)) AS month",
    )
    joined_df = checkpoint(
        station_months.join(normals, ["station_id", "month"], "left")
    )
    is_train = "normal IS NOT NULL AND NOT held_out"

    elevations = (
        joined_df.where(is_train)
        .groupBy(*CELL_KEY)
        .agg(F.round(avg("known_height"), 6).alias("cell_height"))
    )
    features = {
        "one": "1D",
        "height": "coalesce(known_height, cell_height, 0.5D)",
        "polar": "abs(latitude) / 90",
        "polar_squared": "pow(latitude / 90, 2)",
        **{
            f"{trig_fn}_{name}": f"{trig_fn}(month * pi() / 6) * {amplitude}"
            for trig_fn in ("cos", "sin")
            for name, amplitude in (
                ("by_latitude", "latitude / 90"),
                ("by_hemisphere", "tanh(latitude / 5)"),
            )
        },
    }
    # There are only 2,592 grid cells, so both per-cell tables are small enough to broadcast.
    features_df = joined_df.join(
        broadcast(elevations), list(CELL_KEY), "left"
    ).selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in features.items())
    )
    train_df = features_df.where(is_train)
    if train_df.isEmpty():
        return joined_df.selectExpr(
            "station_id", "month", "normal", "held_out", "double(NULL) AS estimate"
        )

    global_estimate = fit_linear(
        train_df, list(features), "least(greatest(normal, -90), 60)", penalty=0.01
    )
    # Adding one to the station count shrinks sparse cells towards the global estimate.
    cell_corrections = train_df.groupBy(*CELL_KEY, "month").agg(
        F.round(
            F.sum(clamp(col("normal") - global_estimate, -10, 10)) / (F.count("*") + 1),
            6,
        ).alias("local")
    )
    return features_df.join(
        broadcast(cell_corrections), [*CELL_KEY, "month"], "left"
    ).select(
        "station_id",
        "month",
        "normal",
        "held_out",
        (global_estimate + expr("coalesce(local, 0)")).alias("estimate"),
    )

"""Attribution of extreme heat and cold to warming, and scaling of heavy precipitation with temperature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    expm1,
    expr,
    get,
    inline,
    lit,
    ln,
    regr_slope,
    size,
    struct,
    try_divide,
    when,
)

from climaloom.functions.anomaly import anomaly_level
from climaloom.functions.calendar import BASELINE_PERIOD, Period, decade
from climaloom.functions.layout import ELEMENTS, TEMPERATURES
from climaloom.operators.lines import slots, build_station_days
from climaloom.operators.scoring import (
    anomalies_by_day,
    build_records_with_normals,
    with_scores,
)
from climaloom.plans.shaping import prevent_inlining

_EXTREME_LEVELS = {"extreme_heat": 2, "extreme_cold": -2}


def count_detrended_extremes(
    lines: DataFrame, period: Period = BASELINE_PERIOD, min_years: int = 20
) -> DataFrame:
    """Count extreme days by decade, element and kind, both as observed and detrended to the start of `period`.

    A linear trend is removed per station and element. It is fitted from monthly sums to avoid sorting daily rows.
    """
    series_window = Window.partitionBy("station_id", "element")

    def window_sum(expression: str) -> Column:
        return F.sum(expr(expression)).over(series_window)

    scorable = F.filter(
        anomalies_by_day(),
        lambda anomaly, slot: anomaly.isNotNull() & (get("stddevs", slot) > 0),
    )
    monthly = (
        build_records_with_normals(lines, *TEMPERATURES, period=period)
        .withColumn("scorable", prevent_inlining(scorable))
        .filter("size(scorable) > 0")
        .selectExpr(
            "*",
            f"double(year - {period.first_year:d}) AS age",
            "size(scorable) AS n",
            "aggregate(scorable, 0D, (so_far, anomaly) -> so_far + anomaly) AS anomaly_sum",
        )
    )
    trend = try_divide(
        window_sum("n") * window_sum("age * anomaly_sum")
        - window_sum("n * age") * window_sum("anomaly_sum"),
        window_sum("n") * window_sum("n * age * age") - window_sum("n * age") ** 2,
    )
    fitted = monthly.withColumns(
        {"trend": trend, "n_years": size(collect_set("year").over(series_window))}
    )
    daily_scores = with_scores(
        slots(fitted.filter(col("n_years") >= min_years))
    ).filter("z_score IS NOT NULL")
    detrended = daily_scores.selectExpr(
        "*", "try_divide(anomaly - trend * age, stddev_temperature) AS unwarmed_z"
    )

    count_exprs = (
        struct(
            lit(kind).alias("kind"),
            count("*").alias("n_values"),
            count_if(col("level") == level).alias("count"),
            count_if(anomaly_level("unwarmed_z") == level).alias(
                "count_without_warming"
            ),
        )
        for kind, level in _EXTREME_LEVELS.items()
    )
    counts = detrended.groupBy(decade(), "element").agg(
        array(*count_exprs).alias("kinds")
    )
    return counts.select("decade", "element", inline("kinds")).selectExpr(
        "*",
        "try_divide(count, count_without_warming) AS probability_ratio",
        "1 - try_divide(count_without_warming, count) AS attributable_fraction",
    )


def heavy_rain_by_temperature(
    lines: DataFrame, percentile: int = 95, min_days: int = 50
) -> DataFrame:
    """Compute a wet-day precipitation percentile per station and two-degree temperature bin, and its scaling rate.

    Wet days have 1 to 2000 mm. The rate, in percent per degree, requires at least three bins. For reference, air holds
    about 7 percent more water per degree (Clausius-Clapeyron).
    """
    wet_days = build_station_days(lines, *ELEMENTS).filter(
        "prcp >= 10 AND prcp <= 20000 AND tmax + tmin IS NOT NULL"
    )
    bins = wet_days.groupBy(
        "station_id", expr("int(2 * floor((tmax + tmin) / 40)) AS bin_start")
    ).agg(
        expr("int(count(*)) AS n_days"),
        expr(
            f"sort_array(collect_list(prcp))[({percentile:d} * count(*) - 1) DIV 100] / 10D AS heavy_precip"
        ),
    )
    station_window = Window.partitionBy("station_id")
    scaling_rate = 100 * expm1(
        regr_slope(ln("heavy_precip"), "bin_start").over(station_window)
    )
    valid_bins = bins.filter(col("n_days") >= min_days)
    return valid_bins.withColumn(
        "pct_per_degree", when(count("*").over(station_window) >= 3, scaling_rate)
    )

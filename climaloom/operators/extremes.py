"""Daily temperature extremes: heat and cold waves, largest departures, record highs and lows, and class transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lead, transform, try_divide, when

from climaloom.functions.anomaly import anomaly_level, anomaly_type, billionths
from climaloom.functions.calendar import BASELINE_PERIOD, Period, decade, month_index
from climaloom.functions.layout import (
    MISSING,
    TEMPERATURES,
    country_code,
    aggregate_per_slot,
)
from climaloom.functions.statistics import share_of_group
from climaloom.operators.lines import clean_lines, slots
from climaloom.operators.scoring import (
    anomalies_by_day,
    build_records_with_normals,
    score_daily_values,
    with_scores,
    z_score_on,
)
from climaloom.plans.ordering import consecutive_run_id, get_top_k_per_group


def waves(
    lines: DataFrame, period: Period = BASELINE_PERIOD, min_days: int = 3
) -> DataFrame:
    """Find runs of at least `min_days` consecutive days with anomalously high TMAX ('heat') or low TMIN ('cold')."""
    anomalies = (
        score_daily_values(lines, *TEMPERATURES, period=period)
        .filter("IF(element = 'TMAX', level, -level) > 0")
        .selectExpr(
            "station_id", "element = 'TMAX' AS is_heat", "date", "anomaly", "level"
        )
    )
    runs = anomalies.withColumn(
        "run", consecutive_run_id("station_id", "is_heat")
    ).groupBy("station_id", "is_heat", "run")
    return (
        runs.agg(
            expr("IF(is_heat, 'heat', 'cold') AS kind"),
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            expr("int(count(*)) AS n_days"),
            expr("int(count_if(abs(level) = 2)) AS extreme_days"),
            expr("IF(is_heat, max(anomaly), min(anomaly)) AS peak_anomaly"),
        )
        .filter(col("n_days") >= min_days)
        .drop("is_heat", "run")
    )


def largest_departures(
    lines: DataFrame, period: Period = BASELINE_PERIOD, k: int = 10
) -> DataFrame:
    """Return the top `k` heat and top `k` cold anomalies per country and decade.

    These always fall within the `k` months with the largest peaks, so only those months are exploded into daily rows.
    """
    group_cols = ["country_code", "decade", "kind"]
    monthly_peaks = (
        build_records_with_normals(lines, *TEMPERATURES, period=period)
        .withColumn("sizes", transform(anomalies_by_day(), billionths))
        .select("*", country_code().alias("country_code"), decade())
        .selectExpr(
            "*",
            "stack(2, 'heat', 1, array_max(sizes), 'cold', -1, array_min(sizes)) AS (kind, sign, peak)",
        )
        .selectExpr(
            "*", "sign * peak AS size", "array_position(sizes, peak) AS peak_day"
        )
    )
    peak_order = [desc("size"), "year", "month", "peak_day", "station_id", "element"]
    scored_days = with_scores(
        slots(
            get_top_k_per_group(
                monthly_peaks.filter("size > 0"), group_cols, peak_order, k
            )
        )
    )
    departures = scored_days.withColumn(
        "size", col("sign") * billionths(col("anomaly"))
    ).filter("size > 0")
    ranked = get_top_k_per_group(
        departures, group_cols, [desc("size"), "date", "station_id", "element"], k
    )
    return ranked.select(
        *group_cols, "rank", "station_id", "date", "element", "temperature", "anomaly"
    )


def record_counts(lines: DataFrame, min_earlier_years: int = 10) -> DataFrame:
    """Count, per year, the values eligible to set a record for their station and calendar day, and those that did.

    TMIN is negated so that every record is a new maximum. The window runs over monthly lines, handling all 31 day
    slots at once.
    """
    signed_lines = clean_lines(lines, *TEMPERATURES).selectExpr(
        "station_id",
        "year",
        "month",
        "element",
        f"transform(values, value -> IF(value = {MISSING}, NULL, IF(element = 'TMAX', value, -value))) AS value",
    )
    window_sql = "PARTITION BY station_id, month, element ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_max = aggregate_per_slot(
        f"max(get(value, {{slot}})) OVER ({window_sql})"
    ).alias("record")
    prior_count = aggregate_per_slot(
        f"count(get(value, {{slot}})) OVER ({window_sql})"
    ).alias("n_earlier")
    eligible = (
        signed_lines.select("year", "element", "value", prior_max, prior_count)
        .selectExpr("year", "element", "inline(arrays_zip(value, record, n_earlier))")
        .filter(f"value IS NOT NULL AND n_earlier >= {min_earlier_years:d}")
    )
    counts = eligible.groupBy("year").agg(
        expr("count_if(element = 'TMAX') AS eligible_tmax"),
        expr("count_if(element = 'TMAX' AND value > record) AS record_highs"),
        expr("count_if(element = 'TMIN') AS eligible_tmin"),
        expr("count_if(element = 'TMIN' AND value > record) AS record_lows"),
    )
    return counts.withColumn("ratio", try_divide("record_highs", "record_lows"))


def class_transitions(lines: DataFrame, period: Period = BASELINE_PERIOD) -> DataFrame:
    """Compute day-to-day transition counts and probabilities between TMAX anomaly classes, by decade."""
    station_window = Window.partitionBy("station_id").orderBy("year", "month")
    has_next_month = lead(month_index()).over(station_window) == month_index() + 1
    months = build_records_with_normals(lines, "TMAX", period=period).withColumn(
        "z_after_month", when(has_next_month, lead(z_score_on(1)).over(station_window))
    )
    next_z = when(expr("day < month_length"), z_score_on("day + 1")).otherwise(
        col("z_after_month")
    )
    pairs = (
        with_scores(slots(months))
        .withColumn("next_z", next_z)
        .filter("z_score IS NOT NULL AND next_z IS NOT NULL")
    )
    counts = pairs.groupBy(
        decade(), "level", anomaly_level("next_z").alias("next_level")
    ).count()
    return counts.select(
        "decade",
        anomaly_type("level").alias("from_type"),
        anomaly_type("next_level").alias("to_type"),
        "count",
        share_of_group("count", "decade", "level").alias("probability"),
    )

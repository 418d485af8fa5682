"""Temporal coverage and completeness metrics for individual stations and the whole network."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    xxhash64,
)

from climaloom.functions.calendar import (
    BASELINE_PERIOD,
    Period,
    is_real_month,
    month_length,
    month_start,
)
from climaloom.functions.layout import ELEMENTS, LINE_KEY, MISSING, N_SLOTS
from climaloom.operators.lines import clean_lines, filter_elements
from climaloom.plans.shaping import prevent_inlining

# 2^14 HyperLogLog registers give the distinct counts a standard error of 0.8 percent.
_SKETCH_BITS = 14


def _to_presence_bitmask(lines: DataFrame) -> DataFrame:
    """Return each non-empty line's key and a `present` bitmask, where bit d - 1 is set if day d has a value."""
    bitmask = expr(
        f"aggregate(reverse(values), 0L, (bits, value) -> (bits << 1) | IF(value != {MISSING}, 1L, 0L))"
    )
    return lines.select(*LINE_KEY, prevent_inlining(bitmask).alias("present")).filter(
        "present != 0"
    )


def _aggregate_days_present(lines: DataFrame) -> DataFrame:
    """Return the `present` bitmask, `first_date` and `last_date` for each line key that has a daily value."""
    months = _to_presence_bitmask(clean_lines(lines, *ELEMENTS))
    return months.withColumn("month_start", month_start()).selectExpr(
        "*",
        "date_add(month_start, bit_count((present & -present) - 1)) AS first_date",
        f"date_add(month_start, {_highest_bit_sql('present')}) AS last_date",
    )


def _highest_bit_sql(bitmask: str) -> str:
    return f"length(bin({bitmask})) - 1"


def compute_record_spans(
    lines: DataFrame, stations: DataFrame, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Compute the date range, completeness and baseline year count of the daily values per station and element."""
    yearly_coverage = (
        _aggregate_days_present(lines)
        .repartition("station_id")
        .groupBy("station_id", "element", "year")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum(bit_count("present")).alias("n_days"),
        )
    )
    spans = yearly_coverage.groupBy("station_id", "element").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_days").alias("n_days"),
        count("*").cast("int").alias("n_years"),
        count_if(period.holds_year()).cast("int").alias("baseline_years"),
    )
    return spans.join(stations, "station_id", "left").selectExpr(
        "station_id",
        "element",
        "station_name",
        "first_date",
        "last_date",
        "n_days",
        "n_years",
        "baseline_years",
        "n_days / (datediff(last_date, first_date) + 1) AS completeness",
    )


def find_gaps(lines: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` days between consecutive daily values, per station and element."""
    series_window = Window.partitionBy("station_id", "element").orderBy("month_start")
    months = _aggregate_days_present(lines).withColumn(
        "last_date_before", lag("last_date").over(series_window)
    )
    run_starts = (
        months.selectExpr("*", f"explode(sequence(0, {N_SLOTS - 1})) AS bit")
        .filter("getbit(present & ~(present << 1), bit) = 1")
        .selectExpr("*", "present & ((1L << bit) - 1) AS earlier")
    )
    return (
        run_starts.selectExpr(
            "station_id",
            "element",
            f"IF(earlier = 0, last_date_before, date_add(month_start, {_highest_bit_sql('earlier')})) + 1 AS gap_start",
            "date_add(month_start, bit - 1) AS gap_end",
        )
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
        .filter(col("n_days") >= min_days)
    )


def compute_observation_totals(observations: DataFrame) -> DataFrame:
    """Compute fact table control totals per station and element. `value_sum` is in raw tenths, so it is exact."""
    return observations.groupBy("station_id", "element").agg(
        count("*").alias("n_observations"),
        expr("count_if(date IS NULL) AS n_undated"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        expr(
            "sum(bigint(rint(10 * coalesce(temperature, precipitation)))) AS value_sum"
        ),
    )


def compute_network_coverage(lines: DataFrame) -> DataFrame:
    """Count observations, distinct station-days and distinct stations per element, by year, decade and overall.

    Station-days are counted exactly, per month. Station counts are approximate: they use one HyperLogLog sketch per
    element and year, merged for the longer periods.
    """
    valid_months = filter_elements(lines, *ELEMENTS).filter(is_real_month())
    bitmasks = _to_presence_bitmask(
        valid_months.withColumn("values", F.slice("values", 1, month_length()))
    )
    monthly_coverage = bitmasks.groupBy(*LINE_KEY).agg(
        F.sum(bit_count("present")).alias("n_observations"),
        bit_or("present").alias("present"),
    )
    yearly_coverage = monthly_coverage.groupBy("element", "year").agg(
        F.sum("n_observations").alias("n_observations"),
        hll_sketch_agg(xxhash64("station_id"), _SKETCH_BITS).alias("stations"),
        F.sum(bit_count("present")).alias("n_station_days"),
    )
    periods = yearly_coverage.selectExpr(
        "*",
        "stack(3, 'year', year, 'decade', year - year % 10, 'all', 0) AS (level, period)",
    )
    return periods.groupBy("element", "level", "period").agg(
        F.sum("n_observations").alias("n_observations"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("n_stations"),
        F.sum("n_station_days").alias("n_station_days"),
    )

"""Calendar-day baseline: climate normals for each station and day of the year.

All statistics derive from three integer aggregates of the raw values (in tenths) per station, day and element: `n`,
`total` and `squares`. These are exact, so results don't depend on partitioning, and additive, so a stored baseline can
be updated incrementally from a stream or a correction. Each month is aggregated as arrays in a single row, which takes
one hash lookup per line rather than one per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, when

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import (
    ELEMENTS,
    MISSING,
    TEMPERATURES,
    aggregate_per_slot,
)
from climaloom.functions.statistics import mean_from_sums_sql, stddev_from_sums_sql
from climaloom.operators.lines import filter_elements

MONTH_KEY = ("station_id", "month", "element")
SUMS_SCHEMA = "station_id string, month int, element string, n array<bigint>, total array<bigint>, squares array<bigint>"

_SUMS_BY_DAY = "arrays_zip(n, total, squares)"


def filter_baseline_lines(
    lines: DataFrame, period: Period, elements: tuple[str, ...] = ELEMENTS
) -> DataFrame:
    """Filter lines to the given elements and baseline period."""
    return filter_elements(lines, *elements).filter(period.holds_year())


def compute_month_sums(lines: DataFrame, period: Period) -> DataFrame:
    """Aggregate lines within the period into `n`, `total` and `squares` arrays per station, month and element.

    Other years are dropped by exploding a null instead of filtering. A filter would be pushed below any shuffle of
    `lines`, preventing exchange reuse with the scoring side of the plan.
    """
    values = expr(
        f"transform(values, value -> IF(value != {MISSING}, bigint(value), NULL))"
    )
    in_period = lines.select(
        *MONTH_KEY, explode(when(period.holds_year(), array(values))).alias("values")
    )
    return in_period.groupBy(*MONTH_KEY).agg(
        aggregate_per_slot("count(get(values, {slot}))").alias("n"),
        aggregate_per_slot("sum(get(values, {slot}))").alias("total"),
        aggregate_per_slot("sum(get(values, {slot}) * get(values, {slot}))").alias(
            "squares"
        ),
    )


def update_month_sums(sums: DataFrame, gained: DataFrame, lost: DataFrame) -> DataFrame:
    """Update the output of `compute_month_sums` by adding the `gained` lines and subtracting the `lost` lines."""
    terms = {"n": "1L", "total": "bigint(value)", "squares": "bigint(value) * value"}

    def to_deltas(lines: DataFrame, sign: int) -> DataFrame:
        arrays = (
            f"transform(values, value -> IF(value != {MISSING}, {sign} * {term}, 0))"
            for term in terms.values()
        )
        return lines.selectExpr(*MONTH_KEY, *arrays)

    combined = sums.union(to_deltas(gained, 1)).union(to_deltas(lost, -1))
    return combined.groupBy(*MONTH_KEY).agg(
        *(
            aggregate_per_slot(f"sum(get({name}, {{slot}}))").alias(name)
            for name in terms
        )
    )


def build_baseline_table(sums: DataFrame) -> DataFrame:
    """Explode the sums into baseline statistics, one row per station, month, day and element with observations."""
    days = sums.selectExpr(
        "*", f"posexplode_outer({_SUMS_BY_DAY}) AS (slot, sums)"
    ).filter("sums.n > 0")
    return days.selectExpr(
        "station_id",
        "month",
        "slot + 1 AS day",
        "element",
        "sums.n AS n_observations",
        f"IF(element != 'PRCP', {mean_from_sums_sql('sums')}, NULL) AS avg_temperature",
        f"IF(element = 'PRCP', {mean_from_sums_sql('sums')}, NULL) AS avg_precipitation",
        f"IF(element != 'PRCP', {stddev_from_sums_sql('sums')}, NULL) AS stddev_temperature",
    )


def calendar_days(lines: DataFrame, period: Period = BASELINE_PERIOD) -> DataFrame:
    """Build the calendar-day baseline table from all observations within the period."""
    return build_baseline_table(
        compute_month_sums(filter_baseline_lines(lines, period), period)
    )


def pack_normals(sums: DataFrame) -> DataFrame:
    """Return `means` and `stddevs` arrays (indexed by day - 1) per station, month and element, for joining to lines."""
    return sums.selectExpr(
        *MONTH_KEY,
        f"transform({_SUMS_BY_DAY}, sums -> {mean_from_sums_sql('sums')}) AS means",
        f"transform({_SUMS_BY_DAY}, sums -> {stddev_from_sums_sql('sums')}) AS stddevs",
    )


def compute_normals(
    lines: DataFrame,
    period: Period = BASELINE_PERIOD,
    elements: tuple[str, ...] = TEMPERATURES,
) -> DataFrame:
    """Compute the packed baseline from all observations of the given elements within the period."""
    return pack_normals(
        compute_month_sums(filter_baseline_lines(lines, period, elements), period)
    )

"""Data quality checks on raw lines and their daily values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    expr,
    lead,
    lit,
    rtrim,
    size,
    when,
)

from climaloom.functions.calendar import FIRST_YEAR, decade, month_length, month_index
from climaloom.functions.layout import (
    ELEMENTS,
    FILE_SUFFIX,
    FLAGS,
    LINE_KEY,
    LINE_WIDTH,
    MISSING,
    N_SLOTS,
    aggregate_per_slot,
    day_value_sql,
)
from climaloom.functions.statistics import share_of_group
from climaloom.operators.lines import (
    explode_slots_with_flags,
    pivot_elements,
    filter_elements,
    slots,
    with_normalized_values,
    with_values,
)
from climaloom.plans.ordering import consecutive_run_id
from climaloom.plans.shaping import prevent_inlining, skew_safe_semi_join

# A value rarely repeats on this many adjacent days by chance.
_MIN_SUSPICIOUS_REPEATS = 3


def with_rejection_reason(lines: DataFrame, element_codes: DataFrame) -> DataFrame:
    """Add a `reason` column with the first format check that each line fails, or null if the line is valid."""
    known = element_codes.selectExpr(
        "element_code AS element", "true AS known_element"
    ).distinct()
    length = F.length(rtrim("line_text"))
    values_after_month_end = F.slice("values", month_length() + 1, N_SLOTS)
    reason = (
        when(length == 0, "blank")
        .when(~length.between(LINE_WIDTH - len(FLAGS), LINE_WIDTH), "bad_length")
        .when(concat("station_id", lit(FILE_SUFFIX)) != col("file_name"), "bad_station")
        .when(expr(f"year IS NULL OR year < {FIRST_YEAR}"), "bad_year")
        .when(expr("month IS NULL OR month < 1 OR month > 12"), "bad_month")
        .when(col("known_element").isNull(), "unknown_element")
        .when(expr("exists(values, value -> value IS NULL)"), "bad_value")
        .when(size(array_remove(values_after_month_end, MISSING)) > 0, "impossible_day")
    )
    # Safe to broadcast: the element codes are a fixed list of four-character names.
    joined = lines.join(broadcast(known), "element", "left")
    return joined.select(*lines.columns, prevent_inlining(reason).alias("reason"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return each duplicated line key with its number of lines, distinct versions and days with conflicting values."""
    keyed = lines.filter("year IS NOT NULL AND month IS NOT NULL").select(
        *LINE_KEY, "line_id", "line_text"
    )
    duplicate_keys = keyed.groupBy(*LINE_KEY).count().filter("count > 1")
    versions = (
        with_normalized_values(
            with_values(skew_safe_semi_join(keyed, duplicate_keys, LINE_KEY))
        )
        .groupBy(*LINE_KEY, "values")
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_line_id"))
    )
    value = day_value_sql("{slot} + 1")
    slot_matches = aggregate_per_slot(f"min({value}) <=> max({value})")
    return versions.groupBy(*LINE_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_versions"),
        size(array_remove(slot_matches, True)).alias("conflicting_days"),
        F.max("last_line_id").alias("last_line_id"),
    )


def flag_counts(lines: DataFrame) -> DataFrame:
    """Count observations by decade, element, source and quality flag, with each flag's `percentage` of its source."""
    groups = explode_slots_with_flags(filter_elements(lines, *ELEMENTS)).groupBy(
        decade(), "element", "sflag", "qflag"
    )
    counts = groups.agg(count("*").alias("n_observations"))
    return counts.withColumn(
        "percentage",
        100 * share_of_group("n_observations", "decade", "element", "sflag"),
    )


def implausible_values(
    lines: DataFrame, element_codes: DataFrame, stuck_days: int = 7
) -> DataFrame:
    """Return a row per daily value and `problem`: 'out_of_range', 'min_above_max' or 'stuck' (`stuck_days` or more)."""
    n_repeats = min(max(stuck_days // 2, 0), _MIN_SUSPICIOUS_REPEATS)
    unpivot_sql = (
        "stack(3, 'TMAX', tmax, tmin, around_tmax, 'TMIN', tmin, tmax, around_tmin, 'PRCP', prcp, NULL, NULL)"
        " AS (element, values, partner, around)"
    )
    paired = (
        pivot_elements(lines, *ELEMENTS)
        .withColumns(
            {
                f"around_{name}": _pad_with_adjacent_months(name, n_repeats)
                for name in ("tmax", "tmin")
            }
        )
        .selectExpr("station_id", "year", "month", unpivot_sql)
        .join(
            element_codes.withColumnRenamed("element_code", "element"),
            "element",
            "left",
        )
        .selectExpr(
            "*", "CASE element WHEN 'TMAX' THEN 1 WHEN 'TMIN' THEN -1 END AS side"
        )
    )
    # Filter before the shuffle: every day in a stuck run has `n_repeats` equal values directly before or after it.
    repeat_condition = " OR ".join(
        " AND ".join(
            f"value <=> get(around, slot + {start + offset})"
            for offset in range(n_repeats + 1)
        )
        for start in (0, n_repeats)
    )
    candidates = slots(paired).selectExpr(
        "station_id",
        "date",
        "element",
        "value",
        "value < lowest_reading OR value > highest_reading AS out_of_range",
        f"side * (value - {day_value_sql('day', 'partner')}) < 0 AS min_above_max",
        f"side IS NOT NULL AND ({repeat_condition}) AS may_be_stuck",
    )
    run_keys = ("station_id", "element", "value")
    run_length = count("*").over(Window.partitionBy(*run_keys, "run"))
    flagged = (
        candidates.filter("out_of_range OR min_above_max OR may_be_stuck")
        .withColumn("run", consecutive_run_id(*run_keys))
        .withColumn("stuck", col("may_be_stuck") & (run_length >= stuck_days))
    )
    problems = flagged.unpivot(
        [*run_keys, "date"],
        ["out_of_range", "min_above_max", "stuck"],
        "problem",
        "found",
    )
    return problems.filter("found").select(
        "station_id", "date", "element", "problem", "value"
    )


def _pad_with_adjacent_months(values_col: str, n_days: int) -> Column:
    """Pad a `pivot_elements` array with the last `n_days` of the previous month and the first `n_days` of the next."""
    station_window = Window.partitionBy("station_id").orderBy("year", "month")

    def get_padding(offset: int, start: int) -> Column:
        is_adjacent = (
            lead(month_index(), offset).over(station_window) == month_index() + offset
        )
        days = F.slice(lead(values_col, offset).over(station_window), start, n_days)
        return coalesce(when(is_adjacent, days), lit([MISSING] * n_days))

    return (
        concat(get_padding(-1, -n_days), values_col, get_padding(1, 1))
        if n_days
        else col(values_col)
    )

"""Validate and deduplicate observations into a curated dataset with one value per site, date and element.

A site is a station, or a group of station ids that share the same data. The days of a month are encoded as an integer
bitmask, so joins run on monthly lines rather than daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, max_by, when

from climaloom.functions.layout import (
    ELEMENTS,
    LINE_KEY,
    MISSING,
    aggregate_per_slot,
    has_quality_flag,
    unflagged_values,
)
from climaloom.operators.duplicates import find_duplicate_groups
from climaloom.operators.lines import filter_elements, slots
from climaloom.operators.quality import implausible_values, with_rejection_reason
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.shaping import prevent_inlining, join_summary

# Possible statuses of an observation, in order of precedence.
CURATION_STATUSES = ("bad_line", "not_daily", "implausible", "duplicate", "kept")


def validate_lines(lines: DataFrame, element_codes: DataFrame) -> DataFrame:
    """Decode, validate and materialize the observation lines. Already validated input is returned unchanged.

    Each row has `values`, `unflagged` values, an `is_bad` flag and a `daily` bitmask of the days with a candidate daily
    value (0 for bad lines).
    """
    if "is_bad" in lines.columns and "line_text" not in lines.columns:
        return lines
    decoded = filter_elements(lines, *ELEMENTS).withColumn(
        "values", prevent_inlining(col("values"))
    )
    # Most lines have no quality flag, so avoid decoding and storing a second array for them.
    screened_values = prevent_inlining(when(has_quality_flag(), unflagged_values()))
    validated = with_rejection_reason(decoded, element_codes).withColumn(
        "screened", screened_values
    )
    unflagged_sql = "coalesce(screened, values)"
    daily_mask_sql = f"aggregate(reverse({unflagged_sql}), 0, (days, value) -> 2 * days + IF(value != {MISSING}, 1, 0))"
    validation_exprs = (
        "reason IS NOT NULL AS is_bad",
        f"IF(reason IS NULL, {daily_mask_sql}, 0) AS daily",
    )
    staged = write_scratch_table(
        validated.selectExpr(
            "line_id", *LINE_KEY, "values", "screened", *validation_exprs
        )
    )
    return staged.withColumn("unflagged", expr(unflagged_sql)).drop("screened")


def classify_observations(lines: DataFrame, element_codes: DataFrame) -> DataFrame:
    """Return each observation's `line_id`, line key, `day`, `date`, raw `value`, `site` and status (`fate`)."""
    validated = validate_lines(lines, element_codes)
    implausible_days, duplicate_groups = run_concurrently(
        lines.sparkSession,
        lambda: write_scratch_table(_find_implausible_days(validated, element_codes)),
        lambda: write_scratch_table(find_duplicate_groups(validated)),
    )
    latest_lines = validated.groupBy(*LINE_KEY).agg(
        F.max("line_id").alias("latest_id"), max_by("daily", "line_id").alias("daily")
    )
    site_window = Window.partitionBy("site", "year", "month", "element").orderBy(
        "station_id"
    )
    lower_ids_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    month_summary = (
        latest_lines.join(implausible_days, list(LINE_KEY), "left")
        .join(duplicate_groups, "station_id", "left")
        .withColumn("site", coalesce("group_id", "station_id"))
        .withColumn(
            "taken",
            expr("bit_or(daily & ~coalesce(implausible, 0))").over(lower_ids_window),
        )
        .select(*LINE_KEY, "latest_id", "site", "implausible", "taken")
    )
    status = (
        when(col("is_bad"), "bad_line")
        .when(expr("line_id != latest_id OR getbit(daily, slot) = 0"), "not_daily")
        .when(expr("getbit(implausible, slot) = 1"), "implausible")
        .when(expr("getbit(taken, slot) = 1"), "duplicate")
        .otherwise("kept")
    )
    days = slots(
        write_scratch_table(join_summary(validated, month_summary, LINE_KEY, "left"))
    )
    return days.select(
        "line_id", *LINE_KEY, "day", "date", "value", "site", status.alias("fate")
    )


def pack_site_lines(curated: DataFrame) -> DataFrame:
    """Pack (`site`, `date`, `element`, `value`) rows into monthly lines, using `site` as the `station_id`."""
    days = curated.selectExpr(
        "site AS station_id",
        "year(date) AS year",
        "month(date) AS month",
        "element",
        "day(date) - 1 AS slot",
        "value",
    )
    return days.groupBy(*LINE_KEY).agg(
        aggregate_per_slot("max(IF(slot = {slot}, value, NULL))").alias("values")
    )


def _find_implausible_days(lines: DataFrame, element_codes: DataFrame) -> DataFrame:
    days = implausible_values(lines, element_codes).selectExpr(
        "*", "year(date) AS year", "month(date) AS month"
    )
    return days.groupBy(*LINE_KEY).agg(
        expr("bit_or(shiftleft(1, day(date) - 1)) AS implausible")
    )

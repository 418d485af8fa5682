"""Line-level upserts and deletes.

Updates are applied in issue order, regardless of arrival order or duplicate delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from climaloom.functions.calendar import is_real_month
from climaloom.functions.layout import ELEMENTS, KEY_WIDTH, LINE_KEY
from climaloom.operators.lines import (
    clean_lines,
    filter_elements,
    explode_aligned_days,
    drop_invalid_values,
    with_line_key,
    with_values,
)
from climaloom.plans.ordering import with_row_number
from climaloom.plans.shaping import skew_safe_semi_join, skew_safe_anti_join

ISSUE_ORDER = ("issued_at", "update_id")


def _rejection_reason() -> Column:
    return (
        when(
            expr("change_type IS NULL OR change_type NOT IN ('upsert', 'delete')"),
            "bad_change_type",
        )
        .when(
            expr(f"line_text IS NULL OR length(line_text) < {KEY_WIDTH}"), "no_line_key"
        )
        .when(expr("year IS NULL OR month IS NULL"), "bad_year_or_month")
    )


def get_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the line key, `issued_at`, `update_id` and `line_text` (null for deletes) of each valid update."""
    valid = with_line_key(updates).filter(_rejection_reason().isNull())
    return valid.selectExpr(
        *LINE_KEY,
        *ISSUE_ORDER,
        "IF(change_type = 'upsert', line_text, NULL) AS line_text",
    )


def get_invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the deduplicated invalid updates with their rejection `reason`."""
    validated = with_line_key(updates).select(
        *updates.columns, _rejection_reason().alias("reason")
    )
    return validated.filter("reason IS NOT NULL").distinct()


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently issued valid update for each line key."""
    latest = (
        get_valid_updates(updates)
        .groupBy(*LINE_KEY)
        .agg(F.max(struct(*ISSUE_ORDER, "line_text")).alias("last"))
    )
    return latest.select(*LINE_KEY, "last.*")


def filter_unapplied_updates(latest_updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter `get_latest_updates` output to updates newer than any already applied to their key in `stored`."""
    applied = stored.filter("update_id IS NOT NULL").select(
        *LINE_KEY, struct(*ISSUE_ORDER).alias("applied")
    )
    is_newer = col("applied").isNull() | (struct(*ISSUE_ORDER) > col("applied"))
    return (
        latest_updates.join(applied, list(LINE_KEY), "left")
        .filter(is_newer)
        .drop("applied")
    )


def merge_line_updates(lines: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_updates` to the lines."""
    unchanged = skew_safe_anti_join(lines, latest_updates, LINE_KEY).select(
        *LINE_KEY, "line_id", "line_text"
    )
    # An upserted line is the only row for its key, so its position in the load order doesn't matter.
    upserts = latest_updates.filter("line_text IS NOT NULL").selectExpr(
        *LINE_KEY, "0L AS line_id", "line_text"
    )
    return with_values(unchanged.union(upserts))


def build_version_history(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each line key's text, with `version`, `valid_from` and `valid_to`.

    The originally loaded line is version 0. Each update emits one row to open its version and one to close the previous
    version. Grouping by version merges these rows, so even a hot key's updates are never sorted in a single task.
    """
    numbered = with_row_number(
        get_valid_updates(updates).distinct(), LINE_KEY, ISSUE_ORDER, "number"
    )
    version_bounds = numbered.selectExpr(
        *LINE_KEY,
        "stack(2, int(number), line_text, issued_at, NULL, int(number - 1), NULL, NULL, issued_at)"
        " AS (version, line_text, valid_from, valid_to)",
    ).selectExpr("*", "IF(line_text IS NULL, NULL, 0L) AS line_id")
    initial_versions = lines.filter(
        "year IS NOT NULL AND month IS NOT NULL"
    ).selectExpr(*LINE_KEY, "0 AS version", "line_text", "line_id")
    return (
        initial_versions.unionByName(version_bounds, allowMissingColumns=True)
        .groupBy(*LINE_KEY, "version")
        .agg(
            max_by("line_text", "line_id").alias("line_text"),
            F.max("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
        )
        .filter("line_text IS NOT NULL")
    )


def find_value_revisions(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the daily values that the updates add, change or remove. Only affected lines are parsed."""
    latest = filter_elements(get_latest_updates(updates), *ELEMENTS).filter(
        is_real_month()
    )
    before = clean_lines(skew_safe_semi_join(lines, latest, LINE_KEY), *ELEMENTS)
    after = drop_invalid_values(with_values(latest), *ELEMENTS).selectExpr(
        *LINE_KEY, "values AS new_value"
    )
    joined = after.join(
        before.withColumnRenamed("values", "old_value"), list(LINE_KEY), "left"
    )
    revision = "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        explode_aligned_days(joined, "old_value", "new_value")
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "station_id",
            "date",
            "element",
            f"{revision} AS revision",
            "old_value",
            "new_value",
        )
    )

"""Parse raw text into monthly lines and explode lines into daily rows.

There are two views of the data. *Observations* include everything received, even duplicate lines, flagged values and
invalid dates. *Daily values* are the cleaned subset: the latest line for each month, with flagged values and invalid
dates removed, leaving at most one value per station, date and element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from climaloom.functions.calendar import (
    is_real_month,
    month_length,
    month_index,
    month_start,
)
from climaloom.functions.layout import (
    DAYS,
    ELEMENTS,
    FLAGS,
    LINE_KEY,
    MISSING,
    N_SLOTS,
    parse_key_fields,
    line_bytes,
    slot_flag,
    slot_value,
    slot_values,
    slot_count,
    unflagged_values,
    day_value_sql,
)
from climaloom.plans.shaping import prevent_inlining


def parse_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse `line_text` rows into the `lines` DataFrame the operators expect. Also supports streaming input."""
    return with_values(with_line_key(raw_lines))


def with_line_key(raw_lines: DataFrame) -> DataFrame:
    """Add `station_id`, `year`, `month` and `element`."""
    station_id, year, month, element = (
        field.alias(name) for name, field in parse_key_fields().items()
    )
    # As plain columns, year and month would be re-parsed for every comparison in a downstream filter.
    return raw_lines.select(
        "*", station_id, inline(array(struct(year, month))), element
    )


def with_values(raw_lines: DataFrame) -> DataFrame:
    """Add `values`, the line's 31 raw integers. Days without a value hold the missing-value sentinel or null.

    Also adds `line_bytes`, from which flags are read. Both columns are pruned from plans that don't use them.
    """
    return raw_lines.withColumn("line_bytes", line_bytes()).withColumn(
        "values", slot_values()
    )


def with_normalized_values(lines: DataFrame) -> DataFrame:
    """Replace unparseable `values` with the missing-value sentinel so that equivalent lines have equal arrays."""
    return lines.withColumn(
        "values", expr(f"transform(values, value -> coalesce(value, {MISSING}))")
    )


def filter_elements(lines: DataFrame, *elements: str) -> DataFrame:
    """Filter lines to the given elements."""
    return lines.filter(col("element").isin(*elements))


def wide_days(lines: DataFrame) -> DataFrame:
    """Return one row per line with its unmodified raw values in columns `day_1` to `day_31`."""
    trimmed = lines.withColumn("present", F.slice("values", 1, slot_count()))
    return trimmed.selectExpr(
        "line_id", *LINE_KEY, *(f"get(present, {day - 1}) AS day_{day}" for day in DAYS)
    )


def slots(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per zero-based `slot` with a raw `value`, adding `day` and `date` (null if invalid)."""
    return _to_dated_values(
        lines.withColumns(
            {"month_start": month_start(), "month_length": month_length()}
        )
        # With an inner explode, Spark would decode the line two more times to check that the array isn't empty.
        .selectExpr("*", "posexplode_outer(values) AS (slot, value)")
    )


def _parse_slots_from_text(lines: DataFrame) -> DataFrame:
    """Parse `slots` rows directly from the raw text. Unlike building `values`, this runs entirely as generated code."""
    # As plain columns, these would be recomputed for every slot.
    line_fields = struct(
        "station_id",
        "element",
        "line_bytes",
        month_start().alias("month_start"),
        month_length().alias("month_length"),
    )
    return _to_dated_values(
        lines.select("year", "month", inline(array(line_fields)))
        .selectExpr("*", f"explode(sequence(0, {N_SLOTS - 1})) AS slot")
        .withColumn("value", prevent_inlining(slot_value()))
    )


def _to_dated_values(all_slots: DataFrame) -> DataFrame:
    date_sql = "IF(slot < month_length, date_add(month_start, slot), NULL) AS date"
    return all_slots.selectExpr("*", "slot + 1 AS day", date_sql).filter(
        f"value != {MISSING}"
    )


def compute_line_totals(
    lines: DataFrame, condition: str = f"value != {MISSING}"
) -> DataFrame:
    """Compute `n_days`, `total` and `highest` per line over the days whose raw `value` meets the SQL `condition`."""
    filtered = lines.withColumn(
        "kept", prevent_inlining(expr(f"filter(values, value -> {condition})"))
    )
    total_sql = "aggregate(kept, 0, (so_far, value) -> so_far + value)"
    return filtered.selectExpr(
        *LINE_KEY,
        "size(kept) AS n_days",
        f"{total_sql} AS total",
        "array_max(kept) AS highest",
    )


def explode_slots_with_flags(lines: DataFrame) -> DataFrame:
    """Explode lines with `slots` and add the three flag columns."""
    return slots(lines).withColumns({flag: slot_flag(flag) for flag in FLAGS})


def observations(lines: DataFrame, *, from_text: bool = False) -> DataFrame:
    """Build the fact table: one row per observation, with `temperature` in °C or `precipitation` in mm.

    `from_text` reads the raw text instead of `values`, which is faster for lines coming directly from `parse_lines`.
    """
    read_slots = _parse_slots_from_text if from_text else slots
    return read_slots(filter_elements(lines, *ELEMENTS)).selectExpr(
        "station_id",
        "date",
        "year",
        "month",
        "day",
        "element",
        "IF(element != 'PRCP', value / 10D, NULL) AS temperature",
        "IF(element = 'PRCP', value / 10D, NULL) AS precipitation",
    )


def drop_invalid_values(lines: DataFrame, *elements: str) -> DataFrame:
    """Filter to the given elements and valid months, mask flagged `values` and truncate them to the month length.

    Previously decoded lines that no longer have their text must provide the masked values in an `unflagged` column.
    """
    valid_lines = filter_elements(lines, *elements).filter(is_real_month())
    unflagged = (
        unflagged_values() if "line_bytes" in lines.columns else col("unflagged")
    )
    return valid_lines.withColumn("values", F.slice(unflagged, 1, month_length()))


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return each line key with its most recently loaded `values`. Duplicates are reduced before the shuffle."""
    return lines.groupBy(*LINE_KEY).agg(max_by("values", "line_id").alias("values"))


def clean_lines(lines: DataFrame, *elements: str) -> DataFrame:
    """Return deduplicated lines containing only the valid daily values of the given elements.

    The result has at most one line per station, month and element, regardless of duplicates in the input, so
    downstream steps can safely process a whole station in one task.
    """
    return get_latest_lines(drop_invalid_values(lines, *elements))


def build_station_records(lines: DataFrame, *elements: str) -> DataFrame:
    """Repartition `clean_lines` by station so that per-station windows and aggregations don't shuffle daily rows."""
    return clean_lines(lines, *elements).repartition("station_id")


def with_lookback(
    cleaned_lines: DataFrame, n_days: int, *partition_cols: str
) -> DataFrame:
    """Add `lead_in`: the last `n_days` of the previous month in the same partition, followed by the line's `values`.

    Day d is at one-based position `n_days` + d, so a lookback across a month boundary needs no window over daily rows.
    """
    window = Window.partitionBy(*partition_cols).orderBy("year", "month")
    is_consecutive = lag(month_index()).over(window) == month_index() - 1
    previous_values = when(
        is_consecutive, F.slice(lag("values").over(window), -n_days, n_days)
    )
    return cleaned_lines.withColumn(
        "lead_in", concat(previous_values.otherwise(lit([MISSING] * n_days)), "values")
    )


def pivot_elements(lines: DataFrame, *elements: str) -> DataFrame:
    """Pivot to one row per station and valid month, with an array of daily values per element, named in lower case."""
    latest_values = (
        expr(f"max_by(values, IF(element = '{e}', line_id, NULL)) AS {e.lower()}")
        for e in elements
    )
    return (
        drop_invalid_values(lines, *elements)
        .groupBy("station_id", "year", "month")
        .agg(*latest_values)
    )


def explode_aligned_days(monthly: DataFrame, *array_cols: str) -> DataFrame:
    """Explode several arrays of a valid month together, into one row per `date` on which any of them has a value.

    Each array is replaced by its raw value for that date, or null.
    """
    days = monthly.withColumn("month_start", month_start()).selectExpr(
        "*", f"explode(sequence(1, {N_SLOTS})) AS day"
    )
    daily_values = days.withColumns(
        {name: expr(day_value_sql("day", name)) for name in array_cols}
    )
    return daily_values.dropna("all", subset=list(array_cols)).selectExpr(
        "*", "date_add(month_start, day - 1) AS date"
    )


def build_station_days(lines: DataFrame, *elements: str) -> DataFrame:
    """Return daily rows with `station_id`, `year`, `date` and one raw value column per element, named in lower case."""
    value_cols = [element.lower() for element in elements]
    return explode_aligned_days(pivot_elements(lines, *elements), *value_cols).select(
        "station_id", "year", "date", *value_cols
    )


def clean_days(lines: DataFrame) -> DataFrame:
    """Return one row per station and date with the daily values of `tmax`, `tmin` (°C) and `prcp` (mm)."""
    scaled_cols = (
        f"{element.lower()} / 10D AS {element.lower()}" for element in ELEMENTS
    )
    return build_station_days(lines, *ELEMENTS).selectExpr(
        "station_id", "date", *scaled_cols
    )

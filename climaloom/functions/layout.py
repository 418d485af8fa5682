"""Parsing and formatting of fixed-width station lines, each holding one month of one element at one station.

Characters 1-21 hold the line key, followed by 31 eight-character slots, one per day: a five-character value and
three one-character flags. These expressions never fail on malformed text; unparseable fields become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    lpad,
    rpad,
    sequence,
    substring,
    transform,
)

# File format constants: field widths, the missing-value sentinel, and the analysed element codes.
KEY_WIDTH = 21
SLOT_WIDTH = 8
VALUE_WIDTH = 5
N_SLOTS = 31
LINE_WIDTH = KEY_WIDTH + N_SLOTS * SLOT_WIDTH
FLAGS = ("mflag", "qflag", "sflag")
MISSING = -9999
FILE_SUFFIX = ".dly"
TEMPERATURES = ("TMAX", "TMIN")
ELEMENTS = ("TMAX", "TMIN", "PRCP")

LINE_KEY = ("station_id", "year", "month", "element")
DAYS = range(1, N_SLOTS + 1)
EMPTY_SLOT = str(MISSING).ljust(SLOT_WIDTH)

_VALUE_SQL_TEMPLATE = (
    f"try_cast(string(substr({{bytes}}, {{start}}, {VALUE_WIDTH})) AS int)"
)
_SLOT_VALUE_SQL = _VALUE_SQL_TEMPLATE.format(bytes="bytes", start="start")
_SLOT_COUNT_SQL = (
    f"greatest(int(ceil((length(line_text) - {KEY_WIDTH}) / {SLOT_WIDTH})), 0)"
)


def parse_key_fields() -> dict[str, Column]:
    """Parse the four key columns from `line_text`, preserving case and whitespace in string fields."""

    def parse_int(field_sql: str) -> Column:
        return expr(
            rf"CASE WHEN {field_sql} RLIKE '^ *[+-]?[0-9]+ *\\z' THEN try_cast({field_sql} AS int) END"
        )

    return {
        "station_id": expr("substr(line_text, 1, 11)"),
        "year": parse_int("substr(line_text, 12, 4)"),
        "month": parse_int("substr(line_text, 16, 2)"),
        "element": expr("substr(line_text, 18, 4)"),
    }


def slot_count() -> Column:
    """Return the number of slots in `line_text`, including a trailing partial slot."""
    return expr(_SLOT_COUNT_SQL)


def line_bytes() -> Column:
    """Encode `line_text` as exactly 269 bytes, one per character.

    Slicing a string scans it from the start, while slicing bytes takes constant time, which is an order of magnitude
    faster over 31 slots. Characters outside printable ASCII become '?', and truncated lines are padded with missing
    values.
    """
    is_well_formed = (
        rf"octet_length(line_text) = {LINE_WIDTH} AND line_text RLIKE '^[ -~]*\\z'"
    )
    sanitized = "binary(regexp_replace(line_text, '[^ -~]', '?'))"
    padded = f"rpad({sanitized}, {KEY_WIDTH} + {SLOT_WIDTH} * {_SLOT_COUNT_SQL}, binary(' '))"
    return expr(
        f"IF({is_well_formed}, binary(line_text), rpad({padded}, {LINE_WIDTH}, binary('{EMPTY_SLOT}')))"
    )


def slot_values() -> Column:
    """Parse `line_bytes` into an array of 31 raw integers. Unparseable values become null."""
    return _transform_slots(_SLOT_VALUE_SQL)


def slot_value() -> Column:
    """Parse the value at the zero-based index `slot` without building the `slot_values` array."""
    return expr(
        _VALUE_SQL_TEMPLATE.format(
            bytes="line_bytes", start=f"{KEY_WIDTH + 1} + {SLOT_WIDTH} * slot"
        )
    )


def unflagged_values() -> Column:
    """Return `slot_values` with every value that failed a quality check set to null."""
    return _transform_slots(
        f"IF(substr(bytes, start + {_flag_offset('qflag')}, 1) = binary(' '), {_SLOT_VALUE_SQL}, NULL)"
    )


def has_quality_flag() -> Column:
    """Check whether any slot of `line_bytes` failed a quality check."""
    offset = _flag_offset("qflag")
    unflagged_pattern = f".{{{offset}}} .{{{SLOT_WIDTH - offset - 1}}}"
    return (
        ~col("line_bytes")
        .cast("string")
        .rlike(f"^.{{{KEY_WIDTH}}}(?:{unflagged_pattern}){{{N_SLOTS}}}")
    )


def _transform_slots(slot_sql: str) -> Column:
    """Build an array by evaluating `slot_sql` per slot. It can reference the line's `bytes` and the slot's `start`.

    The outer `transform` only binds `line_bytes` to a variable. Without it, Spark would recompute it for every slot.
    """
    start_positions = f"sequence({KEY_WIDTH + 1}, {LINE_WIDTH}, {SLOT_WIDTH})"
    return expr(
        f"transform(array(line_bytes), bytes -> transform({start_positions}, start -> {slot_sql}))[0]"
    )


def _flag_offset(flag: str) -> int:
    return VALUE_WIDTH + FLAGS.index(flag)


def slot_flag(flag: str) -> Column:
    """Return the given flag for `day`, or null if blank. Only rare non-ASCII flags fall back to `line_text`."""
    position = f"{KEY_WIDTH + 1 + _flag_offset(flag)} + {SLOT_WIDTH} * (day - 1)"
    byte = f"string(substr(line_bytes, {position}, 1))"
    return expr(
        f"CASE {byte} WHEN ' ' THEN NULL WHEN '?' THEN substr(line_text, {position}, 1) ELSE {byte} END"
    )


def day_value_sql(day: int | str, values_col: str = "values") -> str:
    """Build SQL for a day's raw integer in an array. It yields null if the value is missing or the day out of range."""
    value_sql = f"get({values_col}, {day} - 1)"
    return f"IF({value_sql} != {MISSING}, {value_sql}, NULL)"


def aggregate_per_slot(agg_template: str) -> Column:
    """Aggregate lines element-wise into an array of 31 daily results, substituting 0-30 for `{slot}` in the SQL."""
    return expr(
        f"array({', '.join(agg_template.format(slot=slot) for slot in range(N_SLOTS))})"
    )


def median_value(values_col: str = "values") -> Column:
    """Return the lower median of an array of raw integers, ignoring missing and unparseable values."""
    sorted_sql = f"sort_array(array_remove({values_col}, {MISSING}), false)"
    return expr(
        f"transform(array({sorted_sql}), ranked -> get(ranked, int(size(array_compact(ranked)) DIV 2)))[0]"
    )


def format_line(value_by_day: Column) -> Column:
    """Format a fixed-width line with blank flags from the key columns and a map of day to raw integer."""
    slots = transform(
        sequence(lit(1), lit(N_SLOTS)),
        lambda day: rpad(
            lpad(coalesce(value_by_day[day], lit(MISSING)), VALUE_WIDTH, " "),
            SLOT_WIDTH,
            " ",
        ),
    )
    return concat(format_string("%s%04d%02d%s", *LINE_KEY), array_join(slots, ""))


def country_code(station_id_col: str = "station_id") -> Column:
    """Extract the two-character country code from a station ID."""
    return substring(station_id_col, 1, 2)

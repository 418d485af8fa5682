"""Calendar expressions over the `year` and `month` columns of a line, which may hold any integer or null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, expr, get, last_day, lit, when

FIRST_YEAR = 1000
LAST_YEAR = 9999
MONTHS = range(1, 13)
SEASONS = ("winter", "spring", "summer", "autumn")

# A year with fewer values than this is too incomplete for yearly totals and extremes.
MIN_DAYS_PER_YEAR = 300


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years."""

    first_year: int
    last_year: int

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The period {self.first_year}-{self.last_year} ends before it starts"
            )

    def holds_year(self) -> Column:
        return expr(f"year >= {self.first_year:d} AND year <= {self.last_year:d}")


BASELINE_PERIOD = Period(1981, 2010)


def decade() -> Column:
    """Return the first year of the decade, aliased as `decade`."""
    return expr("year - pmod(year, 10) AS decade")


def is_real_month() -> Column:
    return expr(
        f"year >= {FIRST_YEAR} AND year <= {LAST_YEAR} AND month >= 1 AND month <= 12"
    )


def month_start() -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return when(is_real_month(), expr("make_date(year, month, 1)"))


def month_length() -> Column:
    """Return the number of days in the month, or null if the year or month is invalid."""
    return dayofmonth(last_day(month_start()))


def month_index() -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return expr("year * 12 + month - 1")


def year_and_month(index_col: str) -> list[Column]:
    """Convert a `month_index` to `year` and `month` columns."""
    return [
        expr(f"int({index_col} DIV 12) AS year"),
        expr(f"int({index_col} % 12 + 1) AS month"),
    ]


def season(latitude: Column) -> Column:
    """Return the meteorological season of the month, shifted by six months in the southern hemisphere."""
    adjusted_month = col("month") + when(latitude < 0, 6).otherwise(0)
    return get(lit(list(SEASONS)), (adjusted_month % 12 / 3).cast("int"))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"
    )

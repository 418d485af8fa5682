"""Statistical column expressions that return null instead of raising when the result is undefined."""

from __future__ import annotations

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    avg,
    col,
    exp,
    expr,
    least,
    lit,
    log1p,
    sequence,
    sin,
    sqrt,
    when,
)

_SIMPSON_STEPS = 4096


def mean_from_sums_sql(sums: str) -> str:
    """Build SQL for the mean in whole units from a struct with the count `n` and the `total` in raw tenths."""
    return f"try_divide({sums}.total, 10D * {sums}.n)"


def stddev_from_sums_sql(sums: str) -> str:
    """Build SQL for the sample standard deviation in whole units from a struct of `n`, `total` and `squares`.

    The result is null for a single value. The sum of squares is first centred on the integer part of the mean using
    integer arithmetic, which avoids catastrophic cancellation and gives exactly 0 for identical values.
    """
    n = f"{sums}.n"
    total = f"{sums}.total"
    squares = f"{sums}.squares"
    quotient = f"({total} DIV {n})"
    remainder = f"({total} % {n})"
    centred_squares = f"({squares} - {quotient} * ({total} + {remainder})) - {remainder} / {n} * {remainder}"
    return f"IF({n} > 1, sqrt(({centred_squares}) / ({n} - 1)) / 10, NULL)"


def share_of_group(count_col: str, *group_cols: str) -> Column:
    """Return each row's fraction of its group total. Intended for aggregated tables with few rows per group."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def _is_non_constant_sql(col_name: str) -> str:
    return f"max({col_name}) - min({col_name}) > 1e-11"


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation coefficient, which is null if either column is constant."""
    coefficient = f"covar_pop({x}, {y}) / sqrt(var_pop({x}) * var_pop({y}))"
    return expr(
        f"IF({_is_non_constant_sql(x)} AND {_is_non_constant_sql(y)}, least(1D, greatest(-1D, {coefficient})), NULL)"
    )


def slope(x: str, y: str) -> Column:
    """Return an aggregate for the least-squares slope of `y` on `x`, which is null if `x` is constant."""
    return expr(
        f"IF({_is_non_constant_sql(x)}, covar_pop({x}, {y}) / var_pop({x}), NULL)"
    )


def root_mean_square(error: Column) -> Column:
    """Return an aggregate for the root mean square error (RMSE)."""
    return sqrt(avg(error * error))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided t-test p-value of a correlation `r` over `n` samples, or null if `n` < 3.

    Under the null hypothesis of no correlation, the angle asin(r) has a density proportional to cos^(n-3). The p-value
    is the ratio of two integrals of that density, so it needs neither a gamma function nor a Python UDF.
    """

    def integrate_from(start: Column) -> Column:
        # The density is negligible more than twelve standard deviations past the start.
        step = least(math.pi / 2 - start, 12 / sqrt(n - 2)) / _SIMPSON_STEPS

        def add_simpson_term(acc: Column, i: Column) -> Column:
            weight = when(i % _SIMPSON_STEPS == 0, 1).otherwise(2 + 2 * (i % 2))
            sine_squared = least(
                F.pow(sin(start + i * step), 2), lit(math.nextafter(1, 0))
            )
            return acc + weight * exp((n - 3) / 2 * log1p(-sine_squared))

        return step * aggregate(
            sequence(lit(0), lit(_SIMPSON_STEPS)), lit(0.0), add_simpson_term
        )

    return when(
        r.isNotNull() & (n >= 3),
        integrate_from(asin(F.abs(r))) / integrate_from(lit(0.0)),
    )

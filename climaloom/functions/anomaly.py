"""Anomaly classification and threshold comparisons.

Scores are compared at nine decimal places, so a value exactly on a threshold gets the same class on any machine and
under any partitioning. Offsetting the threshold by half a unit in the last decimal place achieves this without the
per-row cost of the arbitrary-precision arithmetic in `round`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint

# The five classes from coldest to hottest, and the z-score thresholds between them.
ANOMALY_TYPES = ("extreme_cold", "cold", "normal", "heat", "extreme_heat")
UNUSUAL_Z = 1
EXTREME_Z = 2

TOLERANCE = 0.5e-9


def is_above(value: Column, threshold: float) -> Column:
    """Check whether the value is above the threshold at nine decimal places."""
    return value >= threshold + TOLERANCE


def is_below(value: Column, threshold: float) -> Column:
    """Check whether the value is below the threshold at nine decimal places."""
    return value <= threshold - TOLERANCE


def billionths(value: Column) -> Column:
    """Return a sort key that treats values equal to nine decimal places as ties."""
    return rint(value * 1e9)


def anomaly_level(z_score: str) -> Column:
    """Classify a z-score as a level from -2 (extreme cold) to 2 (extreme heat). Normal and null scores map to 0."""
    extreme = f"{EXTREME_Z + TOLERANCE}D"
    unusual = f"{UNUSUAL_Z + TOLERANCE}D"
    return expr(
        f"CASE WHEN {z_score} >= {extreme} THEN 2 WHEN {z_score} >= {unusual} THEN 1"
        f" WHEN {z_score} <= -{extreme} THEN -2 WHEN {z_score} <= -{unusual} THEN -1 ELSE 0 END"
    )


def anomaly_type(level_col: str = "level") -> Column:
    """Map an `anomaly_level` to its label. Apply this after grouping, since the integer level hashes faster."""
    return expr(f"array{ANOMALY_TYPES}[{level_col} + 2]")


def heat_cold_ratio() -> Column:
    """Return `heat_count / cold_count`, or null if `cold_count` is 0.

    The ratio is rounded half up to two decimal places using exact integer arithmetic.
    """
    return expr(
        "IF(cold_count > 0, ((200 * heat_count + cold_count) DIV (2 * cold_count)) / 100D, NULL)"
    )

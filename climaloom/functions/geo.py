"""Geospatial expressions for distances on a spherical Earth and the five-degree grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, expr, floor, radians

EARTH_RADIUS_KM = 6371.0
CELL_DEGREES = 5
CELL_ROWS = 180 // CELL_DEGREES
CELL_COLUMNS = 360 // CELL_DEGREES
N_CELLS = CELL_ROWS * CELL_COLUMNS
CELL_KEY = ("cell_lat", "cell_lon")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least(1D, {haversine})))")


def round_to_metres(kilometres: Column) -> Column:
    """Convert a distance to the nearest whole metre, so floating-point noise doesn't affect thresholds or ties."""
    return floor(kilometres * 1000 + 0.5)


def cell_corner() -> dict[str, Column]:
    """Return the south-west corner of the grid cell containing `latitude` and `longitude`."""
    corner_template = f"int({CELL_DEGREES} * floor({{}} / {CELL_DEGREES}))"
    return {
        "cell_lat": expr(
            f"least({corner_template.format('latitude')}, {90 - CELL_DEGREES})"
        ),
        "cell_lon": expr(
            f"IF(longitude = 180, -180, {corner_template.format('longitude')})"
        ),
    }


def cell_index() -> Column:
    """Return the zero-based cell index, ordered by `cell_lat`, then `cell_lon`."""
    return expr(
        f"int((cell_lat + 90) DIV {CELL_DEGREES} * {CELL_COLUMNS} + (cell_lon + 180) DIV {CELL_DEGREES})"
    )


def cell_from_index(index_col: str) -> list[Column]:
    """Convert a `cell_index` to `cell_lat` and `cell_lon` columns."""
    return [
        expr(f"int({index_col} DIV {CELL_COLUMNS} * {CELL_DEGREES} - 90) AS cell_lat"),
        expr(f"int({index_col} % {CELL_COLUMNS} * {CELL_DEGREES} - 180) AS cell_lon"),
    ]


def cell_area() -> Column:
    """Return the area of a cell relative to one on the equator."""
    return cos(radians(col("cell_lat") + CELL_DEGREES / 2))

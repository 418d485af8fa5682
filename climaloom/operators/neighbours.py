"""Nearest-neighbour and radius searches over stations.

Stations are converted to 3D Cartesian coordinates and bucketed into cubes, so the poles and the date line need no
special handling. A search equi-joins on the few cubes that overlap its sphere, then filters by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from climaloom.functions.geo import (
    EARTH_RADIUS_KM,
    cell_corner,
    distance_km,
    round_to_metres,
)
from climaloom.plans.lineage import checkpoint
from climaloom.plans.ordering import get_top_k_per_group
from climaloom.plans.shaping import join_in_parts, join_summary

# Distances are rounded to whole metres for comparison, so every search radius is padded slightly.
_MARGIN_KM = 0.002
_AXES = ("x", "y", "z")
_CUBE = ("cube_x", "cube_y", "cube_z")

# Cubes with more stations than this are split into several parts to limit join skew.
_STATIONS_PER_PART = 256


def get_located_stations(stations: DataFrame) -> DataFrame:
    """Filter to stations with valid coordinates and add their grid cell."""
    return stations.filter("abs(latitude) <= 90 AND abs(longitude) <= 180").withColumns(
        cell_corner()
    )


def find_nearest_neighbours(
    located_stations: DataFrame,
    k: int = 5,
    max_km: float = 300,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find each station's `k` nearest neighbours within `max_km`, returning `rank`, `neighbour_id` and `distance_km`.

    The result is exact but avoids all-pairs comparisons in dense clusters: each site (distinct location) limits its
    search to a radius guaranteed to contain enough neighbours. Co-located stations share one search. The `within`
    columns split the stations into groups that are searched independently.
    """
    longitude_sql = "IF(abs(latitude) = 90, 0D, longitude) AS longitude"
    station_coords = located_stations.selectExpr(
        *within, "station_id", "latitude", longitude_sql
    )
    site_key = [*within, "latitude", "longitude"]
    cube_key = [*within, "edge", *_CUBE]
    # Ties are broken by lowest ID and self-matches are excluded, so only a site's first k + 1 stations can be selected.
    eligible = get_top_k_per_group(station_coords, site_key, ["station_id"], k + 1)
    sites = checkpoint(
        eligible.groupBy(*site_key)
        .agg(collect_list("station_id").alias("ids"))
        .withColumns(_cartesian_coordinates())
    )

    edge_lengths = [
        max_km / 2**level for level in range(math.ceil(math.log2(max_km / _MARGIN_KM)))
    ]
    site_cubes = sites.withColumn("edge", explode(lit(edge_lengths))).withColumns(
        _containing_cube()
    )
    targets = site_cubes.selectExpr(
        *cube_key, "latitude AS to_latitude", "longitude AS to_longitude", "ids"
    )
    candidates = (
        _explode_overlapping_cubes(
            _compute_search_radii(site_cubes, k + 1, max_km, within)
        )
        .join(targets.hint("merge"), cube_key)
        .withColumn(
            "distance_km",
            distance_km("latitude", "longitude", "to_latitude", "to_longitude"),
        )
        .withColumn("metres", round_to_metres(col("distance_km")))
        .filter(
            (col("distance_km") <= col("radius")) & (col("metres") <= 1000 * max_km)
        )
        .select(
            *site_key, explode("ids").alias("neighbour_id"), "distance_km", "metres"
        )
    )
    sort_cols = ["metres", "neighbour_id"]
    nearest_by_site = get_top_k_per_group(
        candidates, site_key, sort_cols, k + 1
    ).groupBy(*site_key)
    nearest_by_site = nearest_by_site.agg(
        sort_array(collect_list(struct(*sort_cols, "distance_km"))).alias("nearest")
    )
    neighbours_sql = (
        f"slice(filter(nearest, near -> near.neighbour_id != station_id), 1, {k:d})"
    )
    return (
        join_summary(station_coords, nearest_by_site, site_key)
        .selectExpr(
            *within, "station_id", f"posexplode({neighbours_sql}) AS (place, near)"
        )
        .selectExpr(
            *within,
            "station_id",
            "place + 1 AS rank",
            "near.neighbour_id",
            "near.distance_km",
        )
    )


def find_pairs_within(located_stations: DataFrame, max_km: float) -> DataFrame:
    """Find unique station pairs at most `max_km` apart, returning `station_a`, `station_b` and `distance_km`."""
    station_struct = struct("station_id", "latitude", "longitude").alias("row")
    points = located_stations.select(
        station_struct,
        *(coord.alias(name) for name, coord in _cartesian_coordinates().items()),
    )
    points = checkpoint(
        points.withColumns(
            {"edge": lit(float(max_km)), "radius": lit(max_km + _MARGIN_KM)}
        )
    )
    targets = points.withColumns(_containing_cube()).selectExpr(*_CUBE, "row AS b")
    query_points = _explode_overlapping_cubes(points).selectExpr(*_CUBE, "row AS a")
    return (
        join_in_parts(targets, query_points, _CUBE, "b.station_id", _STATIONS_PER_PART)
        .filter("a.station_id < b.station_id")
        .select(
            "a",
            "b",
            distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude").alias(
                "distance_km"
            ),
        )
        .filter(round_to_metres(col("distance_km")) <= 1000 * max_km)
        .selectExpr(
            "a.station_id AS station_a", "b.station_id AS station_b", "distance_km"
        )
    )


def _cartesian_coordinates() -> dict[str, Column]:
    return {
        "x": expr(
            f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * cos(radians(longitude))"
        ),
        "y": expr(
            f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * sin(radians(longitude))"
        ),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians(latitude))"),
    }


def _containing_cube() -> dict[str, Column]:
    return {f"cube_{axis}": expr(f"floor({axis} / edge)") for axis in _AXES}


def _explode_overlapping_cubes(points: DataFrame) -> DataFrame:
    """Explode each point into one row per cube of size `edge` that overlaps its search `radius`."""
    for axis in _AXES:
        cube_range = f"sequence(floor(({axis} - radius) / edge), floor(({axis} + radius) / edge))"
        points = points.selectExpr("*", f"explode({cube_range}) AS cube_{axis}")
    squared_distances = (
        f"pow(greatest(cube_{axis} * edge - {axis}, {axis} - (cube_{axis} + 1) * edge, 0), 2)"
        for axis in _AXES
    )
    return points.filter(f"{' + '.join(squared_distances)} <= radius * radius")


def _compute_search_radii(
    site_cubes: DataFrame, min_stations: int, max_km: float, within: Sequence[str]
) -> DataFrame:
    """Compute each site's search `radius` and a cube `edge` of similar size.

    The radius is guaranteed to contain `min_stations` stations unless capped at `max_km`. It is the distance to the
    farthest corner of the stations' bounding box in the site's smallest cube that contains enough stations.
    """
    bounds = [
        expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for axis in _AXES
        for agg_name in ("min", "max")
    ]
    cube_stats = site_cubes.groupBy(*within, "edge", *_CUBE).agg(
        F.sum(size("ids")).alias("n_stations"), *bounds
    )
    chord = "sqrt({})".format(
        " + ".join(f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES)
    )
    arc = f"2 * {EARTH_RADIUS_KM}D * asin(least({chord} / (2 * {EARTH_RADIUS_KM}D), 1))"
    return (
        join_summary(
            site_cubes,
            cube_stats.filter(col("n_stations") >= min_stations),
            [*within, "edge", *_CUBE],
            "left",
        )
        .groupBy(*within, "latitude", "longitude", *_AXES)
        .agg(
            expr(
                f"least(min(IF(n_stations > 0, {arc}, NULL)), {max_km}D) + {_MARGIN_KM}D AS radius"
            ),
            expr("coalesce(min(IF(n_stations > 0, edge, NULL)), max(edge)) AS edge"),
        )
    )

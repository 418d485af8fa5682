"""Tests comparing the neighbour searches with a brute-force, all-pairs reference."""

import math
import random

import pytest

from climaloom.operators import neighbours
from climaloom.operators.neighbours import (
    get_located_stations,
    find_nearest_neighbours,
    find_pairs_within,
)
from tests.builders import rows, make_stations_df


@pytest.fixture(scope="module")
def places():
    """Return station clusters from metre to continent scale, including polar, date-line and co-located cases."""
    rng = random.Random(3)
    clusters = [
        (48, 11, 0.0001),
        (48, 11.5, 0.05),
        (48, 14, 3),
        (89.5, 0, 170),
        (-20, 180, 1),
        (0, 0, 60),
        (48, 12, 0),
    ]
    points = [
        (
            min(90.0, lat + rng.uniform(-1, 1) * min(spread, 2)),
            (lon + rng.uniform(-1, 1) * spread + 180) % 360 - 180,
        )
        for lat, lon, spread in clusters
        for _ in range(45)
    ]
    rng.shuffle(points)
    return {f"S{i:03d}": point for i, point in enumerate(points)}


def great_circle_distance_metres(point_a, point_b):
    def to_unit_vector(lat, lon):
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        to_unit_vector(*map(math.radians, point_a)),
        to_unit_vector(*map(math.radians, point_b)),
    )
    return round(2 * 6_371_000 * math.asin(chord / 2))


@pytest.mark.parametrize(("k", "max_km"), [(5, 300), (1, 2), (60, 5000)])
def test_nearest_neighbours_match_brute_force(spark, places, k, max_km):
    expected = []
    for station_id, point in places.items():
        by_distance = sorted(
            (great_circle_distance_metres(point, other_point), other_id)
            for other_id, other_point in places.items()
            if other_id != station_id
        )
        nearest_ids = [
            other_id
            for distance, other_id in by_distance[:k]
            if distance <= 1000 * max_km
        ]
        expected += [
            (station_id, rank, other_id) for rank, other_id in enumerate(nearest_ids, 1)
        ]
    neighbours_df = find_nearest_neighbours(
        get_located_stations(make_stations_df(spark, places)), k, max_km
    )
    assert rows(neighbours_df, "station_id", "rank", "neighbour_id") == expected


def test_nearby_pairs_are_found_exactly_once_when_grid_cells_are_split(
    spark, places, monkeypatch
):
    monkeypatch.setattr(neighbours, "_STATIONS_PER_PART", 7)
    pairs_df = find_pairs_within(
        get_located_stations(make_stations_df(spark, places)), 100
    )
    expected = [
        (a, b)
        for a in places
        for b in places
        if a < b and great_circle_distance_metres(places[a], places[b]) <= 100_000
    ]
    assert rows(pairs_df, "station_a", "station_b") == expected

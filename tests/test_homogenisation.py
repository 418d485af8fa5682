"""Tests that homogenisation joins neighbour records only to stations that still need them."""

import numpy as np

from climaloom.models import homogenisation
from climaloom.plans.shaping import join_in_parts
from tests.builders import make_line, make_lines_df, rows, make_stations_df


def test_converged_region_joins_neighbour_records_once(spark, monkeypatch):
    regions_per_join = []

    def spy_join(links_df, *args):
        regions_per_join.append(
            {station[:2] for (station,) in rows(links_df, "station_id")}
        )
        return join_in_parts(links_df, *args)

    monkeypatch.setattr(homogenisation, "join_in_parts", spy_join)
    station_coords = {
        f"{region}{i:09d}": (lat + i / 10, 8.0)
        for region, lat in (("XA", 50), ("XB", 10))
        for i in range(4)
    }
    temperature_tenths = np.random.default_rng(1).integers(
        149, 152, (len(station_coords), 60)
    )
    temperature_tenths[0, :30] += 20
    texts = [
        make_line(1990 + month // 12, month % 12 + 1, [value] * 20, station=station)
        for station, monthly_values in zip(
            station_coords, temperature_tenths, strict=True
        )
        for month, value in enumerate(monthly_values)
    ]
    series_df = homogenisation.homogenise(
        make_lines_df(spark, texts), make_stations_df(spark, station_coords)
    )
    assert rows(series_df.filter("starts_segment"), "station_id", "year", "month") == [
        ("XA000000000", 1992, 7)
    ]
    assert regions_per_join == [{"XA", "XB"}, {"XA"}]

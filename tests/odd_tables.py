"""A small, complete set of input tables covering edge cases. All data, including the corrupt records, is synthetic."""

from __future__ import annotations

import calendar
import gzip
import itertools
import math
import random
import tarfile
from collections.abc import Iterator
from datetime import date, timedelta

from climaloom.functions.layout import ELEMENTS
from tests.builders import timestamp_at, make_line, make_tar

HOT_KEY_STATION = "XAW00000000"

# Neighbours across the date line, near the pole and on the equator, plus duplicate, missing and invalid coordinates.
STATION_COORDINATES = {
    HOT_KEY_STATION: (52.1, 179.8),
    "XA000000001": (52.3, -179.9),
    "XA000000002": (52.0, 180.0),
    "XA000000003": (52.1, 179.8),
    "XB000000004": (90.0, 10.0),
    "XB000000005": (89.6, -170.0),
    "XB000000006": (90.0, -60.0),
    "ZZ000000007": (-0.2, 20.0),
    "ZZ000000008": (0.0, 20.3),
    "xa000000009": (None, 3.0),
    "XA000000010": (-999.0, -999.0),
    "XA000000011": (math.nan, 5.0),
}
LONG_RECORD_STATIONS = list(STATION_COORDINATES)[:10]
ELEVATIONS = [None, -999.9, 12.0, 800.0]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    texts = [
        *_generate_regular_lines(rng),
        *_generate_edge_case_lines(),
        *_generate_malformed_lines(),
    ]
    lines = [
        (3 * i, f"{text[:11] if text[:11].isalnum() else HOT_KEY_STATION}.dly", text)
        for i, text in enumerate(texts, 1)
    ]
    return {
        "station_lines": lines,
        "station_archives": list(_generate_archives(texts)),
        "stored_objects": list(_generate_objects(lines)),
        "line_updates": list(_generate_updates(rng, texts)),
        "daily_reports": list(_generate_reports(rng)),
        "stations": [
            (station_id, *coords, rng.choice(ELEVATIONS), " Å ")
            for station_id, coords in STATION_COORDINATES.items()
        ],
        "countries": [("XA", "Aland", "North"), ("XB", "Beland", "North")],
        "element_codes": [
            ("TMAX", "highest", "degC", 10, -900, 600),
            ("PRCP", "rain", "mm", 10, 0, None),
            ("SNOW", "snow", "mm", 1, None, None),
        ],
    }


def _make_random_reading(rng: random.Random, month: int, element: str) -> int:
    if element == "PRCP":
        return rng.choice([0, 0, 0, 4, 10, rng.randrange(400)])
    return int(
        rng.gauss(150 if element == "TMAX" else 60, 35)
        - 90 * math.cos(month * math.pi / 6)
    )


def _make_random_line(
    rng: random.Random, station: str, year: int, month: int, element: str
) -> str:
    values = [
        _make_random_reading(rng, month, element)
        for _ in range(calendar.monthrange(year, month)[1])
    ]
    if rng.random() < 0.15:
        start = rng.randrange(28)
        length = rng.randrange(1, 14)
        values[start : start + length] = [None] * len(values[start : start + length])
    if rng.random() < 0.03:
        values[rng.randrange(28)] = rng.choice([9999, -3, 25000])
    return make_line(
        year,
        month,
        values,
        element,
        station,
        {rng.randrange(1, 90): rng.choice([" O7", "T E", "é🌡?"])},
    )


def _generate_regular_lines(rng: random.Random) -> Iterator[str]:
    """Yield regular lines with key skew: the hot-key station reports each month five times, a third of all lines."""
    for station in [*LONG_RECORD_STATIONS, *[HOT_KEY_STATION] * 4]:
        for year in (1969, 1980, 1981, *range(2004, 2012), 2019, 2020):
            for month in range(1, 13):
                yield from (
                    _make_random_line(rng, station, year, month, e)
                    for e in ELEMENTS
                    if rng.random() < 0.98
                )
    # Add two more recent years so that some stations have enough data for a present-day climatology.
    recent_rng = random.Random(8)
    for station, year, month in itertools.product(
        LONG_RECORD_STATIONS[1::4], (2021, 2022), range(1, 13)
    ):
        yield from (
            _make_random_line(recent_rng, station, year, month, element)
            for element in ("TMAX", "TMIN")
        )


def _generate_edge_case_lines() -> Iterator[str]:
    for year in range(1999, 2011):
        for month in range(1, 13):
            yield from (
                make_line(year, month, [77] * 31, element, "XACONSTANT0")
                for element in ELEMENTS
            )
    # Precipitation only: January is dry in some years, February is nearly constant, and March has too few wet years to fit.
    for year in range(1990, 2013):
        precip_by_month = {
            1: [year % 4 * year % 89] * 31,
            2: [500] * 27 + [500 + 9 * (year % 7)],
            3: [year % 3 // 2 * year] * 31,
        }
        yield from (
            make_line(year, month, values, "PRCP", "XARAINONLY0")
            for month, values in precip_by_month.items()
        )
    # Stuck-sensor runs: one of exactly seven days across a year boundary, and one of only six days.
    yield make_line(1995, 12, {**dict.fromkeys(range(1, 7), 5), 31: 8})
    yield make_line(1996, 1, [8] * 6 + [9])
    # A chain of station IDs, each sharing one duplicate month with the next.
    for link in range(5):
        yield from (
            make_line(
                1960 + link, 1, range(link, link + 25), "TMIN", f"XCCHAIN000{link + i}"
            )
            for i in (0, 1)
        )
    for year in (1000, 1582, 9999, 999, -5, "19?4"):
        yield from (
            make_line(year, 10, range(31), element) for element in ("TMAX", "PRCP")
        )
    for month in (" 7", "7 ", "+7", 0, 13, "-1", "??"):
        yield from (
            make_line(year, month, [year % 50] * 31, e)
            for year in (1990, 1991, 1993)
            for e in ("TMAX", "PRCP")
        )


def _generate_malformed_lines() -> Iterator[str]:
    edge_case_values = [
        "+12",
        "0012",
        "12   ",
        "1.5",
        "\t12",
        "1 2",
        "--7",
        "",
        "12°",
        "١٢",
        "🌡",
        "1e1",
        "12 ",
        "-0",
        "+",
    ]
    full_line = make_line(
        1992,
        2,
        [*edge_case_values, *range(16)],
        flags={17: " \u0085 ", 18: "?? ", 19: "  é"},
    )
    yield from (
        "",
        "   ",
        "# relevé interrompu",
        full_line,
        full_line + "  ",
        full_line * 3,
        full_line.lower(),
        full_line[:266],
    )
    for i, length in enumerate((5, 13, 19, 21, 25, 26, 27, 28, 35, 36, 100)):
        yield make_line(1950 + i, 3, range(1000, 1031), flags={2: " X "})[:length]
    yield from (
        make_line(1992, 4, range(31)),
        make_line(1992, 4, [1], "SNOW"),
        make_line(1992, 4, [1], "XOBS"),
        make_line(2005, 6)[:21],
    )


def _generate_updates(rng: random.Random, texts: list[str]) -> Iterator[tuple]:
    keys = [text[:21] for text in rng.sample(texts[:4000], 40)] + [
        "XDNEW000001200001TMAX",
        "XA0000000011990 7TMAX",
    ]
    keys += ["XA000000001199013PRCP", "XA000000001199202TMAX"] + [keys[0]] * 20
    for update_id in range(150):
        key = rng.choice(keys)
        issued_hour = rng.randrange(30)
        change_type = rng.choice(["upsert"] * 6 + ["delete"] * 2 + ["UPSERT", "", None])
        text = (
            key
            if change_type == "delete"
            else key + _make_random_line(rng, key[:11], 2000, 1, key[17:])[21:]
        )
        text = rng.choice(
            [text] * 12 + [None, text[:20], text[:40], text[:11] + "YYYY" + text[15:]]
        )
        yield from [
            (
                update_id,
                change_type,
                text,
                timestamp_at(issued_hour),
                timestamp_at(issued_hour + rng.randrange(700)),
            )
        ] * rng.choice([1, 1, 2])


def _generate_reports(rng: random.Random) -> Iterator[tuple]:
    station_ids = [
        *LONG_RECORD_STATIONS[:4],
        HOT_KEY_STATION,
        "xa000000009",
        "short",
        None,
    ]
    for report_id in range(2500):
        day = rng.randrange(40)
        element = rng.choice(["TMAX", "TMAX", "TMIN", "PRCP", "tmax", None])
        reading = rng.choice(
            [_make_random_reading(rng, 1, element) + 60] * 15
            + [None, -9999, 100_000, 2**31 - 1, -(2**31)]
        )
        observation_date = rng.choice(
            [date(2025, 1, 1) + timedelta(day)] * 30
            + [None, date(2026, 1, 1), date(999, 1, 1)]
        )
        received_at = timestamp_at(
            24 * (day + rng.choice([0, 1, 1, 1, 7, 8, 30]))
            + rng.choice([0, 12, 23.999])
        )
        yield from [
            (
                report_id,
                rng.choice(station_ids),
                observation_date,
                element,
                reading,
                received_at,
            )
        ] * rng.choice([1, 1, 1, 2])
    # A reporting gap of exactly 48 hours, followed by one just over 48 hours.
    for i, hours in enumerate((0, 48, 96.000001, 500)):
        yield 9000 + i, "XB000000004", date(2025, 1, 1), "SNOW", 1, timestamp_at(hours)


def _generate_archives(texts: list[str]) -> Iterator[tuple]:
    def make_station_file(station: str, line_break: str = "\n") -> str:
        return line_break.join(text for text in texts if text.startswith(station))

    valid_tar = make_tar(
        ("XA000000002.dly", make_station_file("XA000000002")),
        ("XA000000003.dly", make_station_file("XA000000003") + "\n"),
    )
    valid_gzip = gzip.compress(valid_tar)
    mixed_tar = make_tar(
        (f"{'längd/' * 30}XA000000001.dly", "older copy"),
        ("again/XA000000001.dly", make_station_file("XA000000001", "\r\n")),
        ("XB000000004.dly", make_station_file("XB000000004", "\r") + "\r\r"),
        ("._XB000000005.dly", make_station_file("XB000000005")),
        ("é [1] + 50%.dly", b"caf\xe9\n\n\xf0\x9f\n"),
        ("empty.dly", ""),
        ("UPPER.DLY", "skipped"),
        ("notes.dly.bak", b"\x00\x01"),
        folder=tarfile.DIRTYPE,
        symlink=tarfile.SYMTYPE,
        hardlink=tarfile.LNKTYPE,
    )
    tar_to_corrupt = make_tar(("lost.dly", "x" * 512), ("also_lost.dly", "y"))
    valid_archives = [
        (5, valid_gzip),
        (
            5,
            gzip.compress(
                make_tar(("XA000000002.dly", make_station_file("ZZ000000007")))
            ),
        ),
        (
            1,
            gzip.compress(
                make_tar(
                    ("XA000000003.dly", "uploaded earlier"),
                    ("empty.dly", "not empty at first"),
                )
            ),
        ),
        (2, gzip.compress(mixed_tar)),
        (2, gzip.compress(make_tar())),
        (0, gzip.compress(valid_tar[:700]) + gzip.compress(valid_tar[700:])),
    ]
    bad_checksum = valid_gzip[:-8] + bytes(4) + valid_gzip[-4:]
    truncated_tars = [
        gzip.compress(tar_to_corrupt[:length]) for length in (0, 700, 1024, 1100)
    ]
    corrupt_header = gzip.compress(
        tar_to_corrupt[:1024] + b"#" * 512 + tar_to_corrupt[1536:]
    )
    corrupt_archives = [
        None,
        b"",
        b"not gzip",
        valid_tar,
        valid_gzip[:-20],
        bad_checksum,
        corrupt_header,
        *truncated_tars,
    ]
    corrupt_archives += [
        _make_bad_header_archive(size=-512),
        _make_bad_header_archive(size=2**70),
        _make_bad_header_archive(pax={"GNU.sparse.map": "x,y"}),
    ]
    for archive_id, (hours, content) in enumerate(
        [*valid_archives, *((9, content) for content in corrupt_archives)], 1
    ):
        yield archive_id, "archives/same_name.tar.gz", timestamp_at(hours), content


def _make_bad_header_archive(size: int = 0, pax: dict[str, str] | None = None) -> bytes:
    """Build an archive whose second header has a valid checksum but invalid metadata."""
    entry = tarfile.TarInfo("impossible.bin")
    entry.size, entry.pax_headers = size, pax or {}
    header = entry.tobuf(tarfile.PAX_FORMAT if pax else tarfile.GNU_FORMAT)
    return gzip.compress(tarfile.TarInfo("lost.dly").tobuf() + header + bytes(1024))


def _generate_objects(lines: list[tuple]) -> Iterator[tuple]:
    loaded_size = sum(
        len(text.encode()) + 1 for _, name, text in lines if name == "XA000000003.dly"
    )
    sizes = {
        "daily/XA000000003.dly": loaded_size,
        "daily/XA000000002.dly": 5,
        "daily/empty.dly": 0,
        "daily/other.dly": 9,
    }
    near_miss_keys = (
        "daily/",
        "daily/old/XA000000001.dly",
        "Daily/XB000000004.dly",
        "daily/a.dly.tmp",
    )
    non_matching_keys = (*near_miss_keys, "b.dly", "/c.dly", "")
    for hours, (key, size) in enumerate(
        {**sizes, **dict.fromkeys(non_matching_keys, 0)}.items()
    ):
        yield key, size, timestamp_at(hours)

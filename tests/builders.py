"""Builders for small test inputs. All stations, readings and corrupt records are synthetic."""

from __future__ import annotations

import io
import tarfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climaloom.operators.lines import parse_lines
from climaloom.sources.tables import SCHEMAS

STATION = "XA000000001"

Values = Sequence[int | str | None] | Mapping[int, int | str]


def make_line(
    year: int | str,
    month: int | str,
    values: Values = (),
    element: str = "TMAX",
    station: str = STATION,
    flags: Mapping[int, str] | None = None,
) -> str:
    """Build a station line. `values` starts at day 1 or is keyed by day; `flags` maps days to three characters."""
    by_day = values if isinstance(values, Mapping) else dict(enumerate(values, 1))
    day_fields = (
        f"{-9999 if by_day.get(day) is None else by_day[day]:>5}{(flags or {}).get(day, '   ')}"
        for day in range(1, 32)
    )
    return f"{station}{year:>4}{month:0>2}{element}{''.join(day_fields)}"


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_line_rows(texts: Iterable[str]) -> list[tuple]:
    return [
        (line_id, f"{text[:11]}.dly", text) for line_id, text in enumerate(texts, 1)
    ]


def make_lines_df(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    """Parse raw lines into the operators' input format, assigning line ids in the given order."""
    return parse_lines(table(spark, "station_lines", make_line_rows(texts)))


def make_stations_df(
    spark: SparkSession, coordinates: Mapping[str, tuple[float, float]]
) -> DataFrame:
    return table(
        spark,
        "stations",
        [
            (station, lat, lon, 100.0, None)
            for station, (lat, lon) in coordinates.items()
        ],
    )


def make_tar(*members: tuple[str, bytes | str], **special_members: bytes) -> bytes:
    """Build an uncompressed tar of regular files. Each keyword adds a `<keyword>.dly` member of the given tar type."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, member_type in special_members.items():
            entry = tarfile.TarInfo(f"{name}.dly")
            entry.type, entry.linkname = member_type, "elsewhere"
            archive.addfile(entry)
        for name, content in members:
            data = content.encode() if isinstance(content, str) else content
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()


def rows(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected = data.select(list(columns)) if columns else data
    records = (
        (row.values() for row in selected.to_pylist())
        if isinstance(selected, pa.Table)
        else selected.collect()
    )
    return sorted(
        map(tuple, records),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_folder_files(folder: Path) -> dict[str, bytes]:
    """Return a flat folder's file contents by name. A leftover subfolder raises an error."""
    return {path.name: path.read_bytes() for path in folder.iterdir()}

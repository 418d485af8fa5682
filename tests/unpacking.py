"""Reference implementation that extracts a dataset's archives in memory using the standard library."""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib
from itertools import takewhile
from typing import NamedTuple

from tests.datasets import Dataset


class FileVersion(NamedTuple):
    archive_id: int
    file_name: str
    content: bytes

    @property
    def lines(self) -> list[str]:
        return [
            raw_line.decode(errors="replace") for raw_line in self.content.splitlines()
        ]


class UnpackedArchive(NamedTuple):
    copies: list[FileVersion]
    n_members: int


def unpack_archive(
    archive_id: int, archive_bytes: bytes | None
) -> UnpackedArchive | None:
    """Extract the station files from a tar.gz archive, or return None if it is corrupt or truncated."""
    try:
        tar_bytes = gzip.decompress(archive_bytes or b"")
        with tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:") as archive:
            members = list(takewhile(lambda member: member.size >= 0, archive))
            is_complete = tar_bytes[archive.offset :].startswith(
                bytes(tarfile.BLOCKSIZE)
            )
            versions = [
                FileVersion(
                    archive_id,
                    member.name.split("/")[-1],
                    archive.extractfile(member).read(),
                )
                for member in members
                if member.isfile() and member.name.endswith(".dly")
            ]
    except (OSError, EOFError, ValueError, OverflowError, zlib.error, tarfile.TarError):
        return None
    return UnpackedArchive(versions, len(members)) if is_complete else None


def unpack_all_archives(data: Dataset) -> dict[int, UnpackedArchive | None]:
    """Return all unpacked archives keyed by archive ID, in upload order."""
    query = "SELECT archive_id, archive_bytes FROM station_archives ORDER BY uploaded_at, archive_id"
    return {
        archive_id: unpack_archive(archive_id, archive_bytes)
        for archive_id, archive_bytes in data.duckdb.sql(query).fetchall()
    }


def get_latest_file_versions(data: Dataset) -> list[FileVersion]:
    """Return the latest version of each file, sorted by file name."""
    latest_by_name = {
        version.file_name: version
        for archive in unpack_all_archives(data).values()
        if archive
        for version in archive.copies
    }
    return [latest_by_name[name] for name in sorted(latest_by_name)]


def to_station_line_rows(versions: list[FileVersion]) -> list[tuple]:
    """Convert file versions to `station_lines` rows, one per line."""
    file_lines = [
        (version.file_name, text) for version in versions for text in version.lines
    ]
    return [(line_id, *row) for line_id, row in enumerate(file_lines)]

"""Write gzip-compressed tar archives and list their members.

Each member is compressed independently by the task that holds it and flushed to a byte boundary. The resulting chunks
can be concatenated into a standard gzip stream, so the task that writes an archive only has to copy them.
"""

from __future__ import annotations

import hashlib
import itertools
import struct
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from climaloom.plans.shaping import repartition_for_compute
from climaloom.sources.archives import members
from climaloom.sources.filesystem import Location, FileSystemFactory, write_staged
from climaloom.sources.rows import Rows, map_rows

# A gzip header with no file name or timestamp, and an empty final deflate block.
_GZIP_HEADER = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_FINAL_DEFLATE_BLOCK = b"\x03\x00"


def pack_archives(files: DataFrame, folder: str) -> int:
    """Write (`archive_name`, `file_name`, `content`) rows as archives and return the number of archives written.

    Members are sorted by name. An archive is moved to its final path only once it is complete, and the same rows
    always produce identical bytes.
    """

    def compress_members(rows: Rows) -> Rows:
        for row in rows:
            header = tarfile.TarInfo(row["file_name"])
            header.size = len(content := row.pop("content"))
            yield {
                **row,
                **_deflate_chunk(
                    header.tobuf() + content + bytes(-header.size % tarfile.BLOCKSIZE)
                ),
            }

    location = Location(files.sparkSession, folder)
    with location.staging_area() as staging:
        fs_factory = FileSystemFactory(files.sparkSession)
        target_uri = location.uri()
        staging_uri = staging.uri()

        def write(rows: Rows) -> Rows:
            (fs, target_dir), (_, staging_dir) = fs_factory.open(
                target_uri
            ), fs_factory.open(staging_uri)
            for name, chunks in itertools.groupby(rows, itemgetter("archive_name")):
                fs.move(
                    write_staged(fs, staging_dir, _iter_gzip_stream(chunks)),
                    f"{target_dir}/{name}",
                )
                yield {"archive_name": name}

        contents = files.select(
            "archive_name", "file_name", col("content").cast("binary")
        )
        schema = "archive_name string, file_name string, deflated binary, size bigint, checksum bigint"
        chunks = repartition_for_compute(
            map_rows(contents, compress_members, schema), "archive_name"
        )
        return map_rows(
            chunks.sortWithinPartitions("archive_name", "file_name"),
            write,
            "archive_name string",
        ).count()


def list_members(archives: DataFrame, folder: str) -> DataFrame:
    """List the station files in the named archives, with `member_no`, `n_lines`, `size_bytes` and `sha256`."""
    fs_factory = FileSystemFactory(archives.sparkSession)
    uri = Location(archives.sparkSession, folder).uri()

    def describe_members(rows: Rows) -> Rows:
        fs, root = fs_factory.open(uri)
        for row in rows:
            for member, stream in members(
                fs.open_input_stream(f"{root}/{row['archive_name']}", compression=None)
            ):
                content = stream.read() if stream else b""
                yield {
                    **row,
                    **member,
                    "n_lines": content.count(b"\n"),
                    "sha256": hashlib.sha256(content).hexdigest(),
                }

    schema = "archive_name string, member_no int, file_name string, n_lines bigint, size_bytes bigint, sha256 string"
    return map_rows(
        repartition_for_compute(archives, "archive_name"), describe_members, schema
    )


def _deflate_chunk(data: bytes) -> dict[str, Any]:
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    deflated = compressor.compress(data) + compressor.flush(zlib.Z_SYNC_FLUSH)
    return {"deflated": deflated, "size": len(data), "checksum": zlib.crc32(data)}


def _iter_gzip_stream(chunks: Iterable[dict[str, Any]]) -> Iterator[bytes]:
    checksum = size = 0
    yield _GZIP_HEADER
    for chunk in itertools.chain(
        chunks, [_deflate_chunk(bytes(2 * tarfile.BLOCKSIZE))]
    ):
        # CRCs are linear, so the combined CRC of two chunks can be derived from their CRCs and the second one's length.
        zeros = bytes(chunk["size"])
        checksum = zlib.crc32(zeros, checksum) ^ zlib.crc32(zeros) ^ chunk["checksum"]
        size += chunk["size"]
        yield chunk["deflated"]
    yield _FINAL_DEFLATE_BLOCK + struct.pack("<II", checksum, size % 2**32)

"""Read and write gzip-compressed tar archives of station files.

An `archives` DataFrame has `archive_id`, `uploaded_at` and either `archive_bytes` or, for files of any size,
`archive_uri`. Gzip is not splittable, so a single task streams each archive in one pass and emits its members in
blocks. These blocks are ordinary rows, so downstream processing can run in parallel.
"""

from __future__ import annotations

import gzip
import io
import itertools
import tarfile
import zlib
from collections.abc import Iterator
from operator import itemgetter
from typing import Any, BinaryIO

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, posexplode_outer, split

from climaloom.functions.layout import FILE_SUFFIX
from climaloom.plans.shaping import repartition_for_compute
from climaloom.sources.filesystem import (
    CHUNK_BYTES,
    Location,
    FileSystemFactory,
    write_staged,
)
from climaloom.sources.rows import Rows, map_rows
from climaloom.sources.text_blocks import decode_block, iter_line_blocks

MANIFEST = "manifest.parquet"

_MEMBER_KEY = ["archive_id", "member_no"]
_UNPACKED_SCHEMA = (
    "archive_id bigint, uploaded_at timestamp, member_no int, file_name string, size_bytes bigint, n_lines bigint,"
    " n_skipped bigint, problem string, lines_before bigint, block binary, repaired string"
)
_MANIFEST_SCHEMA = "archive_id bigint, uploaded_at timestamp, name string"

# Errors raised by corrupt archives. Storage errors are excluded so that they fail the task and Spark retries it.
_ARCHIVE_ERRORS = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError)
_HEADER_ERRORS = (
    tarfile.EmptyHeaderError,
    tarfile.TruncatedHeaderError,
    tarfile.InvalidHeaderError,
    ValueError,
)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives in a folder.

    Use the folder's manifest (`archive_id`, `uploaded_at`, `name`) if it has one. Otherwise list `.tar.gz` files
    recursively, using the modification time as `uploaded_at` and a hash of the path as `archive_id`.
    """
    location = Location(spark, folder)
    if (location / MANIFEST).exists():
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(str(location / MANIFEST))
        uri = concat(
            lit(f"{location.uri()}/"), expr("replace(url_encode(name), '+', '%20')")
        )
        archives = manifest.select(
            "archive_id", "uploaded_at", uri.alias("archive_uri")
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.tar.gz", recursiveFileLookup=True
        )
        archives = reader.load(folder).selectExpr(
            "xxhash64(path) AS archive_id",
            "modificationTime AS uploaded_at",
            "_metadata.file_path AS archive_uri",
        )
    return repartition_for_compute(archives, "archive_id")


def write_archives(archives: DataFrame, folder: str) -> None:
    """Export a table of `archive_bytes` as files with a manifest, in the layout that `find_archives` reads."""
    location = Location(archives.sparkSession, folder)
    with location.staging_area() as staging:
        fs_factory = FileSystemFactory(archives.sparkSession)
        target_uri = location.uri()
        staging_uri = staging.uri()

        def write_partition(rows: Rows) -> Rows:
            (fs, target_dir), (_, staging_dir) = fs_factory.open(
                target_uri
            ), fs_factory.open(staging_uri)
            for archive in rows:
                name = f"{archive['archive_id']}.tar.gz"
                fs.move(
                    write_staged(
                        fs, staging_dir, [archive.pop("archive_bytes") or b""]
                    ),
                    f"{target_dir}/{name}",
                )
                yield {**archive, "name": name}

        map_rows(archives, write_partition, _MANIFEST_SCHEMA).write.mode(
            "overwrite"
        ).parquet(str(location / MANIFEST))


def unpack_archives(archives: DataFrame, with_content: bool = True) -> DataFrame:
    """Unpack the archives into rows. Materialize the result before reusing it to avoid decompressing them again.

    Each station file produces a metadata row, numbered by `member_no`, and one row per `block` of bytes, with its
    line offset in `lines_before`. Each archive ends with a trailer row whose `member_no` is null. It holds `n_skipped`
    or, for a corrupt archive, the error in `problem`, in which case that archive's earlier rows must be ignored.
    """
    fs_factory = FileSystemFactory(archives.sparkSession)

    def unpack_archive(archive: dict[str, Any]) -> Rows:
        n_skipped = 0
        try:
            for member, content in members(_open(archive, fs_factory)):
                if content is None:
                    n_skipped += 1
                else:
                    yield from (
                        {**member, **row}
                        for row in _iter_member_rows(content, with_content)
                    )
            yield {"n_skipped": n_skipped}
        except _ARCHIVE_ERRORS as error:
            yield {"problem": str(error)}

    def unpack_partition(rows: Rows) -> Rows:
        for archive in rows:
            archive_metadata = {
                "archive_id": archive["archive_id"],
                "uploaded_at": archive["uploaded_at"],
            }
            yield from ({**archive_metadata, **row} for row in unpack_archive(archive))

    return map_rows(archives, unpack_partition, _UNPACKED_SCHEMA)


def build_catalog(unpacked: DataFrame) -> DataFrame:
    """Return the station file metadata rows and archive trailer rows, without file content."""
    return unpacked.filter("lines_before IS NULL").drop(
        "lines_before", "block", "repaired"
    )


def extract_member_lines(unpacked: DataFrame, member_keys: DataFrame) -> DataFrame:
    """Return `archive_id`, `member_no`, `file_name`, `line_no` and `line_text` for each line of the given members."""
    text = expr("coalesce(repaired, string(substr(block, 1, length(block) - 1)))")
    blocks = unpacked.filter("lines_before IS NOT NULL").join(
        member_keys, _MEMBER_KEY, "left_semi"
    )
    lines = blocks.select(
        "*", posexplode_outer(split(text, "\n")).alias("place", "line_text")
    )
    return lines.selectExpr(
        *_MEMBER_KEY, "file_name", "lines_before + place + 1 AS line_no", "line_text"
    )


def extract_members(
    unpacked: DataFrame, member_keys: DataFrame, folder: str, progress: Accumulator
) -> int:
    """Write the given members byte for byte to a flat folder, incrementing `progress` per file; return the count."""
    location = Location(unpacked.sparkSession, folder)
    with location.staging_area() as staging:
        fs_factory = FileSystemFactory(unpacked.sparkSession)
        target_uri = location.uri()
        staging_uri = staging.uri()

        def write_partition(rows: Rows) -> Rows:
            (fs, target_dir), (_, staging_dir) = fs_factory.open(
                target_uri
            ), fs_factory.open(staging_uri)
            for name, file_rows in itertools.groupby(rows, itemgetter("file_name")):
                fs.move(
                    write_staged(
                        fs, staging_dir, (row["block"] or b"" for row in file_rows)
                    ),
                    f"{target_dir}/{name}",
                )
                progress.add(1)
                yield {"file_name": name}

        selected_rows = repartition_for_compute(
            unpacked.join(member_keys, _MEMBER_KEY, "left_semi"), *_MEMBER_KEY
        )
        sorted_blocks = selected_rows.sortWithinPartitions(
            *_MEMBER_KEY, "lines_before"
        ).select("file_name", "block")
        return map_rows(sorted_blocks, write_partition, "file_name string").count()


def members(compressed: BinaryIO) -> Iterator[tuple[dict[str, Any], BinaryIO | None]]:
    """Yield `(metadata, content)` for each station file in an archive and `({}, None)` for any other member."""
    with compressed, gzip.GzipFile(fileobj=compressed, mode="rb") as decompressed:
        tar = tarfile.open(
            fileobj=decompressed,
            mode="r:",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        )
        counter = itertools.count(1)
        while (entry := tar.next()) is not None:
            tar.members.clear()
            if entry.isfile() and entry.name.endswith(FILE_SUFFIX):
                name = entry.name.rpartition("/")[2]
                yield {
                    "member_no": next(counter),
                    "file_name": name,
                    "size_bytes": entry.size,
                }, tar.extractfile(entry)
            else:
                yield {}, None
        # Read to EOF, since the gzip checksum is only verified at the end of the stream.
        while decompressed.read(CHUNK_BYTES):
            pass


def _iter_member_rows(content: BinaryIO, with_content: bool) -> Rows:
    """Yield a row per block if `with_content` is set, followed by a row with the line count.

    Blocks that aren't plain LF-terminated ASCII lines also include their normalized text in `repaired`.
    """
    n_lines = 0
    for block in iter_line_blocks(content):
        is_plain = block.isascii() and block.endswith(b"\n") and b"\r" not in block
        repaired = None if is_plain else decode_block(block)
        if with_content:
            yield {"lines_before": n_lines, "block": block, "repaired": repaired}
        n_lines += block.count(b"\n") if is_plain else repaired.count("\n") + 1
    yield {"n_lines": n_lines}


class _StrictTarInfo(tarfile.TarInfo):
    """TarInfo that raises on a truncated or corrupt header, which tarfile would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, tar: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            header = tarfile.TarInfo.fromtarfile(tar)
        except _HEADER_ERRORS as error:
            raise tarfile.ReadError(str(error)) from error
        # A negative size would seek back to the same header and cause an infinite loop.
        if not 0 <= header.size < 2**62:
            raise tarfile.ReadError(f"impossible member size {header.size}")
        return header


def _open(archive: dict[str, Any], stores: FileSystemFactory) -> BinaryIO:
    if "archive_uri" in archive:
        fs, path = stores.open(archive["archive_uri"])
        return fs.open_input_stream(path, compression=None, buffer_size=CHUNK_BYTES)
    return io.BytesIO(archive["archive_bytes"] or b"")

"""Package corrected lines as a release: one archive of station files per country, and a manifest with checksums."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    max_by,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from climaloom.functions.calendar import is_real_month
from climaloom.functions.layout import FILE_SUFFIX, KEY_WIDTH, LINE_KEY, country_code
from climaloom.operators.updates import get_latest_updates, merge_line_updates
from climaloom.plans.lineage import write_scratch_table
from climaloom.sources.packing import list_members, pack_archives
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import list_station_files

log = logging.getLogger(__name__)

_ARCHIVE_SUFFIX = ".tar.gz"
_MANIFEST_COLUMNS = ("archive_name", "file_name", "size_bytes", "sha256")


class ManifestMismatchError(RuntimeError):
    """Raised when the release folder doesn't match its manifest, or wouldn't after writing."""


def write_release(lines: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Write and verify the archives and the `manifest` table, and return the archive members as read back.

    Archives from a previous release are overwritten. Nothing is deleted: if the folder contains an archive that this
    release would not overwrite, the job fails before writing any output.
    """
    spark = lines.sparkSession
    merged = merge_line_updates(lines, write_scratch_table(get_latest_updates(updates)))
    files = write_scratch_table(_build_station_files(merged))
    archive_names = files.select("archive_name").distinct()
    existing = list_station_files(spark, folder, f"*{_ARCHIVE_SUFFIX}").selectExpr(
        "file_name AS archive_name"
    )
    if stale := existing.join(archive_names, "archive_name", "left_anti").head():
        raise ManifestMismatchError(
            f"{folder}/{stale.archive_name} is not part of this release; move it away first"
        )

    n_archives = pack_archives(files, folder)
    manifest = ResultStore(spark, folder, "csv").overwrite(
        "manifest", files.select(*_MANIFEST_COLUMNS)
    )
    members = write_scratch_table(list_members(archive_names, folder))
    entry_counts = (
        manifest.union(members.select(*_MANIFEST_COLUMNS))
        .groupBy(*_MANIFEST_COLUMNS)
        .count()
    )
    if mismatch := entry_counts.filter("count != 2").head():
        raise ManifestMismatchError(
            f"{mismatch.file_name} in {mismatch.archive_name} doesn't match the manifest"
        )
    (n_released,) = members.selectExpr("coalesce(sum(n_lines), 0)").first()
    log.info(
        "Released %d lines in %d archives and left out %d",
        n_released,
        n_archives,
        merged.count() - n_released,
    )
    return members


def _build_station_files(lines: DataFrame) -> DataFrame:
    """Build one row per station file. Deduplicating first bounds its size to one line per month and element."""
    valid_lines = lines.filter(
        (length("line_text") >= KEY_WIDTH)
        & col("station_id").rlike(r"^[A-Z0-9]{11}\z")
        & is_real_month()
    )
    latest = valid_lines.groupBy(*LINE_KEY).agg(
        max_by("line_text", "line_id").alias("line_text")
    )
    sorted_lines = sort_array(
        collect_list(struct("year", "month", "element", "line_text"))
    )["line_text"]
    stations = latest.groupBy("station_id").agg(
        concat(array_join(sorted_lines, "\n"), lit("\n")).alias("content")
    )
    return stations.select(
        concat(country_code(), lit(_ARCHIVE_SUFFIX)).alias("archive_name"),
        concat("station_id", lit(FILE_SUFFIX)).alias("file_name"),
        octet_length("content").cast("bigint").alias("size_bytes"),
        sha2("content", 256).alias("sha256"),
        "content",
    )

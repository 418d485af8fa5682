"""Extract delivered archives to station files or directly to a table of lines."""

from __future__ import annotations

import logging
import threading
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from climaloom.operators.deliveries import (
    find_corrupt_archives,
    get_delivered_files,
    build_extraction_plan,
    get_latest_copies,
)
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.shaping import repartition_for_compute
from climaloom.sources.archives import (
    build_catalog,
    extract_members,
    find_archives,
    extract_member_lines,
    unpack_archives,
)
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import file_digest, list_station_files

log = logging.getLogger(__name__)

PROGRESS_SECONDS = 10

# Corrupt archives beyond this limit are logged only as a count.
_MAX_CORRUPT_ARCHIVES_LOGGED = 100


class IncompleteExtractionError(RuntimeError):
    """Raised when extracted files are missing from the output folder or have the wrong size."""


@dataclass(frozen=True)
class ExtractionResult:
    """Result of an extraction run.

    `written` has the `file_name`, `archive_id` and `size_bytes` of the files this run wrote. `files` lists all station
    files in the folder and adds `sha256`. `broken_archives` has the `archive_id` and `problem` of skipped archives.
    """

    written: DataFrame
    files: DataFrame
    broken_archives: DataFrame
    n_written: int
    n_in_folder: int
    n_broken_archives: int


def extract_archives(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> ExtractionResult:
    """Extract and verify the latest copy of each station file in a flat folder, overwriting existing files."""
    start_time = time.monotonic()
    unpacked, n_corrupt = _unpack(find_archives(spark, archive_folder))
    latest_copies = write_scratch_table(
        get_latest_copies(get_delivered_files(build_catalog(unpacked)))
    )
    n_written = _write(unpacked, latest_copies, output_folder, start_time)

    written = latest_copies.select("file_name", "archive_id", "size_bytes")
    expected = written.withColumnRenamed("size_bytes", "expected_bytes")
    actual = list_station_files(spark, output_folder).join(
        expected, "file_name", "left"
    )
    n_in_folder, n_complete = actual.selectExpr(
        "count(*)", "count_if(size_bytes = expected_bytes)"
    ).first()
    if n_complete != n_written:
        raise IncompleteExtractionError(
            f"{output_folder} holds {n_complete} of the {n_written} files written to it"
        )

    log.info("%s now holds %d station files", output_folder, n_in_folder)
    files = repartition_for_compute(actual, "file_name").select(
        "file_name",
        "archive_id",
        "size_bytes",
        file_digest(spark, output_folder).alias("sha256"),
    )
    return ExtractionResult(
        written,
        files,
        find_corrupt_archives(build_catalog(unpacked)),
        n_written,
        n_in_folder,
        n_corrupt,
    )


def resume_extraction(
    archives: DataFrame, existing_files: DataFrame, output_folder: str
) -> DataFrame:
    """Extract only files with no matching `file_name` and `size_bytes` in `existing_files`, and return the plan."""
    start_time = time.monotonic()
    unpacked, _ = _unpack(archives)
    plan = write_scratch_table(
        build_extraction_plan(
            get_latest_copies(get_delivered_files(build_catalog(unpacked))),
            existing_files,
        )
    )
    _write(unpacked, plan.filter("action != 'skip'"), output_folder, start_time)
    return plan.select(
        "file_name", "archive_id", "size_bytes", "stored_bytes", "action"
    )


def expand_archives(archives: DataFrame, store: ResultStore) -> DataFrame:
    """Write the lines of every copy of each station file to the `archive_lines` table, avoiding many small files."""
    unpacked, _ = _unpack(archives)
    catalog = build_catalog(unpacked)
    lines = extract_member_lines(
        unpacked, get_delivered_files(catalog)
    ).withColumnRenamed("line_text", "value")
    store.overwrite_all(
        {"archive_lines": lines, "broken_archives": find_corrupt_archives(catalog)}
    )
    return store.read("archive_lines")


def _write(
    unpacked: DataFrame,
    files_to_extract: DataFrame,
    output_folder: str,
    start_time: float,
) -> int:
    """Extract the given files, periodically logging the number written by completed tasks."""
    progress = unpacked.sparkSession.sparkContext.accumulator(0)
    done = threading.Event()

    def log_progress(n_files: int) -> None:
        elapsed = time.monotonic() - start_time
        log.info(
            "Wrote %d files in %.1f s (%.1f files/s)",
            n_files,
            elapsed,
            n_files / elapsed,
        )

    def poll_progress() -> None:
        while not done.wait(PROGRESS_SECONDS):
            log_progress(progress.value)

    threading.Thread(target=poll_progress, daemon=True).start()
    try:
        n_written = extract_members(unpacked, files_to_extract, output_folder, progress)
    finally:
        done.set()
    log_progress(n_written)
    return n_written


def _unpack(archives: DataFrame) -> tuple[DataFrame, int]:
    """Unpack archives to a scratch table and log corrupt ones. Return the table and the corrupt archive count."""
    unpacked = write_scratch_table(unpack_archives(archives))
    corrupt = find_corrupt_archives(build_catalog(unpacked))
    sample = corrupt.orderBy("archive_id").take(_MAX_CORRUPT_ARCHIVES_LOGGED)
    for archive in sample:
        log.warning("Archive %d is broken and was skipped: %s", *archive)
    n_corrupt = (
        len(sample) if len(sample) < _MAX_CORRUPT_ARCHIVES_LOGGED else corrupt.count()
    )
    if n_corrupt > len(sample):
        log.warning("So were %d more archives", n_corrupt - len(sample))
    return unpacked, n_corrupt

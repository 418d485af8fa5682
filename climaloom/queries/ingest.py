"""Ingestion queries: archives, station files, sampling and line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.functions.layout import FLAGS, LINE_KEY
from climaloom.jobs import extract
from climaloom.operators import daily_reports, deliveries, lines, sampling
from climaloom.plans.lineage import create_scratch_folder
from climaloom.plans.splits import rebind_to_session, create_small_split_session
from climaloom.sources.archives import unpack_archives, write_archives
from climaloom.sources.results import OBSERVATION_ENCODING, ResultStore
from climaloom.sources.station_files import (
    FILE_PATTERN,
    read_station_files,
    write_station_files,
)
from climaloom.sources.tables import read_lines, read_table


def archive_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archive files into one file per station and list the output with sizes and checksums."""
    folder = create_scratch_folder(spark)
    write_archives(
        read_table(spark, data_dir, "station_archives"), f"{folder}/archives"
    )
    return extract.extract_archives(
        spark, f"{folder}/archives", f"{folder}/daily"
    ).files


def archive_extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a partial extraction from the object store listing and return the action taken for each file."""
    existing_files = deliveries.filter_station_files(
        read_table(spark, data_dir, "stored_objects")
    )
    archives = read_table(spark, data_dir, "station_archives")
    return extract.resume_extraction(
        archives, existing_files, f"{create_scratch_folder(spark)}/daily"
    )


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the archives directly into a table of numbered lines."""
    return extract.expand_archives(
        read_table(spark, data_dir, "station_archives"), ResultStore.scratch(spark)
    )


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's integrity status and its station file, line and byte counts."""
    archives = read_table(spark, data_dir, "station_archives")
    return deliveries.compute_archive_totals(
        unpack_archives(archives, with_content=False)
    )


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects and bytes under each object store prefix."""
    return deliveries.summarize_prefixes(read_table(spark, data_dir, "stored_objects"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station files that are missing from the listing, not loaded, or differ in size from their loaded lines."""
    return deliveries.reconcile_load(
        read_table(spark, data_dir, "station_lines"),
        read_table(spark, data_dir, "stored_objects"),
    )


def scan_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines as station files, read them back by glob pattern and return line totals per file."""
    folder = create_scratch_folder(spark)
    write_station_files(
        read_table(spark, data_dir, "station_lines"), folder, ["line_id"]
    )
    return deliveries.compute_line_totals_by_file(
        read_station_files(spark, f"{folder}/{FILE_PATTERN}")
    )


def reports_to_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current daily reports as station files, then read back and return their lines."""
    folder = create_scratch_folder(spark)
    monthly_lines = daily_reports.pack_monthly_lines(
        read_table(spark, data_dir, "daily_reports")
    )
    write_station_files(monthly_lines, folder, ["year", "month", "element"])
    return read_station_files(spark, f"{folder}/{FILE_PATTERN}").select(
        *LINE_KEY, "line_text"
    )


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 13 percent sample of the raw lines."""
    return sampling.sample_lines(read_table(spark, data_dir, "station_lines")).select(
        "line_id", "line_text"
    )


def sample_stations(
    spark: SparkSession, data_dir: str, output_location: str | None = None
) -> DataFrame:
    """Sample 13 percent of each country's station files and write all their lines, so that baselines stay intact."""
    store = ResultStore(spark, output_location or create_scratch_folder(spark))
    all_lines = read_table(spark, data_dir, "station_lines")
    sampled_files = store.overwrite("sampled_files", sampling.sample_files(all_lines))
    store.overwrite(
        "sampled_lines", all_lines.join(sampled_files, "file_name", "left_semi")
    )
    return sampled_files


def parse_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into its four key fields and 31 daily values."""
    return lines.wide_days(read_lines(spark, data_dir))


def unpivot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the lines of all elements to one row per non-missing daily value, including its flags."""
    daily_values = lines.explode_slots_with_flags(read_lines(spark, data_dir))
    return daily_values.select(
        "line_id", "station_id", "year", "month", "day", "element", "value", *FLAGS
    )


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table of daily temperature and precipitation."""
    session = create_small_split_session(spark)
    store = ResultStore(
        session, create_scratch_folder(spark), options=OBSERVATION_ENCODING
    )
    observations = lines.observations(read_lines(session, data_dir), from_text=True)
    return rebind_to_session(spark, store.overwrite("observations", observations))

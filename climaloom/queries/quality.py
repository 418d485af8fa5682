"""Data quality queries: malformed and duplicate lines, suspect values, and station record completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.jobs.curate import curate
from climaloom.jobs.validate import validate_lines
from climaloom.operators import (
    coverage,
    daily_reports,
    duplicates,
    lines,
    quality,
    updates,
)
from climaloom.sources.results import ResultStore
from climaloom.sources.tables import read_lines, read_table


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines that match the layout, quarantine the rest and return the rejected lines with their reasons."""
    element_codes = read_table(spark, data_dir, "element_codes")
    return validate_lines(
        read_lines(spark, data_dir), element_codes, ResultStore.scratch(spark)
    )


def repeated_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate monthly lines and report where they conflict."""
    return quality.repeated_lines(read_lines(spark, data_dir))


def clean_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per station and day, excluding duplicates, flagged values and invalid dates."""
    return ResultStore.scratch(spark).overwrite(
        "clean_days", lines.clean_days(read_lines(spark, data_dir))
    )


def quality_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations that failed a quality check, by decade, element and source."""
    return quality.flag_counts(read_lines(spark, data_dir))


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged values that are out of range, have the minimum above the maximum, or come from a stuck sensor."""
    return quality.implausible_values(
        read_lines(spark, data_dir), read_table(spark, data_dir, "element_codes")
    )


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station record's time span, completeness and baseline period coverage."""
    return coverage.compute_record_spans(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of a week or more in each station record."""
    return coverage.find_gaps(read_lines(spark, data_dir))


def duplicate_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs whose data comes from the same site."""
    return duplicates.find_duplicate_groups(read_lines(spark, data_dir))


def reports_against_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the daily reports and the updated monthly lines, by station and month."""
    latest_updates = updates.get_latest_updates(
        read_table(spark, data_dir, "line_updates")
    )
    reports = read_table(spark, data_dir, "daily_reports")
    merged = updates.merge_line_updates(
        daily_reports.filter_reported_lines(read_lines(spark, data_dir), reports),
        latest_updates,
    )
    return daily_reports.compare_with_lines(reports, merged)


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily report latency by country, with counts of duplicate and future-dated reports."""
    return daily_reports.summarize_delays_by_country(
        read_table(spark, data_dir, "daily_reports")
    )


def curated_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one validated value per site and day, audit the rest, and count heat/cold anomalies before and after."""
    return curate(
        read_lines(spark, data_dir),
        read_table(spark, data_dir, "element_codes"),
        ResultStore.scratch(spark),
    )

"""Queries that apply the line update feed to the line table and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.jobs.refresh import (
    LineTable,
    StoredBaseline,
    StoredDecadeCounts,
    batch_by_arrival_time,
)
from climaloom.jobs.release import write_release
from climaloom.operators import updates
from climaloom.plans.lineage import create_scratch_folder
from climaloom.sources.results import ResultStore
from climaloom.sources.tables import read_lines, read_table


def line_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines into a table, merge in the updates and return the result."""
    table = LineTable(spark, create_scratch_folder(spark))
    table.load(read_lines(spark, data_dir))
    table.merge(read_table(spark, data_dir, "line_updates"))
    return table.read().select("line_id", "update_id", "line_text")


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each monthly line with its validity interval (SCD Type 2)."""
    history = updates.build_version_history(
        read_lines(spark, data_dir), read_table(spark, data_dir, "line_updates")
    )
    return ResultStore.scratch(spark).overwrite("line_history", history)


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily values that the update feed inserts, modifies or deletes."""
    return updates.find_value_revisions(
        read_lines(spark, data_dir), read_table(spark, data_dir, "line_updates")
    )


def baseline_refresh(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Write the baseline, merge the updates in batches and return the refreshed baseline."""
    baseline = StoredBaseline(spark, create_scratch_folder(spark))
    baseline.load(read_lines(spark, data_dir))
    for batch in batch_by_arrival_time(
        read_table(spark, data_dir, "line_updates"), n_batches
    ):
        baseline.merge(batch)
    return baseline.read()


def decade_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts by decade and class, merge the updates and return the counts before and after."""
    counts = StoredDecadeCounts(spark, create_scratch_folder(spark))
    counts.load(read_lines(spark, data_dir))
    return counts.merge(read_table(spark, data_dir, "line_updates"))


def release_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corrected lines as one archive per country, then read back and return the archive members."""
    line_updates = read_table(spark, data_dir, "line_updates")
    return write_release(
        read_lines(spark, data_dir), line_updates, create_scratch_folder(spark)
    )

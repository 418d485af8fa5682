"""Streaming queries, each run to completion on a stored table replayed in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.operators.baseline import compute_normals
from climaloom.operators.coverage import compute_observation_totals
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import create_scratch_folder
from climaloom.sources.results import ResultStore
from climaloom.sources.tables import read_lines, read_table
from climaloom.streaming.archives import ArchiveIngest
from climaloom.streaming.feeds import replay_feed, replay_lines
from climaloom.streaming.lines import (
    LineUpserts,
    ObservationIngest,
    RunningBaseline,
    RunningDecadeCounts,
)
from climaloom.streaming.reports import (
    DailyRange,
    ExtremeAlerts,
    HeatWaves,
    ReportingSessions,
    WeeklySummary,
)


def stream_observation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append observations from incoming text files to the fact table and return its control totals."""
    return compute_observation_totals(
        ObservationIngest(spark, create_scratch_folder(spark)).catch_up(
            _replay_line_feed(spark, data_dir)
        )
    )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the lines of each station file's latest version as archives arrive, and return one row per file."""
    feed = _replay_table_feed(spark, data_dir, "station_archives", "archive_id")
    return ArchiveIngest(spark, create_scratch_folder(spark)).catch_up(feed)


def stream_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the calendar-day baseline incrementally as lines arrive."""
    return RunningBaseline(spark, create_scratch_folder(spark)).catch_up(
        _replay_line_feed(spark, data_dir)
    )


def stream_decade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming lines against a stored baseline and maintain running counts by decade and class."""
    baseline, feed = run_concurrently(
        spark,
        lambda: _store_baseline(spark, data_dir),
        lambda: _replay_line_feed(spark, data_dir),
    )
    return RunningDecadeCounts(spark, create_scratch_folder(spark), baseline).catch_up(
        feed
    )


def stream_line_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each monthly line, handling late and duplicate upserts and deletes."""
    return LineUpserts(spark, create_scratch_folder(spark)).catch_up(
        _replay_table_feed(spark, data_dir, "line_updates")
    )


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each incoming temperature that is extreme for its station and calendar day."""
    baseline, feed = run_concurrently(
        spark,
        lambda: _store_baseline(spark, data_dir),
        lambda: _replay_table_feed(spark, data_dir),
    )
    return ExtremeAlerts(spark, create_scratch_folder(spark), baseline).catch_up(feed)


def stream_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly aggregates per country and element, excluding reports that arrive too late."""
    return WeeklySummary(spark, create_scratch_folder(spark)).catch_up(
        _replay_table_feed(spark, data_dir)
    )


def stream_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each day's maximum and minimum temperature as they arrive, and store their mean and range."""
    return DailyRange(spark, create_scratch_folder(spark)).catch_up(
        _replay_table_feed(spark, data_dir)
    )


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's reports, closing a session after more than two days of inactivity."""
    return ReportingSessions(spark, create_scratch_folder(spark)).catch_up(
        _replay_table_feed(spark, data_dir)
    )


def stream_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat waves in the stream, updating them when late reports or corrections arrive."""
    baseline, feed = run_concurrently(
        spark,
        lambda: _store_baseline(spark, data_dir),
        lambda: _replay_table_feed(spark, data_dir),
    )
    return HeatWaves(spark, create_scratch_folder(spark), baseline).catch_up(feed)


def _replay_table_feed(
    spark: SparkSession,
    data_dir: str,
    table: str = "daily_reports",
    arrival: str = "received_at",
) -> DataFrame:
    return replay_feed(
        read_table(spark, data_dir, table),
        f"{create_scratch_folder(spark)}/feed",
        table,
        arrival,
    )


def _replay_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_lines(
        read_table(spark, data_dir, "station_lines"),
        f"{create_scratch_folder(spark)}/feed",
    )


def _store_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return ResultStore.scratch(spark).overwrite(
        "baseline", compute_normals(read_lines(spark, data_dir))
    )

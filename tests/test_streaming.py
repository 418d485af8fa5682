"""Tests for streaming jobs with out-of-order input, restarts and crashes."""

import random
from contextlib import ExitStack, nullcontext
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from climaloom.operators.baseline import compute_normals
from climaloom.plans.lineage import write_scratch_table
from climaloom.sources.station_files import stream_station_files
from climaloom.sources.tables import read_lines
from climaloom.streaming.archives import ArchiveIngest
from climaloom.streaming.feeds import read_feed
from climaloom.streaming.lines import LineUpserts, ObservationIngest
from climaloom.streaming.reports import (
    ExtremeAlerts,
    HeatWaves,
    ReportingSessions,
    WeeklySummary,
)
from tests.builders import (
    STATION,
    make_arrow_table,
    timestamp_at,
    make_line,
    make_lines_df,
    rows,
)
from tests.faults import crash_after_a_write, only_touching
from tests.odd_tables import make_edge_case_tables
from tests.unpacking import get_latest_file_versions


class FileStreamSource:
    """A landing directory that receives rows for one input table, one file at a time."""

    def __init__(self, spark, folder, table):
        self._spark = spark
        self._folder = folder
        self._table = table
        folder.mkdir()

    def land(self, records):
        """Write the records to a new file and return a streaming DataFrame over the directory."""
        path = self._folder / str(len(list(self._folder.iterdir())))
        if self._table == "station_lines":
            path.with_suffix(".dly").write_text(
                "".join(f"{text}\n" for _, _, text in records), encoding="utf-8"
            )
            return stream_station_files(self._spark, f"{self._folder}/*.dly", 1)
        pq.write_table(make_arrow_table(self._table, records), path)
        return read_feed(self._spark, str(self._folder), self._table, 1)


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def baseline(spark, dataset):
    return write_scratch_table(
        compute_normals(read_lines(spark, dataset("odd").folder))
    )


@pytest.fixture
def rough_run(spark, tmp_path):
    """Return a helper that feeds a job shuffled rows in three runs, crashing the second between write and commit."""

    def run(job_type, table, *inputs):
        source = FileStreamSource(spark, tmp_path / "feed", table)
        records = make_edge_case_tables()[table]
        random.Random(1).shuffle(records)
        for run_index in range(3):
            job = job_type(spark, str(tmp_path / "job"), *inputs)
            with (
                crash_after_a_write()
                if run_index == 1 and job_type is not ObservationIngest
                else nullcontext()
            ):
                job.catch_up(source.land(records[run_index::3]))
        return job

    return run


def test_out_of_order_archive_ingest_keeps_latest_file_versions(rough_run, dataset):
    job = rough_run(ArchiveIngest, "station_archives")
    assert rows(job.lines.read()) == [
        (version.file_name, line_no, text)
        for version in get_latest_file_versions(dataset("odd"))
        for line_no, text in enumerate(version.lines, 1)
    ]
    assert rows(job.quarantine.read(), "archive_id") == [
        (archive_id,) for archive_id in range(7, 21)
    ]


def test_streamed_updates_merge_into_initial_load(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", "line_updates")
    job = LineUpserts(spark, str(tmp_path / "job"))
    job.table.load(
        make_lines_df(spark, [make_line(2000, month, [1]) for month in (1, 2, 3)])
    )
    job.catch_up(
        source.land(
            [(1, "upsert", make_line(2000, 2, [5]), timestamp_at(1), timestamp_at(1))]
        )
    )
    job.catch_up(
        source.land(
            [(2, "delete", make_line(2000, 3), timestamp_at(2), timestamp_at(2))]
        )
    )
    assert rows(job.table.read(), "line_text") == [
        (make_line(2000, 1, [1]),),
        (make_line(2000, 2, [5]),),
    ]


def test_job_rejects_existing_tables_without_checkpoint(spark, tmp_path):
    job = ArchiveIngest(spark, str(tmp_path / "job"))
    job.quarantine.replace(
        spark.createDataFrame([(1, "cut short")], "archive_id bigint, problem string")
    )
    with pytest.raises(ValueError, match="no checkpoint"):
        job.start(
            FileStreamSource(spark, tmp_path / "feed", "station_archives").land([])
        )


def make_tmax_report(report_id, day, reading, hours=None):
    return (
        report_id,
        STATION,
        date(2025, 1, day),
        "TMAX",
        reading,
        timestamp_at(report_id if hours is None else hours),
    )


def test_late_reports_and_corrections_merge_split_and_remove_heat_waves(
    spark, tmp_path
):
    def ingest_and_get_waves(*reports):
        return [
            (start.day, end.day)
            for start, end in rows(
                job.catch_up(source.land(reports)), "start_date", "end_date"
            )
        ]

    normals_df = write_scratch_table(
        compute_normals(
            make_lines_df(
                spark, [make_line(1990, 1, [0] * 31), make_line(1991, 1, [20] * 31)]
            )
        )
    )
    source = FileStreamSource(spark, tmp_path / "feed", "daily_reports")
    job = HeatWaves(spark, str(tmp_path / "job"), normals_df)
    assert ingest_and_get_waves(
        *(make_tmax_report(day, day, 90) for day in (1, 2, 3, 5, 6, 7, 8))
    ) == [(1, 3), (5, 8)]
    assert ingest_and_get_waves(
        make_tmax_report(10, 4, 90), make_tmax_report(11, 2, 0, hours=0)
    ) == [(1, 8)]
    assert ingest_and_get_waves(make_tmax_report(12, 5, 10)) == [(1, 4), (6, 8)]
    assert (
        ingest_and_get_waves(
            make_tmax_report(13, 3, None), make_tmax_report(14, 7, -9999)
        )
        == []
    )


def test_late_and_future_reports_are_quarantined(spark, tmp_path):
    reports = [
        make_tmax_report(1, 1, 10, 191.9),
        make_tmax_report(2, 1, 20, 192),
        make_tmax_report(3, 2, 30, 23.9),
    ]
    job = WeeklySummary(spark, str(tmp_path / "job"))
    weekly_df = job.catch_up(
        FileStreamSource(spark, tmp_path / "feed", "daily_reports").land(reports * 2)
    )
    assert rows(weekly_df, "week_start", "n_on_time", "n_late", "max_value") == [
        (date(2024, 12, 30), 1, 1, 1.0)
    ]
    assert rows(job.set_aside.read(), "report_id", "timing") == [
        (2, "late"),
        (3, "future"),
    ]


def test_watermark_evicts_old_report_ids_from_state(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", "daily_reports")
    job = ReportingSessions(spark, str(tmp_path / "job"), max_disorder="10 days")
    job.catch_up(source.land([make_tmax_report(1, 1, 0), make_tmax_report(2, 1, 0)]))
    query = job.start(
        source.land([make_tmax_report(2, 1, 0), make_tmax_report(900, 1, 0)])
    )
    query.awaitTermination()
    assert rows(job.result(), "n_reports") == [(1,), (2,)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("job_type", "tables", "n_rows"),
    [
        (ExtremeAlerts, ["alerts"], 112),
        (ReportingSessions, ["sessions"], 37),
        (HeatWaves, ["hot_days", "runs"], 37),
    ],
)
def test_single_report_accesses_only_one_month_partition(
    spark, tmp_path, job_type, tables, n_rows
):
    def make_hot_day_report(day):
        return (
            day,
            STATION,
            date(2025, 1, 1) + timedelta(day),
            "TMAX",
            90,
            timestamp_at(24 * day),
        )

    baseline_lines = [
        make_line(1990 + i, month, [20 * i] * 31)
        for i in (0, 1)
        for month in range(1, 13)
    ]
    inputs = (
        []
        if job_type is ReportingSessions
        else [
            write_scratch_table(compute_normals(make_lines_df(spark, baseline_lines)))
        ]
    )
    source = FileStreamSource(spark, tmp_path / "feed", "daily_reports")
    job = job_type(spark, str(tmp_path / "job"), *inputs)
    job.catch_up(
        source.land([make_hot_day_report(day) for day in range(363) if day % 10 < 3])
    )
    with ExitStack() as stack:
        for name in tables:
            stack.enter_context(only_touching(tmp_path / "job" / name, 12 * 2025 + 11))
        job.catch_up(source.land([make_hot_day_report(363)]))
    assert job.result().count() == n_rows


def test_single_streamed_update_accesses_only_one_year_partition(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", "line_updates")
    job = LineUpserts(spark, str(tmp_path / "job"))
    job.table.load(
        make_lines_df(spark, [make_line(year, 1, [1]) for year in range(2000, 2020)])
    )
    with only_touching(tmp_path / "job/lines", 2007):
        job.catch_up(
            source.land(
                [(1, "delete", make_line(2007, 1), timestamp_at(1), timestamp_at(1))]
            )
        )
    assert job.table.read().count() == 19

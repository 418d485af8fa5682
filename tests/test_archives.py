"""Tests for archive extraction, checked against an in-memory reference implementation."""

import gzip
import hashlib
import logging
import os
import tarfile
import uuid

import pyarrow as pa
import pytest

from climaloom.jobs import extract
from climaloom.jobs.release import ManifestMismatchError, write_release
from climaloom.sources import archives, packing
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import list_station_files
from tests.builders import (
    timestamp_at,
    read_folder_files,
    make_line,
    make_lines_df,
    rows,
    table,
    make_tar,
)
from tests.datasets import Dataset, assert_same_rows, query, write_tables
from tests.faults import inject_write_failures
from tests.unpacking import (
    to_station_line_rows,
    get_latest_file_versions,
    unpack_all_archives,
)


@query("ingest_totals")
def test_totals_count_members_lines_and_bytes_of_valid_archives(data, name):
    def compute_expected_totals(archive):
        if archive is None:
            return True, None, None, None, None
        versions = archive.copies
        sizes = sum(len(version.lines) for version in versions), sum(
            len(version.content) for version in versions
        )
        return False, len(versions), archive.n_members - len(versions), *sizes

    assert rows(data.result(name)) == sorted(
        (archive_id, *compute_expected_totals(archive))
        for archive_id, archive in unpack_all_archives(data).items()
    )


@query("archive_expand")
def test_expansion_numbers_lines_of_every_file_version(data, name):
    assert rows(data.result(name)) == sorted(
        (version.archive_id, member_no, version.file_name, line_no, text)
        for archive in filter(None, unpack_all_archives(data).values())
        for member_no, version in enumerate(archive.copies, 1)
        for line_no, text in enumerate(version.lines, 1)
    )


@query("archive_extract_job")
def test_extraction_keeps_latest_version_of_each_file(data, name):
    assert rows(data.result(name)) == [
        (
            version.file_name,
            version.archive_id,
            len(version.content),
            hashlib.sha256(version.content).hexdigest(),
        )
        for version in get_latest_file_versions(data)
    ]


@query("archive_extract_resume")
def test_resume_plan_uses_stored_object_sizes(data, name):
    stored_sizes = dict(
        data.duckdb.sql("SELECT object_key, size_bytes FROM stored_objects").fetchall()
    )

    def make_expected_row(version):
        size = len(version.content)
        stored_size = stored_sizes.get(f"daily/{version.file_name}")
        return (
            version.file_name,
            version.archive_id,
            size,
            stored_size,
            {None: "write", size: "skip"}.get(stored_size, "rewrite"),
        )

    assert rows(data.result(name)) == [
        make_expected_row(version) for version in get_latest_file_versions(data)
    ]


@query("stream_archive_ingest")
def test_streaming_ingest_keeps_latest_file_versions(spark, tmp_path, data, name):
    versions = get_latest_file_versions(data)
    reference_data = Dataset(
        spark, write_tables(tmp_path, {"station_lines": to_station_line_rows(versions)})
    )
    count_by_file_sql = "SELECT file_name, count(*) FROM observations JOIN lines USING (line_id) GROUP BY file_name"
    counts = dict(rows(reference_data.sql(count_by_file_sql)))
    assert rows(data.result(name)) == [
        (
            version.file_name,
            version.archive_id,
            len(version.lines),
            counts.get(version.file_name, 0),
        )
        for version in versions
    ]


@query("archive_to_report_job")
def test_report_pipeline_uses_latest_file_versions(spark, tmp_path, data, name):
    reference_data = Dataset(
        spark,
        write_tables(
            tmp_path,
            {"station_lines": to_station_line_rows(get_latest_file_versions(data))},
        ),
    )
    assert_same_rows(
        data.result(name), reference_data.sql("FROM heat_cold WHERE decade IS NOT NULL")
    )


@pytest.fixture
def delivery(tmp_path):
    """Create an input folder with two archives and no manifest. The archive that sorts first was uploaded last."""
    folder = tmp_path / "in coming"
    (folder / "deeper").mkdir(parents=True)
    contents = {
        "deeper/z.tar.gz": make_tar(("a.dly", "old"), ("b.dly", "bb")),
        "a 1%.tar.gz": make_tar(("x/a.dly", "newer")),
    }
    for hour, (name, content) in enumerate(contents.items()):
        (folder / name).write_bytes(gzip.compress(content))
        os.utime(folder / name, (timestamp_at(hour).timestamp(),) * 2)
    (folder / "notes.txt").write_text("not an archive")
    return folder


def test_extraction_overwrites_stale_files_and_preserves_unrelated_files(
    spark, tmp_path, delivery, caplog
):
    (delivery / "cut.tar.gz").write_bytes(
        gzip.compress(make_tar(("c.dly", "lost")))[:-9]
    )
    (output_dir := tmp_path / "daily").mkdir()
    (output_dir / "a.dly").write_text("from an earlier run")
    (output_dir / "other.dly").write_text("kept")
    with caplog.at_level(logging.INFO, "climaloom"):
        summary = extract.extract_archives(spark, str(delivery), str(output_dir))
    assert read_folder_files(output_dir) == {
        "a.dly": b"newer",
        "b.dly": b"bb",
        "other.dly": b"kept",
    }
    assert (summary.n_written, summary.n_in_folder, summary.n_broken_archives) == (
        2,
        3,
        1,
    )
    assert "is broken" in caplog.text and "files/s" in caplog.text


def test_failed_tasks_leave_no_partial_files(spark, tmp_path, delivery, monkeypatch):
    inject_write_failures(monkeypatch, archives)
    extract.extract_archives(spark, str(delivery), str(tmp_path / "daily"))
    assert read_folder_files(tmp_path / "daily") == {"a.dly": b"newer", "b.dly": b"bb"}


def test_extraction_fails_if_output_files_are_missing(
    spark, tmp_path, delivery, monkeypatch
):
    monkeypatch.setattr(extract, "extract_members", lambda *_: 2)
    with pytest.raises(extract.IncompleteExtractionError):
        extract.extract_archives(spark, str(delivery), str(tmp_path / "daily"))


def test_resume_writes_only_missing_or_size_mismatched_files(spark, tmp_path):
    archive_bytes = gzip.compress(
        make_tar(
            ("done.dly", "abc"),
            ("cut.dly", "abc"),
            ("missing.dly", "abc"),
            ("empty.dly", ""),
        )
    )
    (tmp_path / "done.dly").write_text("xyz")
    (tmp_path / "cut.dly").write_text("a")
    archives_df = table(
        spark, "station_archives", [(1, "a.tar.gz", timestamp_at(0), archive_bytes)]
    )
    extract.resume_extraction(
        archives_df, list_station_files(spark, str(tmp_path)), str(tmp_path)
    )
    assert read_folder_files(tmp_path) == {
        "done.dly": b"xyz",
        "cut.dly": b"abc",
        "missing.dly": b"abc",
        "empty.dly": b"",
    }


def test_expansion_preserves_line_order_across_blocks(spark, tmp_path):
    files = {f"{number}.dly": [f"line {number}"] for number in range(10)}
    files["several_blocks.dly"] = [f"{number:é>300}" for number in range(8000)]
    archive_bytes = gzip.compress(
        make_tar(*((name, "\r\n".join(lines)) for name, lines in files.items()))
    )
    archives_df = table(
        spark, "station_archives", [(1, "a.tar.gz", timestamp_at(0), archive_bytes)]
    )
    expanded_df = extract.expand_archives(
        archives_df, ResultStore(spark, str(tmp_path))
    )
    assert rows(expanded_df, "file_name", "line_no", "value") == [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("n_members", [3, 12_000])
def test_archive_is_decompressed_once_regardless_of_member_count(
    spark, tmp_path, monkeypatch, n_members
):
    original_open = archives._open
    (marker_dir := tmp_path / "openings").mkdir()

    def spy_open(*args):
        (marker_dir / uuid.uuid4().hex).touch()
        return original_open(*args)

    monkeypatch.setattr(archives, "_open", spy_open)
    (tmp_path / "all.tar.gz").write_bytes(
        gzip.compress(make_tar(*((f"{i}.dly", str(i)) for i in range(n_members))))
    )
    assert (
        extract.extract_archives(
            spark, str(tmp_path), str(tmp_path / "daily")
        ).n_in_folder
        == n_members
    )
    assert len(read_folder_files(marker_dir)) == 1


def test_extraction_logs_progress_while_writing(
    spark, tmp_path, delivery, monkeypatch, caplog
):
    monkeypatch.setattr(extract, "PROGRESS_SECONDS", 0.01)
    with caplog.at_level(logging.INFO, "climaloom"):
        extract.extract_archives(spark, str(delivery), str(tmp_path / "daily"))
    assert "Wrote 0 files" in caplog.text and "Wrote 2 files" in caplog.text


@query("release_archive_job")
def test_release_contains_latest_merged_line_per_key(data, name):
    expected = data.sql("""
        SELECT station_id[:2] || '.tar.gz' AS archive_name,
            (row_number() OVER (PARTITION BY archive_name ORDER BY station_id))::INT AS member_no,
            station_id || '.dly' AS file_name, n_lines, strlen(content) AS size_bytes, sha256(content) AS sha256
        FROM (
            SELECT station_id, count(*) AS n_lines,
                string_agg(line_text || chr(10), '' ORDER BY year, month, element) AS content
            FROM both_lines
            WHERE edition = 'merged' AND is_latest AND length(line_text) >= 21 AND station_id ~ '[A-Z0-9]{11}'
                AND year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12
            GROUP BY station_id)""")
    assert_same_rows(data.result(name), expected)


def test_release_is_single_gzip_stream_and_rejects_stale_archives(
    spark, tmp_path, monkeypatch
):
    def run_release(*stations):
        lines_df = make_lines_df(
            spark, [make_line(2000, 1, [7], station=station) for station in stations]
        )
        return write_release(lines_df, table(spark, "line_updates", []), str(tmp_path))

    inject_write_failures(monkeypatch, packing)
    (tmp_path / "XA.tar.gz").write_text("an earlier release")
    run_release("XA000000002", "XA000000001")
    with tarfile.open(tmp_path / "XA.tar.gz", "r|gz") as archive:
        content = [
            (member.name, archive.extractfile(member).read().decode())
            for member in archive
        ]
    assert content == [
        (f"XA00000000{i}.dly", make_line(2000, 1, [7], station=f"XA00000000{i}") + "\n")
        for i in (1, 2)
    ]
    with pytest.raises(ManifestMismatchError, match="XA.tar.gz"):
        run_release("XB000000001")
    assert sorted(os.listdir(tmp_path)) == ["XA.tar.gz", "manifest"]

"""Tests for writing and reading directories of station files."""

import gzip

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from climaloom.sources import station_files, text_blocks
from climaloom.sources.filesystem import FileSystemFactory
from climaloom.sources.station_files import (
    list_station_files,
    read_station_files,
    stream_station_files,
    write_station_files,
)
from climaloom.streaming.lines import ObservationIngest
from tests.builders import read_folder_files, make_line, rows, table
from tests.datasets import Dataset, write_tables
from tests.faults import inject_write_failures

# The data is skewed towards one file so that multiple tasks each write part of it.
FILES = {
    "busy.dly": [f"line {number} ° " for number in range(3000)],
    "a b+c%20é.dly": ["", "  ", "🌡"],
    "_hidden.dly": ["underscore"],
    ".hidden.dly": ["dot"],
    "12:30.dly": ["colon"],
    **{f"small{number}.dly": [f"only {number}"] for number in range(40)},
}


@pytest.fixture
def lines(spark):
    file_lines = [(name, text) for name, texts in FILES.items() for text in texts]
    return table(
        spark,
        "station_lines",
        [(line_id, *row) for line_id, row in enumerate(file_lines)],
    ).repartition(5)


def expected_files():
    return {
        name: "".join(f"{text}\n" for text in texts).encode()
        for name, texts in FILES.items()
    }


def test_write_orders_lines_and_overwrites_existing_files(lines, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (tmp_path / "busy.dly").write_text("from an earlier run\n" * 10_000)
    write_station_files(lines, str(tmp_path), ["line_id"])
    assert read_folder_files(tmp_path) == expected_files()


def test_task_failures_do_not_affect_output(lines, tmp_path, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    inject_write_failures(monkeypatch, station_files)
    write_station_files(lines, str(tmp_path), ["line_id"])
    assert read_folder_files(tmp_path) == expected_files()


def test_write_rejects_path_traversal_in_file_name(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain file name"):
        write_station_files(
            table(spark, "station_lines", [(1, "../a.dly", "")]),
            str(tmp_path / "daily"),
            ["line_id"],
        )
    assert [path.name for path in tmp_path.rglob("*")] == ["daily"]


def test_reads_all_station_files_and_ignores_other_paths(spark, lines, tmp_path):
    for name, content in {
        **expected_files(),
        "notes.txt": b"x",
        "busy.dly.tmp": b"x",
        "UPPER.DLY": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "folder.dly").mkdir()
    columns = ("file_name", "line_text")
    assert rows(read_station_files(spark, f"{tmp_path}/*.dly"), *columns) == rows(
        lines, *columns
    )
    assert rows(read_station_files(spark, f"{tmp_path}/small?.dly"), "line_text") == [
        (f"only {i}",) for i in range(10)
    ]
    assert dict(rows(list_station_files(spark, str(tmp_path)))) == {
        n: len(c) for n, c in expected_files().items()
    }


@pytest.mark.parametrize("part_bytes", [1, 7, 10_000])
def test_split_reads_return_each_line_exactly_once(
    spark, tmp_path, monkeypatch, part_bytes
):
    monkeypatch.setattr(station_files, "PART_BYTES", part_bytes)
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 3)
    # Synthetic text with CR, LF and CRLF line endings and a deliberately invalid UTF-8 byte.
    content = (
        "\ufeffone\r\n\r\rtwö\n\n\r\na longer line than a part\rlast".encode() + b"\xff"
    )
    (tmp_path / "a.dly").write_bytes(content)
    (tmp_path / "b.dly").write_bytes(content + b"\r")
    (tmp_path / "c.dly.gz").write_bytes(gzip.compress(content))
    (tmp_path / "empty.dly").touch()
    expected = sorted(
        (line.decode(errors="replace"),) for line in content.splitlines() * 3
    )
    assert rows(read_station_files(spark, f"{tmp_path}/*"), "line_text") == expected


def test_read_supports_directory_globs_and_rejects_missing_directory(spark, tmp_path):
    for folder in ("2024", "2025"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.dly").write_text(folder)
    assert rows(read_station_files(spark, f"{tmp_path}/202?/*.dly"), "line_text") == [
        ("2024",),
        ("2025",),
    ]
    with pytest.raises(FileNotFoundError):
        read_station_files(spark, f"{tmp_path}/2026/*.dly")


def test_readers_handle_special_file_names_and_bom_consistently(spark, tmp_path):
    text = make_line(2000, 1, [1, 2])
    file_lines = [
        ("bom.dly", f"\ufeff{text}"),
        ("_a.dly", text),
        (".a.dly", text),
        ("a:b.dly", text),
    ]
    data = Dataset(
        spark,
        write_tables(
            tmp_path, {"station_lines": [(i, *row) for i, row in enumerate(file_lines)]}
        ),
    )
    assert rows(data.run("scan_station_files"), "file_name", "n_chars") == sorted(
        (n, len(t)) for n, t in file_lines
    )
    assert (
        dict(rows(data.run("climate_analysis_job"))).items()
        >= {"lines": 4, "observations": 6}.items()
    )
    assert data.run("daily_observations").num_rows == 6
    assert rows(data.run("stream_observation_ingest"), "n_observations") == [(6,)]


def test_stream_rejects_directory_with_hidden_files(spark, tmp_path):
    (tmp_path / "_a.dly").write_text("x")
    with pytest.raises(ValueError, match="_a.dly"):
        stream_station_files(spark, f"{tmp_path}/*.dly", 1)


def test_stream_fails_on_new_hidden_file_and_reads_it_after_rename(spark, tmp_path):
    folder = tmp_path / "daily"
    folder.mkdir()
    job = ObservationIngest(spark, str(tmp_path / "out"))
    stream_df = stream_station_files(spark, f"{folder}/*.dly", 10)
    (folder / "a.dly").write_text("XA000000001200001TMAX  100")
    (folder / "_b.dly").write_text("XA000000002200001TMAX  200")
    with pytest.raises(StreamingQueryException, match="never read .*_b.dly"):
        job.catch_up(stream_df)
    (folder / "_b.dly").rename(folder / "b.dly")
    assert sorted(row.temperature for row in job.catch_up(stream_df).collect()) == [
        10,
        20,
    ]


def test_filesystem_factory_uses_session_s3_config(spark):
    # The endpoint and credentials are dummy values; no network requests are made.
    session = spark.newSession()
    base_config = {
        "endpoint": "store.invalid:9000",
        "endpoint.region": "nowhere",
        "connection.ssl.enabled": "false",
    }
    for name, value in {
        **base_config,
        "access.key": "all",
        "secret.key": "none",
        "bucket.own.access.key": "own",
    }.items():
        session.conf.set(f"fs.s3a.{name}", value)
    factory = FileSystemFactory(session)
    expected = {
        "endpoint_override": "store.invalid:9000",
        "region": "nowhere",
        "scheme": "http",
        "secret_key": "none",
    }
    assert (
        factory.s3_options("other").items() >= {**expected, "access_key": "all"}.items()
    )
    filesystem, path = factory.open("s3a://own/daily/a%20b.dly")
    assert path == "own/daily/a b.dly"
    assert (
        filesystem.__reduce__()[1][0].items()
        >= {**expected, "access_key": "own"}.items()
    )

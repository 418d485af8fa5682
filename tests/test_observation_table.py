"""Tests for building and storing the fact table efficiently. All malformed input in this module is synthetic."""

import re
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from climaloom.operators.lines import observations, drop_invalid_values
from climaloom.plans.lineage import create_scratch_folder
from climaloom.plans.splits import create_small_split_session
from climaloom.queries.ingest import daily_observations
from climaloom.sources.tables import read_lines, read_table
from climaloom.streaming.feeds import replay_lines
from climaloom.streaming.lines import ObservationIngest
from tests.builders import (
    make_arrow_table,
    make_line,
    make_line_rows,
    make_lines_df,
    rows,
)
from tests.datasets import write_tables
from tests.test_lines import damaged_lines
from tests.test_physical_plans import HUGE_METHOD_LIMIT, get_explain_output


def list_data_files(df):
    return [path.removeprefix("file://") for path in df.inputFiles()]


def streamed_observations(spark, data_dir):
    feed = replay_lines(
        read_table(spark, data_dir, "station_lines"),
        f"{create_scratch_folder(spark)}/feed",
    )
    return ObservationIngest(spark, create_scratch_folder(spark)).catch_up(feed)


@pytest.fixture
def twelve_files(tmp_path):
    folder = tmp_path / "station_lines.parquet"
    folder.mkdir()
    for row in make_line_rows(make_line(2001, month, [1, 2]) for month in range(1, 13)):
        pq.write_table(
            make_arrow_table("station_lines", [row]), folder / f"{row[0]}.parquet"
        )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("split_size", "n_writing", "n_reading"),
    [("128MB", 6, 3), ("1g", 6, 3), ("8m", 12, 12), ("4194304", 12, 12)],
)
def test_lines_and_observations_are_read_in_small_splits(
    spark, twelve_files, split_size, n_writing, n_reading
):
    session = spark.newSession()
    # Simulate split planning for a single core and 8 MB files.
    for key, value in {
        "minPartitionNum": 1,
        "openCostInBytes": "8m",
        "maxPartitionBytes": split_size,
    }.items():
        session.conf.set(f"spark.sql.files.{key}", value)
    df = daily_observations(session, twelve_files)
    assert (len(df.inputFiles()), df.rdd.getNumPartitions(), df.count()) == (
        n_writing,
        n_reading,
        24,
    )


def test_result_uses_caller_session_without_changing_its_config(spark, twelve_files):
    original_conf = spark.conf.getAll
    df = daily_observations(spark, twelve_files)
    assert df.sparkSession is spark and df.count() == 24
    assert spark.conf.getAll == original_conf
    assert "Union" not in get_explain_output(df)


def test_small_split_session_inherits_other_settings(spark):
    session = spark.newSession()
    session_conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "parquet.block.size": "1048576",
    }
    # Simulate the core settings left in the session by `getOrCreate` on a running application.
    core_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.executor.memory": "2g",
    }
    for key, value in (session_conf | core_conf).items():
        session.conf.set(key, value)
    session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    assert (
        session_conf.items() <= create_small_split_session(session).conf.getAll.items()
    )


@pytest.mark.parametrize("store", [daily_observations, streamed_observations])
def test_edge_case_dates_round_trip(spark, tmp_path, store):
    texts = [
        make_line(1000, 1, [1]),
        make_line(1582, 10, {10: 2}),
        make_line(2001, 2, {30: 3}),
        make_line(9999, 12, {31: 4}, "PRCP"),
    ]
    df = store(
        spark, str(write_tables(tmp_path, {"station_lines": make_line_rows(texts)}))
    )
    expected = [
        (None, 30),
        (date(1000, 1, 1), 1),
        (date(1582, 10, 10), 10),
        (date(9999, 12, 31), 31),
    ]
    assert rows(df.toArrow(), "date", "day") == expected
    assert (
        rows(duckdb.read_parquet(list_data_files(df)).to_arrow_table(), "date", "day")
        == expected
    )
    assert rows(
        df.filter("element = 'PRCP' AND month = 12 AND day > 30"), "precipitation"
    ) == [(0.4,)]


def test_calendar_columns_use_delta_encoding(spark, twelve_files):
    row_group = pq.read_metadata(
        list_data_files(daily_observations(spark, twelve_files))[0]
    ).row_group(0)
    columns = map(row_group.column, range(row_group.num_columns))
    delta_encoded = {
        column.path_in_schema
        for column in columns
        if "DELTA_BINARY_PACKED" in column.encodings
    }
    assert delta_encoded == {"date", "year", "month", "day"}


@pytest.mark.parametrize(
    ("condition", "n_rows"),
    [
        ("month IS NULL", 1),
        ("month IS NOT NULL", 3),
        ("month = 2", 2),
        ("day != 1", 1),
        ("element LIKE 'T%'", 3),
    ],
)
def test_filters_on_columns_without_statistics_lose_no_rows(
    spark, tmp_path, condition, n_rows
):
    texts = [
        make_line(2001, 2, [1, 2]),
        make_line(2001, "??", [3]),
        make_line(2001, 3, [4], "PRCP"),
    ]
    df = daily_observations(
        spark, str(write_tables(tmp_path, {"station_lines": make_line_rows(texts)}))
    )
    assert df.filter(condition).count() == n_rows


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_lines(), min_size=20, max_size=30))
def test_observations_from_text_match_those_from_parsed_values(spark, texts):
    parsed_df = make_lines_df(
        spark, [*texts, *texts[:3], make_line(2001, 2, range(31)) * 2]
    )
    assert rows(observations(parsed_df, from_text=True)) == rows(
        observations(parsed_df)
    )


def test_observations_reflect_modified_values_by_default(spark):
    valid_df = drop_invalid_values(
        make_lines_df(spark, [make_line(2001, 2, [1, 2], flags={1: " X "})]), "TMAX"
    )
    assert rows(observations(valid_df), "day") == [(2,)]


def test_text_is_decoded_once_within_whole_stage_codegen(spark, twelve_files):
    df = observations(read_lines(spark, twelve_files), from_text=True)
    _, *nodes, scan = get_explain_output(df).strip().splitlines()
    assert "FileScan" in scan and all("*(1)" in node for node in nodes)
    assert get_explain_output(df).count("regexp_replace") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(df, "codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT

"""Tests for result table overwrites and keyed table upserts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from climaloom.sources import keyed_table
from climaloom.sources.keyed_table import KeyedTable
from climaloom.sources.results import ResultStore
from tests.builders import rows

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.mark.parametrize("data_format", ["parquet", "orc", "json", "csv"])
def test_overwrite_round_trips_and_replaces_existing_rows(spark, tmp_path, data_format):
    edge_cases = [
        (1, ' a,"b" ', date(2020, 2, 29), 0.1 + 0.2),
        (2, "", None, None),
        (None, None, date(1000, 1, 1), -1e-9),
    ]
    input_df = spark.createDataFrame(
        edge_cases, "id int, text string, day date, amount double"
    )
    store = ResultStore(spark, str(tmp_path), data_format)
    store.overwrite_all({"full": spark.range(50), "emptied": input_df})
    store.overwrite_all({"full": input_df, "emptied": input_df.limit(0)})

    reopened = ResultStore(spark, str(tmp_path), data_format)
    assert reopened.read("full").dtypes == input_df.dtypes
    assert rows(reopened.read("full")) == rows(input_df)
    assert reopened.row_counts(["full", "emptied"]) == {"full": 3, "emptied": 0}
    assert reopened.exists("emptied") and not reopened.exists("other")


@pytest.mark.parametrize("data_format", ["parquet", "json"])
def test_exists_is_false_for_partially_written_table(spark, tmp_path, data_format):
    (tmp_path / "baseline/_temporary").mkdir(parents=True)
    assert not ResultStore(spark, str(tmp_path), data_format).exists("baseline")


@pytest.mark.parametrize(
    ("data_format", "database", "table"),
    [("mongodb", "connection.uri", "collection"), ("jdbc", "url", "dbtable")],
)
def test_connector_receives_connection_uri_and_options(
    spark, monkeypatch, data_format, database, table
):
    captured_args = {}

    def patch_writer_method(method):
        def record_call(writer, *args, **kwargs):
            captured_args.update(kwargs or {method: args})
            return writer

        monkeypatch.setattr(DataFrameWriter, method, record_call)

    for method in ("format", "options", "mode", "save"):
        patch_writer_method(method)
    monkeypatch.setattr(ResultStore, "read", lambda *_: None)
    # The URI and user are dummy values.
    sink = ResultStore(spark, "db://host.invalid", data_format, {"user": "nobody"})
    sink.section("published").overwrite("counts", spark.range(1))
    expected_options = {
        database: "db://host.invalid",
        table: "published_counts",
        "user": "nobody",
    }
    assert captured_args == {
        "format": (data_format,),
        "mode": ("overwrite",),
        "save": (),
        **expected_options,
    }
    assert not sink.section("published").overlaps(sink.section("analysis"))


@pytest.fixture
def pairs(spark):
    return lambda *records: spark.createDataFrame(records, KEY_VALUE_SCHEMA).coalesce(1)


@pytest.fixture
def stored(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (None, "d")))
    return table


def test_upsert_replaces_inserts_and_deletes_rows_by_key(stored, pairs):
    stored.upsert(
        pairs((1, "e"), (2, None), (3, "f"), (None, "g")), removed=col("value").isNull()
    )
    assert rows(stored.read()) == [(None, "g"), (1, "e"), (3, "f")]
    assert rows(stored.read_keys(pairs((None, ""), (1, "")), before=1)) == [
        (None, "d"),
        (1, "a"),
        (1, "b"),
    ]


def test_retried_version_replaces_first_attempt(stored, pairs):
    stored.upsert(pairs((1, "first attempt")), version=1)
    stored.upsert(pairs((2, "second attempt")), version=1)
    assert rows(stored.read()) == [
        (None, "d"),
        (1, "a"),
        (1, "b"),
        (2, "second attempt"),
    ]
    assert rows(stored.written_in(1)) == [(2, "second attempt")]


def test_failed_write_leaves_table_unchanged(spark, stored):
    original_rows = rows(stored.read())
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS key", "IF(id = 3, raise_error('disk full'), 'x') AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        stored.upsert(failing_df)
    assert rows(stored.read()) == original_rows
    assert stored.next_version() == 1


def test_deltas_larger_than_base_trigger_full_compaction(stored, pairs, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS_READ", 3)
    for change in ((1, "new"), (2, None), (None, None)):
        stored.upsert(pairs(change), removed=col("value").isNull())
    assert rows(stored.read()) == [(1, "new")]
    assert get_parent_dir_names(stored.read().inputFiles()) == [
        "000000000003-0001-since-0"
    ]
    assert rows(stored.written_in(3)) == [(None, None)]


def test_small_deltas_are_compacted_without_rewriting_large_base(
    spark, stored, pairs, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_FOLDERS_READ", 2)
    stored.replace(
        spark.range(5000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for change in ((0, None), (1, "new"), (2, None)):
        stored.upsert(pairs(change), removed=col("value").isNull())
    assert rows(stored.read().filter("key < 3")) == [(1, "new")]
    assert stored.read().count() == 4998
    assert get_parent_dir_names(stored.read().inputFiles()) == [
        "000000000001-0000-since-0",
        "000000000004-0001-since-2",
    ]
    assert [Path(path).name for path in stored.obsolete_folders()] == [
        "000000000004-0000-since-4",
        "000000000003-0000-since-3",
        "000000000002-0000-since-2",
        "000000000000-0000-since-0",
    ]


def get_parent_dir_names(paths):
    return sorted({Path(path).parent.name for path in paths})

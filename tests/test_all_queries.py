"""Tests that compare queries with their reference SQL and run every query on empty tables."""

import pytest

from climaloom.queries import get_all_queries, get_query_sql
from tests.datasets import assert_same_rows, query

QUERIES_WITH_SQL = [name for name in get_all_queries() if get_query_sql(name)]
QUERIES_WITHOUT_SQL = [
    name for name in get_all_queries() if name not in QUERIES_WITH_SQL
]


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(data, name, tables):
    assert_same_rows(
        data.result(name), data.duckdb.sql(get_query_sql(name)).to_arrow_table()
    )
    assert data.result(name).num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITHOUT_SQL if name != "archive_to_database_job"]
)
def test_query_returns_no_rows_for_empty_input(result):
    assert result.empty


@query("archive_to_database_job", "empty")
def test_profiles_empty_collections(result):
    assert len(result) == 22 and not result[
        ["n_documents", "n_filled", "n_distinct", "abs_total"]
    ].any(axis=None)

"""Helpers for querying the same input tables in Spark and DuckDB and comparing the results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from climaloom.queries import get_all_queries, prepend_shared_ctes
from climaloom.sources.tables import SCHEMAS
from tests.builders import make_arrow_table


def query(name: str, *datasets: str) -> pytest.MarkDecorator:
    """Parametrize the `result` and `data` fixtures for a query. Defaults to the edge-case and realistic datasets."""
    return pytest.mark.parametrize(
        ("name", "tables"),
        [(name, dataset) for dataset in datasets or ("odd", "sf0.01")],
    )


def write_tables(folder: Path, rows_by_table: Mapping[str, Iterable[tuple]]) -> Path:
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return folder


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = str(folder)
        self._spark = spark
        # Single-threaded planning dominates on tables this small, so run several queries concurrently.
        self._pool = ThreadPoolExecutor(4)
        self._results: dict[str, Future] = {}
        self.duckdb = duckdb.connect()
        self.duckdb.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            self.duckdb.sql(
                f"FROM read_parquet('{folder}/{name}.parquet', can_have_nan = true)"
            ).create_view(name)

    def start(self, name: str) -> Future:
        if name not in self._results:
            self._results[name] = self._pool.submit(self.run, name)
        return self._results[name]

    def run(self, name: str) -> pa.Table:
        """Run the query, bypassing the result cache."""
        return get_all_queries()[name](self._spark, self.folder).toArrow()

    def result(self, name: str) -> pa.Table:
        """Return the query result, cached for the test session."""
        return self.start(name).result()

    def sql(self, statement: str) -> pa.Table:
        """Run a DuckDB statement that may reference shared CTEs such as `daily_values`."""
        return self.duckdb.sql(prepend_shared_ctes(statement)).to_arrow_table()

    def sql_frame(self, statement: str) -> pd.DataFrame:
        return self.sql(statement).to_pandas()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names,
        _sort_for_comparison(actual),
        _sort_for_comparison(expected),
        strict=True,
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        elif not left.equals(right):
            differences = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist(), strict=True)
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(differences)} rows, first {differences[:3]}"
            )


def _sort_for_comparison(table: pa.Table) -> list[pa.ChunkedArray]:
    """Sort by non-float columns first. Float keys are offset and rounded so numerical noise doesn't reorder rows."""
    exact_keys = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    float_keys = {
        name: pc.round(pc.add(table[name], 1.37e-8), 5)
        for name in table.column_names
        if name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    ).columns

"""Built-in queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write output use a scratch folder and return the data read back from it. To persist the output, call the
underlying job with your own output path.

Queries that can be expressed in plain SQL have an unoptimized DuckDB reference implementation in `sql/<query>.sql`.
The tests check each query's result against its reference SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from climaloom.queries import (
    analysis,
    climate,
    estimates,
    ingest,
    quality,
    spatial,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (ingest, analysis, quality, updates, climate, spatial, streams, estimates)
_SQL_FOLDER = resources.files(__name__) / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(name: str) -> str | None:
    """Return a query's reference SQL, or None if it has none. The SQL expects views named after the input tables."""
    sql_file = _SQL_FOLDER / f"{name}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as `observations` and `daily_values`, to a SQL statement."""
    return f"{(_SQL_FOLDER / '_definitions.sql').read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"

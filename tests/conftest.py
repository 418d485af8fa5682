from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from climaloom.session import build_session
from tests.datasets import Dataset, write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Generated code is too short-lived in tests to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def dataset(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Iterator[Callable[[str], Dataset]]:
    """Load datasets by name. 'odd' and 'empty' are generated; any other name is a folder in TEST_DATA_DIR."""
    cache = {}

    def prepare_folder(name: str) -> Path:
        if name in ("odd", "empty"):
            return write_tables(
                tmp_path_factory.mktemp(name),
                make_edge_case_tables() if name == "odd" else {},
            )
        return Path(os.environ["TEST_DATA_DIR"]) / name

    def get_dataset(name: str) -> Dataset:
        if name not in cache:
            cache[name] = Dataset(spark, prepare_folder(name))
        return cache[name]

    yield get_dataset
    for cached_dataset in cache.values():
        cached_dataset.close()


@pytest.fixture(scope="module", autouse=True)
def start_queries_early(
    request: pytest.FixtureRequest, dataset: Callable[[str], Dataset]
) -> None:
    """Start background queries for all tests in the module that are parametrized by query `name` and `tables`."""
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if test.module is request.module and {"name", "tables"} <= parameters.keys():
            dataset(parameters["tables"]).start(parameters["name"])


@pytest.fixture
def data(dataset: Callable[[str], Dataset], tables: str) -> Dataset:
    """Return the dataset selected by the test's `tables` parameter."""
    return dataset(tables)


@pytest.fixture
def result(data: Dataset, name: str) -> pd.DataFrame:
    """Return the result of query `name` on the test's dataset."""
    return data.result(name).to_pandas()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)

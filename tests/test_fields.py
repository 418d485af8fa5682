"""Tests for blockwise processing of global grid matrices."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from climaloom.functions.geo import N_CELLS
from climaloom.models.fields import CovarianceModel, _krige
from climaloom.plans.linear import compute_gram_matrix


def test_kriging_peak_memory_is_close_to_prior_covariance_size():
    # tracemalloc traces every thread in the process, so use a subprocess to isolate it from the Spark session.
    script = "from tests.test_fields import trace_kriging; trace_kriging()"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=60,
    )


def trace_kriging():
    cells = np.arange(0, N_CELLS, 3)
    month_data = {
        "number": [0],
        "cell": [cells],
        "anomaly": [np.sin(cells)],
        "n_stations": [np.ones(len(cells), int)],
    }
    batch = pa.record_batch(pd.DataFrame(month_data))
    tracemalloc.start()
    try:
        (field,) = _krige([batch], CovarianceModel(0.1, 1.0, 1000, 0.0))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        field["anomaly"].to_numpy()[cells], np.sin(cells), atol=1e-5
    )
    assert peak_bytes < 1.5 * 8 * N_CELLS**2


def test_wide_gram_matrix_matches_dense_product(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(20, 300)) * (rng.random((20, 300)) < 0.5)
    sparse_rows = [
        ([(2 * int(i), float(row[i])) for i in np.flatnonzero(row)],) for row in matrix
    ]
    sparse_df = spark.createDataFrame(
        sparse_rows, "entries array<struct<label: long, value: double>>"
    )
    np.testing.assert_allclose(
        compute_gram_matrix(sparse_df, 2 * np.arange(300)),
        matrix.T @ matrix,
        atol=1e-12,
    )

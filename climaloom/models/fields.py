"""Spatial covariance models for gridded anomalies: principal component analysis and kriging.

Both take the output of `compute_cell_means`. Their matrices have shape (n_cells, n_cells); the grid has 2,592 cells.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, expr, lit, sqrt

from climaloom.functions.calendar import month_index, year_and_month
from climaloom.functions.geo import (
    CELL_COLUMNS,
    CELL_DEGREES,
    EARTH_RADIUS_KM,
    N_CELLS,
    cell_area,
    cell_index,
    cell_from_index,
)
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import checkpoint
from climaloom.plans.linear import compute_gram_matrix
from climaloom.plans.shaping import repartition_for_compute

log = logging.getLogger(__name__)

# Each task processes the grid in blocks of this many cells to keep its temporary matrices small.
_BLOCK_CELLS = 144


def compute_first_principal_component(cells: DataFrame) -> DataFrame:
    """Return the first principal component of the area-weighted monthly field: `loading` per cell and `explained_share`."""
    field = checkpoint(cells.withColumn("cell", cell_index()))
    cell_ids = np.sort(field.select("cell").distinct().toArrow()["cell"].to_numpy())
    centred = (col("anomaly") - avg("anomaly").over(Window.partitionBy("cell"))) * sqrt(
        cell_area()
    )
    gram = _monthly_gram_matrix(field, centred, cell_ids)

    loading, explained_share = np.empty(0), 0.0
    if gram.trace() > 1e-20:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        loading = eigenvectors[:, -1]
        explained_share = eigenvalues[-1] / gram.trace()
        loading = loading * np.sign(loading[np.abs(loading).argmax()])
    component = cells.sparkSession.createDataFrame(
        pa.table({"cell": cell_ids[: len(loading)], "loading": loading})
    )
    return component.select(
        *cell_from_index("cell"),
        "loading",
        lit(float(explained_share)).alias("explained_share"),
    )


def _monthly_gram_matrix(
    field: DataFrame, value: Column, cell_ids: np.ndarray
) -> np.ndarray:
    by_month = field.withColumn("value", value).groupBy("year", "month")
    return compute_gram_matrix(
        by_month.agg(expr("collect_list(struct(cell AS label, value)) AS entries")),
        cell_ids,
    )


@dataclass(frozen=True)
class CovarianceModel:
    """Spatial covariance model with global, exponentially decaying regional, and station noise variances in °C²."""

    worldwide: float
    regional: float
    length_km: float
    station_noise: float

    def between(self, distance_km: np.ndarray) -> np.ndarray:
        return self.worldwide + self.regional * np.exp(-distance_km / self.length_km)


def infill_field(cells: DataFrame) -> DataFrame:
    """Return a kriged `anomaly` and its `std_error` for every grid cell, in each month with at least one observation.

    `observed` and `n_stations` hold the cell's own data for that month. Far from any observation, the estimate reverts
    to the month's global anomaly and the standard error approaches the field's natural variability.
    """
    spark = cells.sparkSession
    field = checkpoint(
        cells.withColumns({"cell": cell_index(), "number": month_index()})
    )
    by_cell = field.groupBy("cell").agg(avg(1 / col("n_stations")).alias("noisiness"))
    cell_stats = by_cell.toArrow().sort_by("cell").to_pandas()
    cell_ids = cell_stats["cell"].to_numpy()
    products, pair_counts = run_concurrently(
        spark,
        lambda: _monthly_gram_matrix(field, col("anomaly"), cell_ids),
        lambda: _monthly_gram_matrix(field, lit(1.0), cell_ids),
    )
    covariance = fit_covariance(
        _cell_distances(cell_ids, cell_ids),
        products,
        pair_counts,
        cell_stats["noisiness"].to_numpy(),
    )
    log.info("Fitted %s", covariance)

    months = field.groupBy("number").agg(
        expr("sort_array(collect_list(struct(cell, anomaly, n_stations))) AS seen")
    )
    estimates = repartition_for_compute(
        months.select("number", "seen.cell", "seen.anomaly", "seen.n_stations"),
        "number",
    ).mapInArrow(
        lambda batches: _krige(batches, covariance),
        "number long, cell long, n_stations long, observed double, anomaly double, std_error double",
    )
    return estimates.select(
        *cell_from_index("cell"), *year_and_month("number"), "*"
    ).drop("cell", "number")


def fit_covariance(
    distance_km: np.ndarray,
    products: np.ndarray,
    pair_counts: np.ndarray,
    noise_factors: np.ndarray,
) -> CovarianceModel:
    """Fit the mean products of all cell pairs by weighted non-negative least squares, grid-searching the decay length.

    Diagonal entries also include station noise, scaled by `noise_factors` (each cell's mean of 1 / n_stations).
    """
    pair_mask = np.triu(pair_counts) > 0
    distances = distance_km[pair_mask]
    noise = np.diag(noise_factors)[pair_mask]
    weights = pair_counts[pair_mask]
    totals = products[pair_mask]

    def fit(length_km: float) -> tuple[float, CovarianceModel]:
        basis = np.stack(
            [np.ones(len(distances)), np.exp(-distances / length_km), noise]
        )
        explained_ss, variances = _solve_nnls(
            (basis * weights) @ basis.T, basis @ totals
        )
        worldwide, regional, station_noise = (
            float(f"{variance:.6g}") for variance in variances
        )
        return explained_ss, CovarianceModel(
            worldwide, regional, round(length_km), station_noise
        )

    return max(map(fit, np.geomspace(100, 25_600, 49)), key=lambda result: result[0])[1]


def _solve_nnls(gram: np.ndarray, moments: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the explained sum of squares and the best non-negative solution of a small system of normal equations."""
    best = 0.0, np.zeros(len(moments))
    for is_free in itertools.product((0, 1), repeat=len(moments)):
        solution = (
            np.linalg.lstsq(gram * np.outer(is_free, is_free), moments * is_free)[0]
            * is_free
        )
        explained_ss = float(f"{solution @ moments:.10g}")
        if (solution >= 0).all() and explained_ss > best[0]:
            best = explained_ss, solution
    return best


def _krige(
    batches: Iterator[pa.RecordBatch], covariance: CovarianceModel
) -> Iterator[pa.RecordBatch]:
    all_cells = np.arange(N_CELLS)
    prior = np.empty((N_CELLS, N_CELLS))
    for block in _iter_cell_blocks():
        prior[block] = covariance.between(_cell_distances(all_cells[block], all_cells))
    for batch in batches:
        for month in batch.to_pandas().itertuples():
            obs_cells = month.cell
            # Add jitter to keep the matrix invertible when the fitted noise is zero.
            anomaly, variance = _compute_posterior(
                prior,
                obs_cells,
                month.anomaly,
                covariance.station_noise / month.n_stations + 1e-9,
            )
            n_stations = np.zeros(N_CELLS, np.int64)
            observed = np.zeros(N_CELLS)
            n_stations[obs_cells], observed[obs_cells] = month.n_stations, month.anomaly
            yield pa.record_batch(
                {
                    "number": np.full(N_CELLS, month.number),
                    "cell": all_cells,
                    "n_stations": n_stations,
                    "observed": pa.array(observed, mask=n_stations == 0),
                    "anomaly": anomaly,
                    "std_error": np.sqrt(np.maximum(variance, 0)),
                }
            )


def _compute_posterior(
    prior: np.ndarray, obs_cells: np.ndarray, obs_values: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's posterior mean and variance, given `obs_values` at `obs_cells` and their `noise` variance."""
    obs_covariance = prior[np.ix_(obs_cells, obs_cells)]
    obs_covariance[np.diag_indices(len(obs_cells))] += noise
    precision = np.linalg.inv(obs_covariance)
    mean = np.empty(N_CELLS)
    variance = prior.diagonal().copy()
    for block in _iter_cell_blocks():
        cross_covariance = prior[obs_cells, block]
        weights = precision @ cross_covariance
        mean[block] = obs_values @ weights
        variance[block] -= (weights * cross_covariance).sum(axis=0)
    return mean, variance


def _iter_cell_blocks() -> Iterator[slice]:
    return (
        slice(start, start + _BLOCK_CELLS) for start in range(0, N_CELLS, _BLOCK_CELLS)
    )


def _cell_distances(cells_a: np.ndarray, cells_b: np.ndarray) -> np.ndarray:
    """Return the pairwise haversine distances in kilometres between the centres of two arrays of cells."""

    def get_centre(index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, column = np.divmod(index, CELL_COLUMNS)
        return np.radians((row + 0.5) * CELL_DEGREES - 90), np.radians(
            column * CELL_DEGREES
        )

    (lat_a, lon_a), (lat_b, lon_b) = get_centre(cells_a[:, None]), get_centre(
        cells_b[None, :]
    )
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))

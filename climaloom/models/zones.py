"""Cluster stations into climate zones by k-means on their annual temperature and precipitation cycles.

k-means is sensitive to initialisation, so many k-means++ runs are fitted together. Each iteration scans the stations
once for all runs, and tasks emit only partial aggregates per run and zone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit, pandas_udf, size, xxhash64

from climaloom.functions.layout import MISSING
from climaloom.operators.baseline import MONTH_KEY
from climaloom.operators.lines import clean_lines, compute_line_totals
from climaloom.operators.monthly import PLAUSIBLE_RAIN_CONDITION
from climaloom.operators.sampling import SEED
from climaloom.plans.lineage import checkpoint

_N_FEATURES = 24
_N_STARTS = 48

# A run has converged once an iteration reduces its sum of squares by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4

# Placeholder squared distance to a centre that has not been initialised yet.
_SENTINEL_DISTANCE = 1e18


def assign_climate_zones(lines: DataFrame, k: int = 6, seed: int = SEED) -> DataFrame:
    """Return the `zone` and `distance` to its centroid for each station with TMAX and PRCP in all twelve months."""
    valid_condition = (
        f"({PLAUSIBLE_RAIN_CONDITION}) OR (value != {MISSING} AND element = 'TMAX')"
    )
    cycles = (
        compute_line_totals(clean_lines(lines, "TMAX", "PRCP"), valid_condition)
        .where("n_days > 0")
        .groupBy(*MONTH_KEY)
        .agg(expr("sum(total) / sum(n_days) AS mean"))
        .groupBy("station_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(element, month, mean))).mean AS features"
            )
        )
    )
    return cluster(
        _standardize_features(
            checkpoint(cycles.where(size("features") == _N_FEATURES))
        ),
        k,
        seed,
    )


def cluster(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Run k-means on (`station_id`, `features`) rows. No zone is empty; `k` is capped at the number of distinct points."""
    k = min(k, points.select("features").distinct().count())
    if k == 0:
        return points.selectExpr("station_id", "0 AS zone", "0D AS distance")
    centres, means = _fit_best_clustering(points, k, seed)

    @pandas_udf("zone int, distance double")
    def assign_zone(features: pd.Series) -> pd.DataFrame:
        matrix = np.stack(features)
        zone = _squared_distances(matrix, centres).argmin(axis=1)
        return pd.DataFrame(
            {"zone": zone, "distance": np.linalg.norm(matrix - means[zone], axis=1)}
        )

    return points.withColumn("placed", assign_zone("features")).select(
        "station_id", "placed.*"
    )


def _standardize_features(points: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    by_feature = points.selectExpr("posexplode(features) AS (feature, x)").groupBy(
        "feature"
    )
    feature_stats = sorted(
        by_feature.agg(
            avg("x"), expr("IF(min(x) < max(x), 1 / stddev_pop(x), 0)")
        ).collect()
    )
    scaled = ", ".join(
        f"(features[{i}] - ({mean:.12e})) * {factor:.12e}"
        for i, mean, factor in feature_stats
    )
    return points.selectExpr(
        "station_id", f"CAST(array({scaled}) AS array<double>) AS features"
    )


class _IterationResult(NamedTuple):
    """Per-run results of one iteration: sum of squares, zone means (NaN if empty), and a point sampled by k-means++."""

    costs: np.ndarray
    means: np.ndarray
    drawn: np.ndarray


def _fit_best_clustering(
    points: DataFrame, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate all runs to convergence and return the centres and zone means of the lowest-cost run."""
    sampling_hashes = (
        xxhash64(lit(seed), lit(iteration), "station_id")
        for iteration in itertools.count()
    )
    centres = np.full((_N_STARTS, k, len(points.first()["features"])), np.nan)
    for zone in range(k):
        centres[:, zone] = _run_kmeans_iteration(
            points, centres, next(sampling_hashes)
        ).drawn

    previous_costs = np.full(_N_STARTS, np.inf)
    converged = []
    while len(centres):
        costs, means, sampled = _run_kmeans_iteration(
            points, centres, next(sampling_hashes)
        )
        is_empty = np.isnan(means)
        has_converged = ~is_empty.any(axis=(1, 2)) & (
            costs >= previous_costs * (1 - _CONVERGENCE_TOLERANCE)
        )
        converged += zip(
            costs[has_converged],
            centres[has_converged],
            means[has_converged],
            strict=True,
        )
        # Reinitialise empty zones at the sampled point.
        centres = np.where(is_empty, sampled[:, None], means)[~has_converged]
        previous_costs = costs[~has_converged]
    return min(converged, key=lambda run: run[0])[1:]


def _run_kmeans_iteration(
    points: DataFrame, centres: np.ndarray, sampling_hash: Column
) -> _IterationResult:
    """Run one k-means iteration. `centres` has shape (n_starts, k, n_features), with NaN for uninitialised centres.

    Each point gets an exponential variate whose rate is its squared distance to the nearest centre. Taking the point
    with the smallest variate gives a k-means++ sample that is independent of partitioning.
    """
    n_starts, k, n_features = centres.shape

    def compute_partial_aggregates(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix, rows = np.stack(batch["features"]), []
            for run, run_centres in enumerate(centres):
                distances = np.nan_to_num(
                    _squared_distances(matrix, run_centres), nan=_SENTINEL_DISTANCE
                )
                min_distances = distances.min(axis=1)
                summands = np.column_stack(
                    [matrix, min_distances, np.ones(len(matrix))]
                )
                sums = (distances.argmin(axis=1) == np.arange(k)[:, None]) @ summands
                uniform = (
                    (pd.util.hash_array(batch["lot"].to_numpy() ^ run) >> 12) + 0.5
                ) / 2.0**52
                priorities = min_distances / -np.log(uniform)
                rows.append(
                    (run, sums.ravel(), priorities.max(), matrix[priorities.argmax()])
                )
            yield pd.DataFrame(rows, columns=["start", "sums", "speed", "point"])

    partials = points.select("features", sampling_hash.alias("lot")).mapInPandas(
        compute_partial_aggregates,
        "start int, sums array<double>, speed double, point array<double>",
    )
    by_position = partials.selectExpr(
        "*", "posexplode(sums) AS (place, amount)"
    ).groupBy("start", "place")
    totals = by_position.agg(
        F.sum("amount"), expr("max_by(get(point, place), speed)")
    ).toArrow()
    totals = totals.sort_by([("start", "ascending"), ("place", "ascending")])
    sums, sampled = (
        totals[column_idx].to_numpy().reshape(n_starts, k, -1) for column_idx in (2, 3)
    )
    sizes = np.where(sums[..., -1:] > 0, sums[..., -1:], np.nan)
    # Reduce precision for reproducibility: the last digits depend on summation order and could flip a comparison.
    costs = sums[..., -2].sum(axis=1).astype(np.float32)
    means = (sums[..., :-2] / sizes).round(12)
    return _IterationResult(costs, means, sampled[:, 0, :n_features])


def _squared_distances(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    differences = matrix[:, None, :] - centres
    return np.einsum("ijk,ijk->ij", differences, differences)

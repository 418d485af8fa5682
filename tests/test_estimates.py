"""Tests that compare sketches, confidence intervals and closed-form fits with brute-force results."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from climaloom.models.analogues import find_nearest_climates
from climaloom.models.trends import fit_year_effects
from climaloom.models.zones import cluster
from climaloom.operators.uncertainty import _draw_resample_counts, heat_share_interval
from tests.builders import make_line, make_lines_df, rows
from tests.datasets import query


def join_with_expected(result, expected, join_keys):
    """Join actual and expected rows, asserting a one-to-one key match. Overlapping expected columns get a `_true` suffix."""
    joined = result.merge(
        expected, on=join_keys, suffixes=("", "_true"), validate="one_to_one"
    )
    assert len(joined) == len(result) == len(expected) > 0
    return joined


@query("approx_active_stations")
def test_approx_station_counts_are_within_five_percent(data, result):
    expected = data.sql_frame(
        """
        SELECT element, level, CASE level WHEN 'year' THEN year WHEN 'decade' THEN decade ELSE 0 END AS period,
            count(*) AS n_observations, count(DISTINCT station_id) AS n_stations,
            count(DISTINCT (station_id, date)) AS n_station_days
        FROM observations, unnest(['year', 'decade', 'all']) AS levels(level) WHERE date IS NOT NULL GROUP BY ALL"""
    )
    joined = join_with_expected(result, expected, ["element", "level", "period"])
    assert joined["n_observations"].equals(joined["n_observations_true"])
    assert joined["n_station_days"].equals(joined["n_station_days_true"])
    np.testing.assert_allclose(
        joined["n_stations"], joined["n_stations_true"], rtol=0.05
    )


@query("approx_anomaly_quantiles")
def test_approx_percentiles_are_within_rank_error_bound(data, result):
    expected = data.sql_frame("""
        SELECT *, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct FROM (
            SELECT decade, element, list(anomaly) AS anomalies
            FROM scored WHERE anomaly IS NOT NULL AND year IS NOT NULL GROUP BY ALL)""")
    for row in join_with_expected(
        result, expected, ["decade", "element", "pct"]
    ).itertuples():
        n, p = len(row.anomalies), row.pct / 100
        assert row.n_observations == n
        assert (row.anomalies < row.anomaly - 1e-9).sum() <= (p + 0.001) * n + 1
        assert (row.anomalies <= row.anomaly + 1e-9).sum() >= (p - 0.001) * n - 1


def assert_is_bootstrap_interval(row, heat_counts, event_counts):
    sample_indices = np.random.default_rng(0).integers(
        len(heat_counts), size=(20_000, len(heat_counts))
    )
    bounds = np.percentile(
        100
        * heat_counts[sample_indices].sum(axis=1)
        / event_counts[sample_indices].sum(axis=1),
        [1, 5, 95, 99],
    )
    assert (row.n_stations, row.heat_pct) == (
        len(heat_counts),
        pytest.approx(100 * heat_counts.sum() / event_counts.sum()),
    )
    assert bounds[0] - 1e-9 <= row.low_pct <= bounds[1] + 1e-9
    assert bounds[2] - 1e-9 <= row.high_pct <= bounds[3] + 1e-9


@query("heat_share_interval")
def test_interval_matches_reference_bootstrap(data, result):
    station_counts = data.sql_frame(
        """
        SELECT decade, list(heat ORDER BY station_id) AS heat, list(events ORDER BY station_id) AS events FROM (
            SELECT decade, station_id, count(*) FILTER (z > 1) AS heat, count(*) AS events
            FROM scored WHERE abs(z) > 1 AND decade IS NOT NULL GROUP BY ALL) GROUP BY decade"""
    )
    for row in join_with_expected(result, station_counts, ["decade"]).itertuples():
        assert_is_bootstrap_interval(row, row.heat, row.events)


def test_interval_matches_reference_bootstrap_with_multiple_buckets(spark):
    scored_df = spark.range(30_000).selectExpr(
        "string(IF(id % 3 = 0, -1, id % 401)) AS station_id",
        "2000 AS year",
        "IF(pmod(xxhash64(id), 500) < IF(id % 3 = 0, 450, id % 401), 1, -1) AS level",
    )
    heat_by_station = (
        scored_df.toPandas().eval("heat = level > 0").groupby("station_id")["heat"]
    )
    interval = heat_share_interval(scored_df, stations_per_bucket=50).first()
    assert_is_bootstrap_interval(
        interval, heat_by_station.sum().to_numpy(), heat_by_station.size().to_numpy()
    )
    assert (
        heat_share_interval(scored_df.repartition(3), stations_per_bucket=50).first()
        == interval
    )


@query("seasonal_cycle_fit")
def test_seasonal_cycle_matches_least_squares_fit(data, result):
    series = data.sql_frame("""
        SELECT station_id, element, list([dayofyear(date), temperature]) AS days
        FROM daily_values WHERE element <> 'PRCP' AND year BETWEEN 1981 AND 2010
        GROUP BY ALL HAVING count(*) >= 365 AND count(DISTINCT month) = 12""")
    for row in join_with_expected(
        result, series, ["station_id", "element"]
    ).itertuples():
        day, temperature = np.stack(row.days).T
        angle = 2 * np.pi * day / 365.25
        design = np.column_stack(
            [
                np.ones(len(angle)),
                np.cos(angle),
                np.sin(angle),
                np.cos(2 * angle),
                np.sin(2 * angle),
            ]
        )
        weights = np.linalg.lstsq(design, temperature)[0]
        expected = (
            len(angle),
            *weights,
            np.sqrt(np.mean((design @ weights - temperature) ** 2)),
        )
        actual = (
            row.n_days,
            row.intercept,
            row.cos1,
            row.sin1,
            row.cos2,
            row.sin2,
            row.rmse,
        )
        assert actual == pytest.approx(expected, abs=1e-7)


@query("station_year_effects")
def test_year_effects_match_full_least_squares_solution(data, result):
    means = data.sql_frame("FROM monthly_means WHERE element = 'TMAX'")
    year_dummies = pd.get_dummies(means["year"], dtype=float)
    station_month_dummies = pd.get_dummies(
        means.groupby(["station_id", "month"]).ngroup(), dtype=float
    )
    design = np.hstack([year_dummies, station_month_dummies])
    # The solution is not unique. A tiny ridge penalty on the station-month offsets selects the one where they sum to zero.
    penalty = np.diag(
        np.concatenate([0 * year_dummies.sum(), 1e-9 * station_month_dummies.sum()])
    )
    year_effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ means["mean_temperature"]
    )[: year_dummies.shape[1]]
    expected = (
        means.groupby("year")["station_id"]
        .agg(n_months="size", n_stations="nunique")
        .assign(temperature=year_effects)
    )
    np.testing.assert_allclose(
        result.sort_values("year"), expected.reset_index(), atol=1e-4
    )


def test_year_effects_are_fitted_separately_for_disconnected_years(spark):
    means = [
        (2000, 1, 100),
        (2001, 1, 120),
        (2001, 7, 300),
        (2002, 7, 310),
        (1950, 3, 55),
    ]
    lines_df = make_lines_df(
        spark, [make_line(year, month, [value] * 20) for year, month, value in means]
    )
    year_effects = dict(rows(fit_year_effects(lines_df), "year", "temperature"))
    assert year_effects == pytest.approx({1950: 5.5, 2000: 19, 2001: 21, 2002: 22})


def fit_shape_mle(sample):
    def log_likelihood(shape):
        return shape * (
            np.log(shape * sample / sample.mean()).mean() - 1
        ) - math.lgamma(shape)

    low, high = -5.0, 20.0
    while high - low > 1e-7:
        mid = (low + high) / 2
        is_increasing = log_likelihood(math.exp(mid - 1e-3)) < log_likelihood(
            math.exp(mid + 1e-3)
        )
        low, high = (mid, high) if is_increasing else (low, mid)
    return math.exp(low)


def gamma_cdf(shape, points):
    grid_extent = 30 / shape + 10 / math.sqrt(shape)
    log_grid = math.log(shape) + np.linspace(
        -grid_extent, math.log1p(grid_extent), 40_000
    )
    density = np.exp(shape * log_grid - np.exp(log_grid) - math.lgamma(shape))
    return np.interp(
        points,
        np.exp(log_grid),
        (np.cumsum(density) - density / 2) / density.sum(),
        left=0,
    )


@query("drought_index")
def test_drought_index_matches_numerical_fit(data, result):
    monthly_precip = data.sql_frame(
        """
        SELECT station_id, year, month, avg(value) / 10 AS mean_precip
        FROM daily_values WHERE precipitation BETWEEN 0 AND 2000 GROUP BY ALL HAVING count(*) >= 25"""
    )
    fitted_groups = []
    for _, group in monthly_precip.groupby(["station_id", "month"]):
        baseline = group.loc[
            group["year"].between(1981, 2010), "mean_precip"
        ].to_numpy()
        if (
            len(wet_values := baseline[baseline > 0]) >= 10
            and wet_values.min() < wet_values.max()
        ):
            shape = fit_shape_mle(wet_values)
            wet_fraction = len(wet_values) / len(baseline)
            cdf = (
                1
                - wet_fraction
                + wet_fraction
                * gamma_cdf(shape, group["mean_precip"] * shape / wet_values.mean())
            )
            precip_index = [NormalDist().inv_cdf(p) for p in cdf.clip(1e-6, 1 - 1e-6)]
            fitted_groups.append(
                group.assign(precip_index=np.clip(precip_index, -3.09, 3.09))
            )
    joined = join_with_expected(
        result, pd.concat(fitted_groups), ["station_id", "year", "month"]
    )
    np.testing.assert_allclose(joined["mean_precip"], joined["mean_precip_true"])
    np.testing.assert_allclose(
        joined["precip_index"], joined["precip_index_true"], atol=1e-4
    )


@query("leading_anomaly_pattern")
def test_leading_pattern_matches_first_singular_vector(data, result):
    cells = data.sql_frame("""
        SELECT *, (anomaly - avg(anomaly) OVER (PARTITION BY cell_lat, cell_lon))
            * sqrt(cos(radians(cell_lat + 2.5))) AS x
        FROM cell_months""")
    matrix = cells.pivot(
        index=["year", "month"], columns=["cell_lat", "cell_lon"], values="x"
    ).fillna(0)
    _, singular_values, components = np.linalg.svd(matrix, full_matrices=False)
    loading = components[0] * np.sign(max(components[0], key=abs))
    joined = join_with_expected(
        result,
        matrix.columns.to_frame(index=False).assign(loading=loading),
        ["cell_lat", "cell_lon"],
    )
    np.testing.assert_allclose(joined["loading"], joined["loading_true"], atol=1e-7)
    np.testing.assert_allclose(
        joined["explained_share"], singular_values[0] ** 2 / (singular_values**2).sum()
    )


def k_means_cost(points, k, seed):
    centroids = np.random.default_rng(seed).choice(
        np.unique(points, axis=0), k, replace=False
    )
    for _ in range(100):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points)
            .groupby(squared_distances.argmin(axis=1))
            .mean()
            .to_numpy()
        )
    return squared_distances.min(axis=1).sum()


@query("climate_zones")
def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(data, result):
    annual_cycles = data.sql_frame("""
        SELECT station_id, list(mean ORDER BY element, month) AS features FROM (
            SELECT station_id, element, month, avg(value) AS mean FROM daily_values
            WHERE element = 'TMAX' OR precipitation BETWEEN 0 AND 2000 GROUP BY ALL)
        GROUP BY station_id HAVING count(*) = 24""")
    joined = join_with_expected(result, annual_cycles, ["station_id"])
    features = np.stack(joined["features"])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(points).groupby(joined["zone"]).transform("mean")
    assert set(joined["zone"]) == set(range(6))
    np.testing.assert_allclose(
        joined["distance"], np.linalg.norm(points - centroids, axis=1), atol=1e-8
    )
    assert (joined["distance"] ** 2).sum() <= 1.05 * min(
        k_means_cost(points, 6, seed) for seed in range(10)
    )


def test_zone_count_does_not_exceed_distinct_points(spark):
    points_df = spark.range(30).selectExpr(
        "string(id) AS station_id", "array(double(id % 3), 1D) AS features"
    )
    assert rows(cluster(points_df, 6).groupBy("zone", "distance").count()) == [
        (zone, 0.0, 10) for zone in range(3)
    ]


def test_small_outlier_cluster_gets_its_own_zone(spark):
    rng = np.random.default_rng(0)
    points = np.repeat(
        [[0, 0], [9, 0], [0, 9], [9, 9], [70, 70]], [6000] * 4 + [3], axis=0
    ).astype(float)
    points += rng.normal(0, 0.05, points.shape)
    stations_df = spark.createDataFrame(
        pd.DataFrame({"station_id": range(len(points)), "features": points.tolist()})
    )
    zones = cluster(stations_df, 6).toPandas().sort_values("station_id")
    assert (zones["distance"] ** 2).sum() < 2 * 0.05**2 * len(points)
    assert rows(cluster(stations_df.repartition(3), 6), "station_id", "zone") == list(
        enumerate(zones["zone"])
    )


def test_bucketed_resample_counts_are_uniform_and_sum_to_station_count():
    resample_counts = np.hstack(
        [_draw_resample_counts(bucket, 10, 53, 4000, seed=1) for bucket in range(6)]
    )
    assert resample_counts.shape == (4000, 53) and set(resample_counts.sum(axis=1)) == {
        53
    }
    np.testing.assert_allclose(resample_counts.mean(axis=0), 1, atol=0.06)
    np.testing.assert_allclose(resample_counts.var(axis=0), 52 / 53, atol=0.1)


def test_analogues_are_exact_with_clusters_duplicates_and_outliers(spark):
    rng = np.random.default_rng(3)
    past = rng.normal(0, 8, (40, 1)).repeat(10, axis=0) + rng.normal(0, 0.5, (400, 24))
    past[:130], past[-2:] = past[0], [[9999.9], [-999.8]]
    recent = past + rng.normal(1, 0.3, past.shape)
    climates = pd.DataFrame(
        {"station_id": range(400), "past": past.tolist(), "recent": recent.tolist()}
    )
    actual = (
        find_nearest_climates(spark.createDataFrame(climates), 5)
        .toPandas()
        .sort_values(["station_id", "rank"])
    )
    distances = np.sqrt(((recent[:, None] - past) ** 2).mean(axis=2)) + np.diag(
        [np.inf] * 400
    )
    np.testing.assert_allclose(actual["gap"], np.sort(distances)[:, :5].ravel())

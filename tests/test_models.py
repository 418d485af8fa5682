"""Tests for model accuracy on held-out data, absence of data leakage, and reproducibility."""

import numpy as np
import pandas as pd
import pytest

from climaloom.models.baselines import estimate_normals_from_location
from climaloom.models.fields import CovarianceModel, fit_covariance, infill_field
from climaloom.models.flags import predict_quality_flags
from climaloom.models.forecast import forecast_next_day
from climaloom.models.homogenisation import homogenise
from climaloom.models.imputation import impute_tmax
from climaloom.operators.lines import parse_lines
from climaloom.sources.tables import read_table
from tests.builders import make_line, make_lines_df, rows, make_stations_df
from tests.datasets import assert_same_rows, query

CONSECUTIVE_DAYS_SQL = """
    SELECT station_id, today.date, today.temperature AS actual, yesterday.temperature AS previous
    FROM daily_values AS today JOIN daily_values AS yesterday USING (station_id, element)
    WHERE element = 'TMAX' AND today.year >= 2020 AND today.date = yesterday.date + 1"""

MISSING_AND_MASKED_DAYS_SQL = """
    SELECT station_id, date, temperature AS actual, month_mean FROM (
        SELECT station_id, avg(temperature) FILTER (day <> 15) AS month_mean,
            make_date(year, month, unnest(range(1, day(last_day(min(date))) + 1))) AS date
        FROM daily_values WHERE element = 'TMAX' GROUP BY station_id, year, month HAVING count(*) >= 20
    ) LEFT JOIN (FROM daily_values WHERE element = 'TMAX') USING (station_id, date)
    WHERE actual IS NULL OR day(date) = 15"""

MONTHLY_NORMALS_SQL = """
    SELECT station_id, month, normal, station_id[-1] IN ('3', '7') AS held_out
    FROM (SELECT station_id, unnest(range(1, 13))::INT AS month FROM located) LEFT JOIN (
        SELECT station_id, month, avg(value) / 10 AS normal FROM daily_values
        WHERE element = 'TMAX' AND year BETWEEN 1981 AND 2010 GROUP BY ALL HAVING count(*) >= 100
    ) USING (station_id, month)"""


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


@pytest.fixture
def edited(spark, data):
    """Return a function that overwrites text in lines matching a SQL condition, then parses all lines."""

    def edit_lines(condition, position, replacement):
        text_expr = f"IF({condition}, overlay(line_text, '{replacement}', {position}), line_text) AS line_text"
        return parse_lines(
            read_table(spark, data.folder, "station_lines").selectExpr(
                "line_id", text_expr
            )
        )

    return edit_lines


@pytest.mark.parametrize("tables", ["sf0.01"])
@pytest.mark.parametrize(
    "name",
    [
        "next_day_tmax_forecast",
        "missing_tmax_imputation",
        "quality_flag_classifier",
        "climate_zones",
    ],
)
def test_model_results_are_reproducible(data, name):
    assert_same_rows(data.run(name), data.result(name), tolerance=1e-10)


@query("next_day_tmax_forecast")
def test_forecast_beats_persistence_baseline(data, name, result):
    assert_same_rows(
        data.result(name).drop_columns("forecast"), data.sql(CONSECUTIVE_DAYS_SQL)
    )
    assert np.isfinite(result["forecast"]).all()
    assert rmse(result["forecast"] - result["actual"]) <= 0.97 * rmse(
        result["previous"] - result["actual"]
    )


@query("next_day_tmax_forecast", "odd")
def test_forecast_has_no_leakage_from_target_or_future_days(data, name, edited):
    forecasts_df = forecast_next_day(
        edited("substr(line_text, 12, 6) = '202006'", 14 + 8 * 10, "  555   " * 21)
    )
    columns = ("date", "station_id", "forecast")
    rows_to_cutoff = rows(forecasts_df.where("date <= '2020-06-10'"), *columns)
    assert {
        row
        for row in rows(data.result(name), *columns)
        if row[0] <= rows_to_cutoff[-1][0]
    } <= set(rows_to_cutoff)


@query("missing_tmax_imputation")
def test_imputation_covers_all_missing_and_masked_days(data, name, result):
    expected = data.sql(MISSING_AND_MASKED_DAYS_SQL).drop_columns("month_mean")
    assert_same_rows(data.result(name).drop_columns("estimate"), expected)
    assert np.isfinite(result["estimate"]).all()


@query("missing_tmax_imputation", "sf0.001", "sf0.01")
def test_imputation_beats_monthly_mean_baseline(data, result):
    masked = result.merge(data.sql_frame(MISSING_AND_MASKED_DAYS_SQL)).dropna()
    assert rmse(masked["estimate"] - masked["actual"]) <= 0.85 * rmse(
        masked["month_mean"] - masked["actual"]
    )


@query("missing_tmax_imputation", "odd")
def test_masked_values_do_not_leak_into_estimates(data, name, edited):
    has_masked_value = "substr(line_text, 18, 4) = 'TMAX' AND substr(line_text, 134, 5) RLIKE '^ +-?[0-9]+$'"
    columns = ("station_id", "date", "estimate")
    assert rows(impute_tmax(edited(has_masked_value, 134, "  123")), *columns) == rows(
        data.result(name), *columns
    )


@query("quality_flag_classifier")
def test_classifier_assigns_probability_to_every_recent_temperature(data, name, result):
    expected = data.sql("""
        SELECT line_id, day, station_id, element, temperature, qflag IS NOT NULL AS flagged
        FROM observations WHERE element <> 'PRCP' AND date >= '2015-01-01'""")
    assert_same_rows(data.result(name).drop_columns("score"), expected)
    assert result["score"].between(0, 1).all()


@query("quality_flag_classifier", "sf0.01")
def test_classifier_meets_minimum_roc_auc(result):
    flagged_ranks = result["score"].rank()[result["flagged"]]
    n_unflagged = (~result["flagged"]).sum()
    roc_auc = (flagged_ranks.mean() - (len(flagged_ranks) + 1) / 2) / n_unflagged
    assert roc_auc >= 0.8


@query("quality_flag_classifier", "odd")
def test_recent_flags_do_not_leak_into_scores(data, name, edited):
    scores_df = predict_quality_flags(
        edited("substr(line_text, 12, 4) IN ('2019', '2020')", 28, "X")
    )
    assert rows(scores_df, "line_id", "day", "score") == rows(
        data.result(name), "line_id", "day", "score"
    )


@query("normal_from_location")
def test_held_out_normals_do_not_leak_into_estimates(spark, data, name, edited):
    assert_same_rows(
        data.result(name).drop_columns("estimate"), data.sql(MONTHLY_NORMALS_SQL)
    )
    lines_df = edited("substr(line_text, 11, 1) IN ('3', '7')", 22, "  555   " * 20)
    estimates_df = estimate_normals_from_location(
        lines_df, read_table(spark, data.folder, "stations")
    )
    assert_same_rows(
        estimates_df.drop("normal").toArrow(), data.result(name).drop_columns("normal")
    )


@query("normal_from_location", "sf0.01", "sf0.1")
def test_normals_from_location_halve_rmse_of_network_mean(result):
    network_mean = result["month"].map(
        result[~result["held_out"]].groupby("month")["normal"].mean()
    )
    holdout = result.assign(network_mean=network_mean).query("held_out").dropna()
    assert np.isfinite(result["estimate"]).all()
    assert rmse(holdout["estimate"] - holdout["normal"]) <= 0.5 * rmse(
        holdout["network_mean"] - holdout["normal"]
    )


@query("homogenised_series")
def test_homogenisation_keeps_all_months_and_leaves_latest_unadjusted(
    data, name, result
):
    columns = ["station_id", "element", "year", "month", "mean_temperature"]
    assert_same_rows(
        data.result(name).select(columns),
        data.sql("FROM monthly_means").select(columns),
    )
    np.testing.assert_allclose(
        result["homogenised_temperature"],
        result["mean_temperature"] + result["adjustment"],
    )
    assert (
        result.sort_values(["year", "month"])
        .groupby(["station_id", "element"])["adjustment"]
        .last()
        == 0
    ).all()


def test_homogenisation_removes_injected_shifts_and_preserves_common_trend(spark):
    rng = np.random.default_rng(2)
    months = np.arange(240)
    common_signal = (
        15
        - 10 * np.cos(months * np.pi / 6)
        + months / 100
        + rng.normal(0, 1.5, len(months))
    )
    shifts = np.zeros((7, len(months)))
    shifts[0, :100], shifts[1, :60], shifts[1, 60:170] = 1.5, -1, 0.8
    measured = common_signal + shifts + rng.normal(0, 0.2, shifts.shape)
    series_by_station = {
        f"XA00000000{i}": series + i for i, series in enumerate(measured)
    }
    texts = [
        make_line(
            1990 + month // 12,
            month % 12 + 1,
            [round(10 * series[month])] * 20,
            station=station,
        )
        for station, series in series_by_station.items()
        for month in months
    ]
    stations_df = make_stations_df(
        spark,
        {station: (50 + i / 10, 8.0) for i, station in enumerate(series_by_station)},
    )
    homogenised = (
        homogenise(make_lines_df(spark, texts), stations_df)
        .orderBy("station_id", "year", "month")
        .toPandas()
    )
    np.testing.assert_allclose(homogenised["adjustment"], -shifts.ravel(), atol=0.15)
    assert list(np.flatnonzero(homogenised["starts_segment"])) == [
        100,
        240 + 60,
        240 + 170,
    ]


def test_homogenisation_removes_large_shifts_and_skips_non_overlapping_neighbours(
    spark,
):
    rng = np.random.default_rng(5)
    months = np.arange(240)
    shifts = np.zeros((17, len(months)))
    shifts[0, :100], shifts[1, :150] = 2, 8
    measured = (
        15 + rng.normal(0, 1.5, len(months)) + shifts + rng.normal(0, 0.2, shifts.shape)
    )
    measured[1] += 3 * np.cos(months * np.pi / 6)
    measured[2, 50] += 60
    # The last ten stations are closest to the first, but their series end before its series starts.
    coordinates = {
        f"XA{i:09d}": (50 + i / 10 if i < 7 else 50 + i / 1000, 8.0) for i in range(17)
    }
    texts = [
        make_line(
            (1990 if i < 7 else 1950) + month // 12,
            month % 12 + 1,
            [round(10 * mean)] * 20,
            station=station,
        )
        for i, station in enumerate(coordinates)
        for month, mean in enumerate(measured[i])
    ]
    lines_df = make_lines_df(
        spark, [*texts, make_line(1990, 1, [1] * 20, station="XBUNLOCATED")]
    )
    homogenised = (
        homogenise(lines_df, make_stations_df(spark, coordinates))
        .orderBy("station_id", "year", "month")
        .toPandas()
    )
    np.testing.assert_allclose(
        homogenised["adjustment"], [*-shifts.ravel(), 0], atol=0.15
    )
    assert list(homogenised.groupby("station_id")["n_neighbours"].first()) == [
        6
    ] * 7 + [9] * 10 + [0]


@query("infilled_anomaly_field")
def test_infilled_field_is_complete_with_lower_std_error_in_observed_cells(
    data, name, result
):
    months = rows(data.sql("SELECT DISTINCT year, month FROM cell_months"))
    assert result.groupby(["year", "month"]).size().to_dict() == dict.fromkeys(
        months, 2592
    )
    assert set(result.groupby(["cell_lat", "cell_lon"]).size()) == {len(months)}
    assert np.isfinite(result[["anomaly", "std_error"]]).all(axis=None)
    assert (
        result.query("n_stations > 0")["std_error"].mean()
        < result.query("n_stations == 0")["std_error"].mean()
    )
    observed = data.sql(
        "SELECT cell_lat, cell_lon, year, month, n_stations, anomaly AS observed FROM cell_months"
    )
    assert_same_rows(
        data.result(name).select(observed.column_names).drop_null(), observed
    )


def test_infilling_recovers_masked_cells_with_calibrated_std_error(spark):
    rng = np.random.default_rng(4)
    cells = pd.MultiIndex.from_product(
        [range(-15, 15, 5), range(0, 30, 5)], names=["cell_lat", "cell_lon"]
    )
    coordinates = cells.to_frame().to_numpy()
    covariance = np.exp(
        -111 * np.linalg.norm(coordinates[:, None] - coordinates, axis=2) / 2000
    )
    fields = rng.multivariate_normal(
        np.zeros(len(cells)), covariance, 240, method="cholesky"
    )
    fields_by_month = {
        (2000 + i // 12, i % 12 + 1): pd.Series(field, cells)
        for i, field in enumerate(fields)
    }
    truth = pd.concat(fields_by_month, names=["year", "month"]).reset_index(
        name="truth"
    )
    observed = truth.assign(
        n_stations=1, anomaly=truth["truth"] + rng.normal(0, 0.3, len(truth))
    )
    infilled = infill_field(
        spark.createDataFrame(observed.sample(frac=0.6, random_state=rng))
    ).toPandas()
    masked = infilled.query("n_stations == 0").merge(truth)
    errors = masked["anomaly"] - masked["truth"]
    assert len(masked) == 0.4 * len(truth)
    assert rmse(errors) < 0.65 * rmse(masked["truth"])
    assert rmse(errors / masked["std_error"]) == pytest.approx(1, abs=0.15)


def test_outlier_year_adds_only_one_month_to_field(spark):
    observed = [
        (0, 0, 2000, 1, 1, 1.0),
        (5, 0, 2000, 1, 2, 0.5),
        (0, 0, 9999, 12, 1, -1.0),
    ]
    schema = "cell_lat int, cell_lon int, year int, month int, n_stations long, anomaly double"
    field_df = infill_field(spark.createDataFrame(observed, schema))
    assert rows(field_df.groupBy("year").count()) == [(2000, 2592), (9999, 2592)]


@pytest.mark.parametrize(
    "truth", [CovarianceModel(0.9, 0.05, 800, 0.05), CovarianceModel(0, 0.1, 1600, 2)]
)
def test_fit_covariance_recovers_true_parameters(truth):
    distances = 500.0 * np.abs(np.arange(20)[:, None] - np.arange(20))
    products = truth.between(distances) + np.eye(20) * truth.station_noise
    fitted = fit_covariance(distances, products, np.ones((20, 20)), np.ones(20))
    assert vars(fitted) == pytest.approx(vars(truth), abs=1e-6)

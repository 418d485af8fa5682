"""Estimate per-station temperature trends and a network-wide annual temperature series."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, pandas_udf

from climaloom.functions.anomaly import TOLERANCE
from climaloom.functions.statistics import slope
from climaloom.operators.monthly import compute_monthly_means
from climaloom.plans.components import find_component_roots
from climaloom.plans.lineage import checkpoint
from climaloom.plans.linear import compute_gram_matrix


def fit_station_trends(
    anomalies: DataFrame, min_months: int = 9, min_years: int = 10
) -> DataFrame:
    """Fit least-squares (`trend`) and Theil-Sen (`robust_trend`) slopes in degrees per decade, with Kendall's S."""
    years = anomalies.groupBy("station_id", "year").agg(
        count("*").alias("n"), avg("anomaly").alias("anomaly")
    )
    stations = (
        years.where(col("n") >= min_months)
        .groupBy("station_id")
        .agg(
            expr("int(count(*)) AS n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (10 * slope("year", "anomaly")).alias("trend"),
            expr("sort_array(collect_list(struct(year, anomaly))) AS series"),
        )
        .where(col("n_years") >= min_years)
    )
    robust_stats = pandas_udf(_rank_statistics, "robust_trend double, kendall_s int")(
        "series.year", "series.anomaly"
    )
    return (
        stations.withColumn("robust", robust_stats)
        .select("*", "robust.*")
        .drop("series", "robust")
    )


def _rank_statistics(years: pd.Series, anomalies: pd.Series) -> pd.DataFrame:
    rows = []
    for year, anomaly in zip(years, anomalies, strict=True):
        earlier, later = np.triu_indices(len(year), 1)
        differences = anomaly[later] - anomaly[earlier]
        kendall_s = np.count_nonzero(differences >= TOLERANCE) - np.count_nonzero(
            differences <= -TOLERANCE
        )
        rows.append(
            (10 * np.median(differences / (year[later] - year[earlier])), kendall_s)
        )
    return pd.DataFrame(rows, columns=["robust_trend", "kendall_s"])


def fit_year_effects(lines: DataFrame) -> DataFrame:
    """Estimate each year's `temperature` by least squares, with a fixed effect per station and calendar month.

    No baseline is required, so short records are included. Demeaning within each group eliminates the many fixed
    effects and leaves one equation per year, or at most 9,000 for four-digit years.
    """
    window = Window.partitionBy("station_id", "month", "element")
    means = checkpoint(
        compute_monthly_means(lines, "TMAX").select(
            "station_id",
            "year",
            "month",
            "mean",
            (col("mean") - avg("mean").over(window)).alias("departure"),
            count("*").over(window).alias("group_size"),
        )
    )
    by_year = means.groupBy("year").agg(
        count("*").alias("n_months"),
        count_distinct("station_id").alias("n_stations"),
        F.sum("mean").alias("total"),
        F.sum("departure").alias("departure"),
    )
    years = by_year.toArrow().sort_by("year")
    memberships = means.groupBy("station_id", "month").agg(
        expr(
            "collect_list(struct(year AS label, 1 / sqrt(group_size) AS value)) AS entries"
        )
    )
    overlap = compute_gram_matrix(memberships, years["year"].to_numpy())
    effects = _solve_year_effects(
        overlap,
        *(years[name].to_numpy() for name in ("n_months", "total", "departure")),
    )
    result = years.select(["year", "n_months", "n_stations"]).append_column(
        "temperature", pa.array(effects)
    )
    return lines.sparkSession.createDataFrame(result)


def _solve_year_effects(
    overlap: np.ndarray, n_months: np.ndarray, total: np.ndarray, departure: np.ndarray
) -> np.ndarray:
    """Solve the normal equations for the year effects.

    They are identified only up to a constant per connected component of years, so the station-month fixed effects are
    constrained to sum to 0 over each component's observations.
    """
    normal_matrix = np.diag(n_months) - overlap
    roots = find_component_roots(len(n_months), *np.nonzero(overlap))
    effects = np.empty(len(n_months))
    for root in np.unique(roots):
        years = roots == root
        relative_effects = np.linalg.lstsq(
            normal_matrix[np.ix_(years, years)] + n_months.mean(), departure[years]
        )[0]
        effects[years] = (
            relative_effects
            + (total[years].sum() - n_months[years] @ relative_effects)
            / n_months[years].sum()
        )
    return effects

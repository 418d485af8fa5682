"""Spatial queries: comparisons between neighbouring stations and gridded anomaly fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.models import fields, homogenisation
from climaloom.operators import grids, neighbour_checks, neighbours
from climaloom.operators.monthly import compute_tmax_anomalies
from climaloom.sources.tables import read_lines, read_table


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 300 km."""
    return neighbours.find_nearest_neighbours(
        neighbours.get_located_stations(read_table(spark, data_dir, "stations"))
    )


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily maxima whose anomaly is an outlier relative to the nearest stations."""
    return neighbour_checks.find_daily_outliers(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the monthly anomalies of station pairs within 100 km of each other."""
    return neighbour_checks.compute_pair_correlations(
        *_load_anomalies_and_stations(spark, data_dir)
    )


def station_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month of each station's most likely change point relative to its neighbours."""
    return neighbour_checks.detect_change_points(
        *_load_anomalies_and_stations(spark, data_dir)
    )


def homogenised_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly mean temperatures adjusted for station relocations and instrument changes."""
    return homogenisation.homogenise(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def gridded_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly station anomalies onto a five-degree grid."""
    return grids.compute_cell_means(*_load_anomalies_and_stations(spark, data_dir))


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted annual anomaly of the whole network, with a five-year running mean."""
    return grids.compute_global_series(gridded_anomalies(spark, data_dir))


def zonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each decade's anomaly by latitude band, to compare polar and tropical warming rates."""
    return grids.compute_zonal_means(gridded_anomalies(spark, data_dir))


def interpolated_anomaly_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each decade's anomalies onto a one-degree grid."""
    return grids.interpolate_decade_map(*_load_anomalies_and_stations(spark, data_dir))


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extreme heat events that are connected in space and time, with their duration and extent."""
    return grids.find_heat_events(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def leading_anomaly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component (leading spatial pattern) of the monthly anomaly grid."""
    return fields.compute_first_principal_component(gridded_anomalies(spark, data_dir))


def infilled_anomaly_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly anomaly grid with standard errors, including cells with no reporting station."""
    return fields.infill_field(gridded_anomalies(spark, data_dir))


def _load_anomalies_and_stations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return compute_tmax_anomalies(read_lines(spark, data_dir)), read_table(
        spark, data_dir, "stations"
    )

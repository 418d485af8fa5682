"""Estimation queries: approximate aggregates, confidence intervals and fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.models import (
    baselines,
    flags,
    forecast,
    imputation,
    rainfall,
    trends,
    zones,
)
from climaloom.operators import coverage, uncertainty
from climaloom.operators.scoring import score_temperatures
from climaloom.sources.tables import read_lines, read_table


def approx_anomaly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each decade's temperature anomalies."""
    return uncertainty.estimate_anomaly_percentiles(
        score_temperatures(read_lines(spark, data_dir))
    )


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts by year, by decade and overall."""
    return coverage.compute_network_coverage(read_lines(spark, data_dir))


def heat_share_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95 percent confidence interval for each decade's heat share."""
    return uncertainty.heat_share_interval(
        score_temperatures(read_lines(spark, data_dir))
    )


def station_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single temperature series from all stations, including those with no data in the baseline period."""
    return trends.fit_year_effects(read_lines(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped monthly baseline that is robust to outliers."""
    return baselines.compute_sigma_clipped_baseline(read_lines(spark, data_dir))


def seasonal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth annual temperature cycle for each station."""
    return baselines.fit_seasonal_cycles(read_lines(spark, data_dir))


def normal_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict monthly temperature normals from coordinates and elevation."""
    return baselines.estimate_normals_from_location(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into six zones by their annual cycle of temperature and precipitation."""
    return zones.assign_climate_zones(read_lines(spark, data_dir))


def next_day_tmax_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day maximum temperature from 2020 onwards, training on earlier years."""
    return forecast.forecast_next_day(read_lines(spark, data_dir))


def quality_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each temperature from 2015 onwards is invalid, training on earlier quality flags."""
    return flags.predict_quality_flags(read_lines(spark, data_dir))


def missing_tmax_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily maxima, plus every 15th value, which is held out for validation."""
    return imputation.impute_tmax(read_lines(spark, data_dir))


def precipitation_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10-year and 100-year return levels for daily rainfall."""
    return rainfall.estimate_return_levels(read_lines(spark, data_dir))


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Standardized Precipitation Index (SPI) per station and month."""
    return rainfall.compute_spi(read_lines(spark, data_dir))

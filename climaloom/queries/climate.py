"""Additional climate queries: anomaly breakdowns, extremes, monthly series and precipitation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.jobs.bulletin import write_bulletin
from climaloom.models.analogues import find_climate_analogues
from climaloom.models.attribution import (
    count_detrended_extremes,
    heavy_rain_by_temperature,
)
from climaloom.models.trends import fit_station_trends
from climaloom.operators import (
    decades,
    extremes,
    indices,
    monthly,
    percentiles,
    precipitation,
    temp_precip,
)
from climaloom.operators.scoring import score_temperatures
from climaloom.sources.results import ResultStore
from climaloom.sources.tables import read_lines, read_table


def heat_cold_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare heat and cold anomalies by decade at country, continent and global level."""
    scored = score_temperatures(read_lines(spark, data_dir))
    return decades.aggregate_heat_cold_by_area(
        scored, read_table(spark, data_dir, "countries")
    )


def heat_cold_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the shift from cold to heat anomalies by season and by day versus night."""
    scored = score_temperatures(read_lines(spark, data_dir))
    return decades.aggregate_heat_cold_by_season(
        scored, read_table(spark, data_dir, "stations")
    )


def heat_dominance_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations with more heat than cold anomalies in each decade, weighting all stations equally."""
    return decades.compute_station_dominance(
        score_temperatures(read_lines(spark, data_dir))
    )


def baseline_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count temperature class changes when the baseline period moves from 1981-2010 to 1991-2020."""
    return decades.count_class_changes(read_lines(spark, data_dir))


def z_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a z-score histogram for each decade."""
    return decades.compute_z_score_histogram(
        score_temperatures(read_lines(spark, data_dir))
    )


def heat_cold_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heat waves and cold spells of three days or more."""
    return extremes.waves(read_lines(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest warm and cold anomalies per country and decade."""
    return extremes.largest_departures(read_lines(spark, data_dir))


def record_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new daily record highs and record lows by year."""
    return extremes.record_counts(read_lines(spark, data_dir))


def percentile_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize warm and cool days and nights beyond the baseline percentiles, per station and year."""
    return percentiles.percentile_exceedance(read_lines(spark, data_dir))


def anomaly_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day transition probabilities between anomaly classes, by decade."""
    return extremes.class_transitions(read_lines(spark, data_dir))


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frost days, summer days, diurnal temperature range and degree days per station and year."""
    return indices.annual_indices(read_lines(spark, data_dir))


def frost_free_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last spring frost, first autumn frost and growing season between them, per station and year."""
    return indices.compute_frost_free_seasons(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def monthly_station_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly mean temperatures with their normals and anomalies."""
    return monthly.monthly_anomalies(read_lines(spark, data_dir))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's warming per decade using least squares and robust regression."""
    return fit_station_trends(
        monthly.compute_tmax_anomalies(read_lines(spark, data_dir))
    )


def precipitation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wettest day, wettest five-day period and longest dry spell per station and year."""
    return precipitation.yearly_extremes(read_lines(spark, data_dir))


def precipitation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly precipitation with its baseline."""
    return precipitation.compute_monthly_departures(read_lines(spark, data_dir))


def hot_dry_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station-months that were both hot and dry, by decade, and measure the excess over chance."""
    return precipitation.count_hot_dry_months(read_lines(spark, data_dir))


def station_temp_precip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate temperature and precipitation across years, per station and calendar month."""
    return temp_precip.correlate_by_station_month(
        temp_precip.station_months(read_lines(spark, data_dir))
    )


def monthly_bulletin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the history with the report feed and rank each country's new months against all earlier years."""
    reports, countries = (
        read_table(spark, data_dir, name) for name in ("daily_reports", "countries")
    )
    return write_bulletin(
        read_lines(spark, data_dir), reports, countries, ResultStore.scratch(spark)
    )


def warming_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much warming has raised the probability of extreme heat and lowered that of extreme cold."""
    return count_detrended_extremes(read_lines(spark, data_dir))


def climate_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five locations whose 1981-2010 climate best matches each station's current climate."""
    return find_climate_analogues(
        read_lines(spark, data_dir), read_table(spark, data_dir, "stations")
    )


def heavy_rain_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's percentage increase in heavy daily rainfall per degree of daily temperature."""
    return heavy_rain_by_temperature(read_lines(spark, data_dir))

"""Core analysis queries: baseline, anomaly scores, decade summaries, and the jobs that write and report them."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.jobs.analyse import (
    FIRST_RECENT_YEAR,
    AnalysisSettings,
    analyse_files,
    analyse_lines,
)
from climaloom.jobs.chain import ArchiveToReportPipeline
from climaloom.jobs.database import load_database
from climaloom.jobs.publish import publish_lines
from climaloom.jobs.report import build_report
from climaloom.operators import baseline, decades, report, scoring, temp_precip
from climaloom.operators.sampling import SAMPLE_FRACTION, SEED, sample_lines
from climaloom.plans.lineage import create_scratch_folder
from climaloom.sources.archives import write_archives
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import FILE_PATTERN, write_station_files
from climaloom.sources.tables import read_lines, read_table


def calendar_day_baseline(
    spark: SparkSession, data_dir: str, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Write the mean and standard deviation over `period` per station, calendar day and element."""
    baseline_df = baseline.calendar_days(read_lines(spark, data_dir), period)
    return ResultStore.scratch(spark).overwrite(
        "baseline", baseline_df.drop("n_observations")
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation with its anomaly, z-score and anomaly class."""
    return scoring.to_anomaly_table(
        scoring.score_observations(read_lines(spark, data_dir))
    )


def recent_anomalies(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_RECENT_YEAR
) -> DataFrame:
    """Write the scored observations from `first_year` onwards."""
    return ResultStore.scratch(spark).overwrite(
        "recent_anomalies",
        anomaly_scores(spark, data_dir).filter(f"year >= {first_year:d}"),
    )


def anomalies_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write observation counts by decade and anomaly class."""
    return ResultStore.scratch(spark).overwrite(
        "anomalies_by_decade", _load_class_counts(spark, data_dir)
    )


def heat_cold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count and mean magnitude of heat and cold anomalies by decade."""
    return ResultStore.scratch(spark).overwrite(
        "heat_cold_comparison", _load_heat_cold_comparison(spark, data_dir)
    )


def decade_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each decade's observations in each anomaly class."""
    return report.with_percentage(_load_class_counts(spark, data_dir))


def decade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the class counts to one row per decade and one column per class."""
    return report.pivot_classes(_load_class_counts(spark, data_dir))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change in the heat-to-cold ratio from the first decade to the last."""
    return report.compute_headline_figures(_load_heat_cold_comparison(spark, data_dir))


def unscored_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations that default to the normal class because they can't be scored, by decade and reason."""
    return decades.count_scoring_outcomes(
        scoring.score_observations(read_lines(spark, data_dir))
    )


def sampling_error(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Measure the error in each decade's class shares when the lines and baseline come from a sample."""
    lines = read_lines(spark, data_dir)
    scored_sample = scoring.score_temperatures(sample_lines(lines, fraction))
    return decades.compare_sample_to_population(
        scored_sample, scoring.score_temperatures(lines)
    )


def temp_precip_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean maximum temperature and total precipitation per station and month."""
    return temp_precip.station_months(read_lines(spark, data_dir))


def temp_precip_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each year's mean maximum temperature and total precipitation."""
    yearly_summary = temp_precip.summarize_by_year(temp_precip_monthly(spark, data_dir))
    return ResultStore.scratch(spark).overwrite("temp_precip_yearly", yearly_summary)


def temp_precip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide correlation of monthly temperature and precipitation, with its significance."""
    return temp_precip.compute_network_correlation(temp_precip_monthly(spark, data_dir))


def climate_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lines as station files, run the main job on them and return row counts per stage and table."""
    folder = create_scratch_folder(spark)
    write_station_files(
        read_table(spark, data_dir, "station_lines"), f"{folder}/daily", ["line_id"]
    )
    return _create_counts_table(
        spark,
        "name",
        analyse_files(spark, f"{folder}/daily/{FILE_PATTERN}", f"{folder}/results"),
    )


def sampled_analysis_job(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Run the main job on a sample of the lines (13 percent by default) and return counts by decade and class."""
    store = ResultStore.scratch(spark)
    analyse_lines(
        read_lines(spark, data_dir),
        store,
        AnalysisSettings(sample_fraction=fraction, seed=seed),
    )
    return store.read("anomalies_by_decade")


def results_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the report's three input tables and return their row counts."""
    return _create_counts_table(
        spark,
        "collection",
        publish_lines(read_lines(spark, data_dir), ResultStore.scratch(spark)),
    )


def climate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results, build the report from them and return its decade summary."""
    published_store = ResultStore.scratch(spark)
    report_store = ResultStore.scratch(spark)
    publish_lines(read_lines(spark, data_dir), published_store)
    build_report(published_store, report_store)
    return report_store.read("decade_summary")


def archive_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on archive files and return the published heat/cold comparison for non-null decades."""
    folder = create_scratch_folder(spark)
    write_archives(
        read_table(spark, data_dir, "station_archives"), f"{folder}/archives"
    )
    pipeline = ArchiveToReportPipeline(spark, f"{folder}/archives", f"{folder}/output")
    pipeline.run()
    return pipeline.published.read("heat_cold_comparison").filter("decade IS NOT NULL")


def archive_to_database_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archive files into four collections of JSON documents and return a profile of every field."""
    folder = create_scratch_folder(spark)
    write_archives(
        read_table(spark, data_dir, "station_archives"), f"{folder}/archives"
    )
    return load_database(
        spark, f"{folder}/archives", f"{folder}/daily", f"{folder}/collections"
    )


def _load_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.compute_class_counts(
        decades.compute_class_totals(
            scoring.score_observations(read_lines(spark, data_dir))
        )
    )


def _load_heat_cold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return decades.compare_heat_and_cold(
        decades.compute_class_totals(
            scoring.score_temperatures(read_lines(spark, data_dir))
        )
    )


def _create_counts_table(
    spark: SparkSession, label: str, counts: Mapping[str, int]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({label: list(counts), "row_count": list(counts.values())})
    )

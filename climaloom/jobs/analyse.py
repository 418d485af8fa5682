"""Main analysis job: compute the baseline and anomaly scores from station lines and write the results."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import ELEMENTS, LINE_KEY, MISSING
from climaloom.operators.baseline import compute_normals
from climaloom.operators.decades import (
    compute_class_counts,
    compute_class_totals,
    compare_heat_and_cold,
)
from climaloom.operators.lines import filter_elements, with_values
from climaloom.operators.sampling import SEED, sample_lines
from climaloom.operators.scoring import to_anomaly_table, score_against_baseline
from climaloom.operators.temp_precip import (
    compute_network_correlation,
    station_months,
    summarize_by_year,
)
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import checkpoint, write_scratch_table
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import read_station_files

log = logging.getLogger(__name__)

FIRST_RECENT_YEAR = 2020

RESULT_TABLES = (
    "anomalies_by_decade",
    "heat_cold_comparison",
    "temp_precip_yearly",
    "recent_anomalies",
)

# Summary tables to preview in the log: table name -> (key columns, row limit).
_PREVIEWS = {
    "anomalies_by_decade": (("decade", "anomaly_type"), 50),
    "heat_cold_comparison": (("decade",), 20),
    "temp_precip_yearly": (("year",), 20),
}


@dataclass(frozen=True)
class AnalysisSettings:
    """Analysis configuration. If `sample_fraction` is set, all results, including the baseline, use sampled lines."""

    baseline_period: Period = BASELINE_PERIOD
    first_recent_year: int = FIRST_RECENT_YEAR
    sample_fraction: float | None = None
    seed: int = SEED


DEFAULT_SETTINGS = AnalysisSettings()


def analyse_files(
    spark: SparkSession,
    input_pattern: str,
    output_location: str,
    data_format: str = "parquet",
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    options: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Run `analyse_lines` on the station files that match a glob pattern such as `folder/*.dly`."""
    store = ResultStore(spark, output_location, data_format, options)
    return analyse_lines(read_station_files(spark, input_pattern), store, settings)


def analyse_lines(
    lines: DataFrame, store: ResultStore, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> dict[str, int]:
    """Overwrite the four result tables and the correlation table, and return row counts per stage and table.

    The text is read and decoded once into a compact scratch table, and all results share one baseline.
    """
    spark = lines.sparkSession
    if settings.sample_fraction is not None:
        lines = sample_lines(lines, settings.sample_fraction, settings.seed)
    lines, input_counts = materialize_decoded_lines(lines, settings.first_recent_year)

    (n_baseline, n_anomalies), _ = run_concurrently(
        spark,
        lambda: _store_anomalies(lines, store, settings),
        lambda: _store_temp_precip(lines, store),
    )
    counts = {
        **input_counts,
        "baseline": n_baseline,
        "anomalies": n_anomalies,
        **store.row_counts(RESULT_TABLES),
    }
    for name, count in counts.items():
        log.info("%s: %d rows", name, count)
    if log.isEnabledFor(logging.INFO):
        _log_previews(store)
    return counts


def materialize_decoded_lines(
    lines: DataFrame, first_recent_year: int = FIRST_RECENT_YEAR
) -> tuple[DataFrame, dict[str, int]]:
    """Decode the analysed elements into a scratch table and return it with the `lines` and `observations` counts.

    The counts are collected during the write. The table is partitioned by `element` and `is_recent` so that
    downstream queries can prune partitions.
    """
    line_metrics = Observation()
    value_metrics = Observation()
    raw_lines = lines.select(*LINE_KEY, "line_text").observe(
        line_metrics, F.count("*").alias("lines")
    )
    n_values = expr(
        f"coalesce(sum(size(filter(values, value -> value != {MISSING}))), 0) AS observations"
    )
    decoded = (
        with_values(filter_elements(raw_lines, *ELEMENTS))
        .select(*LINE_KEY, "values")
        .observe(value_metrics, n_values)
    )
    is_recent = expr(f"IF(year >= {first_recent_year:d}, 1, 0)")
    materialized = write_scratch_table(
        decoded.withColumn("is_recent", is_recent), "element", "is_recent"
    )
    return materialized, {**line_metrics.get, **value_metrics.get}


def _store_anomalies(
    lines: DataFrame, store: ResultStore, settings: AnalysisSettings
) -> tuple[int, int]:
    baseline = checkpoint(compute_normals(lines, settings.baseline_period, ELEMENTS))
    recent_scores = score_against_baseline(lines.filter("is_recent = 1"), baseline)

    def write_decade_summaries() -> int:
        totals = checkpoint(
            compute_class_totals(score_against_baseline(lines, baseline))
        )
        store.overwrite_all(
            {
                "anomalies_by_decade": compute_class_counts(totals),
                "heat_cold_comparison": compare_heat_and_cold(totals),
            }
        )
        return totals.selectExpr("coalesce(sum(count), 0)").first()[0]

    n_baseline, n_anomalies, _ = run_concurrently(
        store.spark,
        lambda: baseline.selectExpr(
            "coalesce(sum(size(array_compact(means))), 0)"
        ).first()[0],
        write_decade_summaries,
        lambda: store.overwrite("recent_anomalies", to_anomaly_table(recent_scores)),
    )
    return n_baseline, n_anomalies


def _store_temp_precip(lines: DataFrame, store: ResultStore) -> None:
    monthly = checkpoint(station_months(lines))
    store.overwrite_all(
        {
            "temp_precip_yearly": summarize_by_year(monthly),
            "temp_precip_correlation": compute_network_correlation(monthly),
        }
    )


def _log_previews(store: ResultStore) -> None:
    correlation = store.read("temp_precip_correlation").first()["correlation"]
    log.info("Correlation of temperature and precipitation: %s", correlation)
    for name, (key_cols, n_rows) in _PREVIEWS.items():
        log.info("%s\n%s", name, store.preview(name, key_cols, n_rows))

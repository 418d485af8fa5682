"""Publish computed results to the three tables that the report reads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.jobs.analyse import materialize_decoded_lines
from climaloom.operators.decades import (
    compute_class_counts,
    compute_class_totals,
    compare_heat_and_cold,
)
from climaloom.operators.report import with_percentage, with_ratio
from climaloom.operators.scoring import score_observations
from climaloom.operators.temp_precip import compute_network_correlation, station_months
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import checkpoint
from climaloom.sources.results import ResultStore

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (
    "anomalies_by_decade",
    "heat_cold_comparison",
    "temp_precip_correlation",
)


def publish(
    class_counts: DataFrame,
    heat_cold: DataFrame,
    correlation: DataFrame,
    store: ResultStore,
) -> dict[str, int]:
    """Overwrite the published tables, adding percentages and ratios, and return their row counts."""
    tables = (with_percentage(class_counts), with_ratio(heat_cold), correlation)
    store.overwrite_all(dict(zip(PUBLISHED_TABLES, tables, strict=True)))
    counts = store.row_counts(PUBLISHED_TABLES)
    log.info("Published %s", counts)
    return counts


def publish_analysis(analysis_store: ResultStore, store: ResultStore) -> dict[str, int]:
    """Publish the stored results of the analysis job."""
    if analysis_store.overlaps(store):
        raise ValueError(
            "The analysis results and the published tables share names, so they need separate locations"
        )
    return publish(*(analysis_store.read(name) for name in PUBLISHED_TABLES), store)


def publish_lines(
    lines: DataFrame, store: ResultStore, period: Period = BASELINE_PERIOD
) -> dict[str, int]:
    """Publish directly from station lines, scanning them once and computing only what the report needs."""
    lines, _ = materialize_decoded_lines(lines)
    totals, correlation = run_concurrently(
        store.spark,
        lambda: checkpoint(compute_class_totals(score_observations(lines, period))),
        lambda: checkpoint(compute_network_correlation(station_months(lines))),
    )
    return publish(
        compute_class_counts(totals), compare_heat_and_cold(totals), correlation, store
    )

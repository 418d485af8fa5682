"""Build the report using only the published tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from climaloom.operators.report import (
    pivot_classes,
    decade_summary,
    compute_headline_figures,
)
from climaloom.sources.results import ResultStore

log = logging.getLogger(__name__)

_MAX_DECADES_LOGGED = 50


def build_report(published_store: ResultStore, report_store: ResultStore) -> list[str]:
    """Write `decade_pivot`, `decade_summary`, `key_findings` and, if published, `correlation`; return their names."""
    heat_cold = published_store.read("heat_cold_comparison")
    tables = {
        "decade_pivot": _sort_by_decade(
            pivot_classes(published_store.read("anomalies_by_decade"))
        ),
        "decade_summary": _sort_by_decade(decade_summary(heat_cold)),
        "key_findings": compute_headline_figures(heat_cold),
    }
    if published_store.exists("temp_precip_correlation"):
        tables["correlation"] = published_store.read("temp_precip_correlation")
    report_store.overwrite_all(tables)
    if log.isEnabledFor(logging.INFO):
        for name, table in tables.items():
            log.info(
                "%s\n%s",
                name,
                report_store.preview(name, table.columns[:1], _MAX_DECADES_LOGGED),
            )
    return list(tables)


def _sort_by_decade(table: DataFrame) -> DataFrame:
    """Sort a table with one row per decade in a single partition, so it is written as one easy-to-open file."""
    return table.coalesce(1).sortWithinPartitions("decade")

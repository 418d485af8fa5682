"""Batch job that writes the monthly climate bulletin."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climaloom.operators.bulletin import aggregate_country_months, rank_new_months
from climaloom.sources.results import ResultStore


def write_bulletin(
    lines: DataFrame, reports: DataFrame, countries: DataFrame, store: ResultStore
) -> DataFrame:
    """Overwrite `country_months` (anomalies for all years) and `bulletin` (ranked new months); return `bulletin`."""
    country_months = store.overwrite(
        "country_months", aggregate_country_months(lines, reports)
    )
    return store.overwrite("bulletin", rank_new_months(country_months, countries))

"""Batch job that builds a curated daily dataset with an audit trail of every dropped observation."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from climaloom.functions.calendar import BASELINE_PERIOD, Period, decade
from climaloom.operators.curation import (
    CURATION_STATUSES,
    validate_lines,
    classify_observations,
    pack_site_lines,
)
from climaloom.operators.decades import heat_and_cold_counts
from climaloom.operators.scoring import score_observations
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import checkpoint, write_scratch_table
from climaloom.sources.results import ResultStore

log = logging.getLogger(__name__)


class ObservationCountMismatchError(RuntimeError):
    """Raised when the curated and dropped observation counts don't sum to the input count."""


def curate(
    lines: DataFrame,
    element_codes: DataFrame,
    store: ResultStore,
    period: Period = BASELINE_PERIOD,
) -> DataFrame:
    """Overwrite `curated_values`, `dropped_observations` and `curation_summary`, and return the summary.

    For each decade, the summary has the observation count per curation status, the site count, and the heat and cold
    counts before and after curation, which show whether a finding still holds on the cleaned data.
    """
    validated = validate_lines(lines, element_codes)
    classified = classify_observations(validated, element_codes)
    accepted = classified.filter("fate = 'kept'").select(
        "site", "date", "element", "value", "station_id"
    )
    store.overwrite_all(
        {
            "curated_values": accepted,
            "dropped_observations": classified.filter("fate != 'kept'").drop("site"),
        }
    )

    n_sites = count_distinct("station_id").alias("n_sites")
    raw_stats, curated_stats = run_concurrently(
        store.spark,
        lambda: _aggregate_by_decade(validated, period),
        lambda: _aggregate_by_decade(
            write_scratch_table(pack_site_lines(store.read("curated_values"))),
            period,
            n_sites,
        ),
    )
    (n_observations,) = raw_stats.selectExpr("coalesce(sum(n_values), 0)").first()
    counts = store.row_counts(["curated_values", "dropped_observations"])
    if sum(counts.values()) != n_observations:
        raise ObservationCountMismatchError(
            f"There are {n_observations} observations, but the tables hold {counts}"
        )
    log.info("Of %d observations: %s", n_observations, counts)

    status_flags = (
        expr(f"bigint(fate = '{status}') AS n_{status}")
        for status in CURATION_STATUSES
        if status != "kept"
    )
    partial_counts = (
        store.read("dropped_observations")
        .select(decade(), *status_flags)
        .unionByName(curated_stats.withColumnRenamed("n_values", "n_kept"), True)
        .unionByName(
            raw_stats.selectExpr(
                "decade", "heat_count AS raw_heat_count", "cold_count AS raw_cold_count"
            ),
            True,
        )
    )
    count_cols = [f"n_{suffix}" for suffix in (*CURATION_STATUSES, "sites")]
    count_cols += ["raw_heat_count", "raw_cold_count", "heat_count", "cold_count"]
    summary = partial_counts.groupBy("decade").agg(
        *(expr(f"coalesce(sum({col}), 0) AS {col}") for col in count_cols)
    )
    return store.overwrite("curation_summary", summary)


def _aggregate_by_decade(
    lines: DataFrame, period: Period, *extra_aggs: Column
) -> DataFrame:
    agg_exprs = count("*").alias("n_values"), *extra_aggs
    return checkpoint(
        score_observations(lines, period)
        .groupBy(decade())
        .agg(*agg_exprs, *heat_and_cold_counts())
    )

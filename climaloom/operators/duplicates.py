"""Detect duplicate stations: multiple station ids that refer to the same site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, count

from climaloom.functions.layout import MISSING, TEMPERATURES
from climaloom.operators.lines import filter_elements, with_normalized_values
from climaloom.plans.components import find_connected_components
from climaloom.plans.lineage import checkpoint
from climaloom.plans.shaping import prevent_inlining, join_summary


def find_duplicate_groups(
    lines: DataFrame, min_values: int = 20, min_distinct: int = 5
) -> DataFrame:
    """Group station ids that share a month of identical temperatures, directly or transitively.

    Sparse or nearly constant months are excluded because they could match by chance. Each id is linked only to the
    lowest id with the same month, so a month shared by n ids produces O(n) edges rather than O(n^2).
    """
    temperatures = filter_elements(lines, *TEMPERATURES).filter(
        "year IS NOT NULL AND month IS NOT NULL"
    )
    observed_values = prevent_inlining(array_remove("values", MISSING))
    months = with_normalized_values(temperatures).withColumn(
        "observed", observed_values
    )
    eligible = months.filter(
        f"size(observed) >= {min_values:d} AND size(array_distinct(observed)) >= {min_distinct:d}"
    )
    # Fingerprint each month with two 64-bit hashes: across 10^12 months, the chance of any collision is below 10^-14.
    hash_cols = ["high", "low"]
    fingerprints = checkpoint(
        eligible.selectExpr(
            "station_id",
            "xxhash64(year, month, element, values) AS high",
            "xxhash64(reverse(values), element, month, year) AS low",
        )
    )
    id_ranges = fingerprints.groupBy(*hash_cols).agg(
        F.min("station_id").alias("lowest"), F.max("station_id").alias("highest")
    )
    edges = join_summary(
        fingerprints, id_ranges.filter("lowest != highest"), hash_cols
    ).filter("station_id != lowest")
    members = find_connected_components(
        edges.selectExpr("station_id AS node", "lowest AS other").distinct()
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"]).selectExpr(
        "node AS station_id", "group_id", "group_size"
    )

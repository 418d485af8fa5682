"""Removal of lines that many different sites share, such as cookie notices and licence footers.

A line is what lies between line feeds. Lines are compared by a hash of their text without the spaces, tabs and
carriage returns around it; blank lines are never counted or removed. Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    split,
    when,
    xxhash64,
)

from climaloom.llm.columns import to_keyed_rows, row_key
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.shaping import join_summary, skew_safe_semi_join

_TRIM_CHARS = " \t\r"

# An estimate decides alone only if it is this many standard errors away from the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, min_sites: int = 10, site: str = "source", precision: int = 12
) -> DataFrame:
    """Take the lines found on `min_sites` or more sites out of every `text`, and add `n_removed`, their number.

    Every row stays, even if nothing is left of its text, and a null text stays null. Repeats within one site don't
    make a line boilerplate. A row without a site counts for none, but loses its boilerplate like any other.
    """
    return remove_lines(docs, find_boilerplate_lines(docs, min_sites, site, precision))


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = 10, site: str = "source", precision: int = 12
) -> DataFrame:
    """Rows (`line_hash`, `n_sites`, `is_exact`) for the lines found on at least `min_sites` sites.

    Each task keeps a HyperLogLog sketch of 2^`precision` registers per line, and the aggregation merges them, so even
    a line in every document costs one small row per task. Lines whose estimate is too near the threshold to trust
    have their sites counted exactly.
    """
    sightings = _lines(
        docs.select(col(site).cast("string").alias("site"), "text")
    ).filter("site IS NOT NULL")
    sightings = sightings.select("line_hash", xxhash64("site").alias("site"))
    margin = math.ceil(_STANDARD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites)

    sketches = sightings.groupBy("line_hash").agg(
        hll_sketch_agg("site", precision).alias("sites")
    )
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sites").alias("n_sites")
    )
    candidates = write_scratch_table(
        estimates.filter(col("n_sites") >= min_sites - margin)
    )
    is_certain = col("n_sites") > min_sites + margin

    doubtful = skew_safe_semi_join(
        sightings, candidates.filter(~is_certain), ["line_hash"]
    )
    counted = doubtful.groupBy("line_hash").agg(count_distinct("site").alias("n_sites"))
    confirmed = counted.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return write_scratch_table(
        confirmed.unionByName(
            candidates.filter(is_certain).withColumn("is_exact", lit(False))
        )
    )


def remove_lines(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Take out the lines whose `line_hash` is in `unwanted`, and add `n_removed`.

    Lines travel as hashes and come back as places, so a text is moved at most once and never put together from rows.
    """
    found = _lines(docs.select(row_key().alias("row_key"), "text")).join(
        unwanted, "line_hash", "left_semi"
    )
    places = found.groupBy("row_key").agg(collect_set("place").alias("places"))
    marked = join_summary(to_keyed_rows(docs), places, ["row_key"], "left").withColumn(
        "lines", split("row.text", "\n")
    )
    kept = expr(
        "transform(array_except(sequence(0, size(lines) - 1), places), place -> lines[place])"
    )
    text = when(col("places").isNull(), col("row.text")).otherwise(
        array_join(kept, "\n")
    )
    n_removed = coalesce(array_size("places"), lit(0)).cast("bigint")
    cleaned = col("row").withField("text", text).withField("n_removed", n_removed)
    return marked.select(inline(array(cleaned)))


def _lines(rows: DataFrame) -> DataFrame:
    """In place of `text`, a row for each line that isn't blank, with its `place` and `line_hash`."""
    others = rows.drop("text").columns
    lines = rows.select(*others, posexplode(split("text", "\n")).alias("place", "line"))
    content = btrim("line", lit(_TRIM_CHARS))
    return lines.filter(content != "").select(
        *others, "place", xxhash64(content).alias("line_hash")
    )

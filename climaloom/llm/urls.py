"""URL allowlists and blocklists, applied with Bloom filter cascade lookups instead of a join.

A rule is a host and a path prefix, and matches that host and all its subdomains. Each URL has only a few candidate
rules, which can be derived from the URL itself. Across the corpus, these candidates form the universe over which a
cascade is exact, so pages are classified within their partitions and are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    arrow_udf,
    bool_or,
    call_function,
    col,
    concat,
    explode,
    greatest,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from climaloom.llm.batches import lengths_to_offsets
from climaloom.llm.bloom import BloomCascade
from climaloom.llm.columns import sanitize_text
from climaloom.plans.lineage import write_scratch_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 10_000_000,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the longest matching `rule`, and that rule's `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased, and the path from
    there to a `?` or `#`. Both are empty if the URL is null or has no `://`. If no rule matches, `rule` is null and
    the verdict is `default`. Ties in rule length are broken in favour of the longer host.

    `rules` has a `host`, a `path` (null matches any) and a `verdict`. Block takes precedence if a rule has both
    verdicts. Rules without a host, with a path that doesn't start with a slash, or with another verdict are ignored.
    A list longer than `rules_per_pass` is applied in several passes to bound per-task memory.
    """
    prepared_rules = write_scratch_table(_prepare_rules(rules))
    host, path = (
        regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    no_match = lit(None).cast(
        "struct<length: int, host_length: int, rule: string, blocks: boolean>"
    )
    classified = pages.select(
        struct("*").alias("row"),
        _lower_ascii(host).alias("host"),
        path.alias("path"),
        no_match.alias("best"),
    )
    n_passes = math.ceil(prepared_rules.count() / rules_per_pass)
    for pass_idx in range(n_passes):
        rule_batch = prepared_rules.filter(
            pmod(xxhash64("rule"), lit(n_passes)) == pass_idx
        )
        classified = _apply_rules(
            write_scratch_table(classified) if pass_idx else classified, rule_batch
        )

    verdict = (
        when(col("best.blocks"), BLOCK)
        .when(~col("best.blocks"), ALLOW)
        .otherwise(default)
    )
    row = col("row").withField("host", col("host")).withField("path", col("path"))
    return classified.select(
        row.withField("rule", col("best.rule"))
        .withField("verdict", verdict)
        .alias("row")
    ).select("row.*")


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Validate and deduplicate rules into a `rule` key, the host's `n_labels`, `path_chars` and a `blocks` flag."""
    normalised = rules.select(
        _lower_ascii(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    valid_rules = normalised.filter(
        col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.groupBy(
        concat("host", "path").alias("rule"),
        size(split("host", r"\.")).alias("n_labels"),
        length("path").alias("path_chars"),
    ).agg(bool_or(col("verdict") == BLOCK).alias("blocks"))


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each row's `best` match if one of these rules matches and ranks higher."""
    candidates = _build_candidate_keys(rules)
    rule_filter = BloomCascade.of(
        rules.select("rule"), pages.select(explode(candidates).alias("rule"))
    )
    block_filter = BloomCascade.of(
        rules.filter("blocks").select("rule"), rules.select("rule")
    )

    @arrow_udf("array<struct<rule: string, blocks: boolean>>")
    def find_matching_rules(key_lists: pa.Array) -> pa.Array:
        keys = key_lists.flatten().to_numpy(zero_copy_only=False)
        match_idx = np.flatnonzero(rule_filter.contains(keys))
        fields = [
            pa.array(keys[match_idx], pa.string()),
            pa.array(block_filter.contains(keys[match_idx])),
        ]
        offsets = np.searchsorted(
            match_idx, lengths_to_offsets(pc.list_value_length(key_lists).to_numpy())
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["rule", "blocks"])
        )

    def add_sort_keys(match: Column) -> Column:
        rule = match["rule"]
        lengths = length(rule).alias("length"), length(
            substring_index(rule, "/", 1)
        ).alias("host_length")
        return struct(*lengths, rule.alias("rule"), match["blocks"].alias("blocks"))

    matched = pages.withColumn("matches", find_matching_rules(candidates))
    return matched.withColumn(
        "best", greatest("best", array_max(transform("matches", add_sort_keys)))
    ).drop("matches")


def _build_candidate_keys(rules: DataFrame) -> Column:
    """Build a row's candidate rule keys, one per distinct (host label count, path length) among the rules."""
    key_lengths = rules.select("n_labels", "path_chars").distinct().toArrow()
    n_labels, path_chars = (lit(column.to_numpy()) for column in key_lengths.columns)

    def build_key(labels: Column, chars: Column) -> Column:
        return concat(
            call_function("substring_index", col("host"), lit("."), -labels),
            left("path", chars),
        )

    return array_distinct(zip_with(n_labels, path_chars, build_key))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())

"""Cluster documents into near-duplicate classes.

Two documents match if the weighted Jaccard similarity of their bags of word shingles meets a threshold, and a class is
a connected component of the match graph. LSH banding of BagMinHash signatures generates the candidates, and every
match is verified against the full bags.

Buckets are never truncated or expanded into all pairs:

1. Identical bags are deduplicated into a single node.
2. Each node is compared only with the most central node that it shares a bucket with. This merges a large cluster of
   near duplicates with a linear number of comparisons.
3. Buckets that still contain multiple groups are resolved exactly by prefix filtering, which only pairs nodes from
   different groups that share one of their rarest shingles. This excludes documents that merely quote the same passage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from climaloom.llm.bag_minhash import ShingleBags, band_buckets
from climaloom.llm.batches import to_list_array, apply_text_udf
from climaloom.llm.columns import to_keyed_rows, row_key, with_struct_fields
from climaloom.plans.components import find_connected_components
from climaloom.plans.lineage import release_shuffles, write_scratch_table
from climaloom.plans.shaping import join_summary, skew_safe_semi_join

# Prevents floating-point rounding from dropping a pair that is exactly at the threshold.
_TOLERANCE = 1e-6

_PARITY_WORDS = range(8)

# A shingle in the prefixes of more nodes than this is salted across tasks. The value does not affect results.
_NODES_PER_PART = 10_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria, and the allowed LSH false negative rate for a pair exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    slots_per_band: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and miss_rate between 0 and 1"
            )

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.slots_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a bag that can match a bag of `size`, given `overlap` shared shingles."""
        return overlap * (1 + 1 / self.threshold) - size + _TOLERANCE

    def most_differences(self, size: Column) -> Column:
        """Return the maximum symmetric difference between a bag of `size` and a matching bag that is no larger."""
        return 2 * size * (1 - self.threshold) / (1 + self.threshold) + _TOLERANCE


def find_duplicate_classes(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return (`doc_id`, `class_id`, `class_size`, `is_duplicate`) for each row of `docs`.

    `class_id` is the lowest id in the class, and rows with any other id are flagged as duplicates. Case and punctuation
    are ignored. A text shorter than a shingle only matches texts with the same words, and a text without words only
    matches identical texts. Null and empty texts form one class.
    """
    members = _assign_classes(docs, settings)
    is_duplicate = ~col("doc_id").eqNullSafe(col("first.doc_id"))
    return join_summary(members, _summarise_classes(members), ["group"]).select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        is_duplicate.alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unmodified row per class: the one with the lowest id, with nulls ordered last."""
    canonical_keys = _summarise_classes(_assign_classes(docs, settings)).select(
        "first.row_key"
    )
    return _join_one_row_per_key(to_keyed_rows(docs), canonical_keys).select("row.*")


def _join_one_row_per_key(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate `rows` on `row_key` and join them to `keys`.

    Map-side deduplication eliminates hot keys, so the join can reuse that shuffle and the texts are shuffled only once.
    """
    return rows.dropDuplicates(["row_key"]).join(keys, "row_key")


def _summarise_classes(members: DataFrame) -> DataFrame:
    """Aggregate each `group` into its `class_size` and the `doc_id` and `row_key` of its `first` row."""
    first = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))
    return members.groupBy("group").agg(
        first.alias("first"), count("*").alias("class_size")
    )


def _assign_classes(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return (`doc_id`, `row_key`, `group`) for each row, where `group` identifies its class."""
    texts = docs.select("doc_id", row_key().alias("row_key"), "text")
    sketches = write_scratch_table(_compute_sketches(texts, settings))
    distinct = sketches.groupBy("bag_key").agg(
        F.min("row_key").alias("row_key"), F.first("buckets").alias("buckets")
    )
    nodes = write_scratch_table(
        distinct.withColumn("node", monotonically_increasing_id())
    )

    colliding = write_scratch_table(
        _with_centres(write_scratch_table(_find_colliding_nodes(nodes)))
    )
    bags = write_scratch_table(
        _build_shingle_bags(texts, nodes.join(colliding, "node", "left_semi"), settings)
    )
    release_shuffles(docs.sparkSession)
    groups = _find_roots(
        _verify_pairs(
            colliding.select("node", "other").filter("node != other"), bags, settings
        )
    )
    prefixes = write_scratch_table(
        _build_prefix_index(
            _find_unresolved_nodes(_assign_groups(colliding, groups)).join(
                bags, "node"
            ),
            settings,
        )
    )
    release_shuffles(docs.sparkSession)
    cross_group_edges = _verify_pairs(
        _find_candidate_pairs(prefixes, settings), bags, settings
    )
    components = find_connected_components(
        cross_group_edges.selectExpr("group AS node", "other_group AS other")
    )

    labelled = _assign_groups(nodes, groups).join(
        components.withColumnRenamed("node", "group"), "group", "left"
    )
    labels = labelled.selectExpr("bag_key", "coalesce(component, group) AS group")
    return write_scratch_table(
        sketches.join(labels, "bag_key").select("doc_id", "row_key", "group")
    )


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Replace `text` with the digest of its bag (`bag_key`) and the LSH `buckets` of its signature."""
    n_bands = settings.n_bands

    def sketch_chunk(chunk: pa.Array) -> dict:
        bags = ShingleBags.of(chunk, settings.shingle_words)
        buckets = band_buckets(
            bags.signatures(n_bands * settings.slots_per_band), n_bands
        )
        return {
            "bag_key": bags.digests(),
            "buckets": to_list_array(
                buckets.ravel(), np.arange(len(chunk) + 1) * n_bands
            ),
        }

    return with_struct_fields(
        texts, apply_text_udf(sketch_chunk, "bag_key binary, buckets array<bigint>")
    ).drop("text")


def _find_colliding_nodes(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with their shared `buckets` and the sum of bucket sizes as `centrality`."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return (
        join_summary(members, shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )


def _build_shingle_bags(
    texts: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return (`node`, `bag`) rows. Bags are larger than texts, so they are only stored for nodes to be compared."""

    def shingle_chunk(chunk: pa.Array) -> dict:
        bags = ShingleBags.of(chunk, settings.shingle_words)
        return {"bag": to_list_array(bags.occurrences(), bags.offsets)}

    node_texts = _join_one_row_per_key(texts, nodes).select("node", "text")
    return with_struct_fields(
        node_texts, apply_text_udf(shingle_chunk, "bag array<bigint>")
    ).drop("text")


def _with_centres(colliding: DataFrame) -> DataFrame:
    """Return each `node` with its `buckets` and the most central node across them as `other` (possibly itself)."""
    members = colliding.select("node", "centrality", explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("centre")
    )
    by_node = join_summary(members, centres, ["bucket"]).groupBy("node")
    return by_node.agg(
        collect_list("bucket").alias("buckets"), F.max("centre")["node"].alias("other")
    )


def _verify_pairs(
    pairs: DataFrame, bags: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose exact bag similarity meets the threshold."""
    joined = pairs.join(bags, "node").join(
        bags.selectExpr("node AS other", "bag AS other_bag"), "other"
    )
    overlap = F.size(array_intersect("bag", "other_bag"))
    return joined.filter(
        F.size("other_bag") <= settings.largest_partner(overlap, F.size("bag"))
    ).select(pairs.columns)


def _find_roots(edges: DataFrame) -> DataFrame:
    """Set `other` to each node's root by pointer jumping. Edges point to more central nodes, so they form a forest."""
    edges = write_scratch_table(edges.withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        jumps = edges.join(
            edges.selectExpr("node AS other", "other AS onward"), "other", "left"
        )
        edges = write_scratch_table(
            jumps.selectExpr(
                "node", "nvl(onward, other) AS other", "onward IS NOT NULL AS moved"
            )
        )
    return edges


def _assign_groups(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `group` column holding the id of each node's root."""
    with_roots = nodes.join(roots.selectExpr("node", "other AS group"), "node", "left")
    return with_roots.withColumn("group", coalesce("group", "node"))


def _find_unresolved_nodes(grouped_nodes: DataFrame) -> DataFrame:
    """Return (`node`, `group`) for nodes in multi-group buckets, skipping two-node buckets already compared."""
    members = grouped_nodes.select(
        "node", "other", "group", explode("buckets").alias("bucket")
    )
    was_compared = expr(
        "count(*) = 2 AND (min_by(other, node) = max(node) OR max_by(other, node) = min(node))"
    )
    buckets = members.groupBy("bucket").agg(
        (_has_multiple_groups() & ~was_compared).alias("is_open")
    )
    return (
        skew_safe_semi_join(members, buckets.filter("is_open"), ["bucket"])
        .select("node", "group")
        .distinct()
    )


def _has_multiple_groups() -> Column:
    return F.min("group") < F.max("group")


def _build_prefix_index(bags: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Index the prefix shingles on which each node can match another group (Xiao et al., "PPJoin", 2008).

    With shingles ordered from rare to common, the overlap of two bags is bounded by the length of each suffix starting
    at their first shared shingle. This gives each shingle a maximum matching bag size (`room`), which prunes most of
    them. `previous` is the preceding shingle in the bag.
    """
    shingles = bags.select(
        "node", "group", F.size("bag").alias("size"), explode("bag").alias("shingle")
    )
    stats = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), _has_multiple_groups().alias("is_shared")
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    ranked = join_summary(shingles, stats.filter("is_shared"), ["shingle"]).select(
        *shingles.columns,
        settings.largest_partner(row_number().over(suffix_window), col("size")).alias(
            "room"
        ),
        lead("shingle").over(suffix_window).alias("previous"),
    )
    return ranked.filter(col("room") >= col("size") * settings.threshold).join(
        _build_parity_bitmaps(shingles), "node"
    )


def _find_candidate_pairs(
    prefixes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return candidate (`node`, `other`) pairs with their groups, covering every cross-group match.

    The bag of `other` is no larger than that of `node`. A pair is skipped at a shingle if it also shares the previous
    one. Variants of a text that fall just below the threshold pass the size bounds but are pruned by the bitmap filter.
    """

    def can_match(and_mask: str, or_mask: str) -> Column:
        """Check if a match is possible with a bag whose parity has all `and_mask` bits and none outside `or_mask`."""
        bits = (
            f"bit_count(({and_mask}[{i}] & ~parity[{i}]) | (parity[{i}] & ~{or_mask}[{i}]))"
            for i in _PARITY_WORDS
        )
        return (
            expr(
                "other_size <= least(size, room) AND size <= other_room AND (other_size < size OR other < node)"
            )
            & expr("(previous = other_previous) IS NOT TRUE")
            & (expr(" + ".join(bits)) <= settings.most_differences(col("size")))
        )

    renamed_cols = (
        f"{name} AS other_{name}"
        for name in ("group", "size", "room", "previous", "parity")
    )
    smaller = prefixes.filter("room >= size").selectExpr(
        "shingle", "node AS other", *renamed_cols
    )
    # Filter on group-level aggregates before expanding to members, so within-group pairs are never generated.
    groups = smaller.groupBy("shingle", "other_group").agg(
        F.min("other").alias("other"),
        F.min("other_size").alias("other_size"),
        F.max("other_room").alias("other_room"),
        _single_value_or_null("other_previous").alias("other_previous"),
        array(*(bit_and(col("other_parity")[i]) for i in _PARITY_WORDS)).alias(
            "in_all"
        ),
        array(*(bit_or(col("other_parity")[i]) for i in _PARITY_WORDS)).alias("in_any"),
    )
    node_group_pairs = _salted_join_groups(prefixes, groups).filter(
        "group != other_group"
    )
    candidate_groups = node_group_pairs.filter(can_match("in_all", "in_any")).select(
        *prefixes.columns, "other_group"
    )
    pairs = candidate_groups.join(smaller, ["shingle", "other_group"]).filter(
        can_match("other_parity", "other_parity")
    )
    return pairs.select("node", "group", "other", "other_group").distinct()


def _salted_join_groups(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Join on `shingle`, salting the nodes of hot keys and replicating their groups for each salt value.

    Adaptive query execution would not split these keys, as they have few rows relative to the comparisons they cause.
    """
    salt_counts = prefixes.groupBy("shingle").agg(
        ceil(count("*") / _NODES_PER_PART).alias("n_parts")
    )
    hot_keys = write_scratch_table(salt_counts.filter("n_parts > 1"))
    n_salts = coalesce("n_parts", lit(1))
    salted = prefixes.join(hot_keys, "shingle", "left").withColumn(
        "part", pmod(xxhash64("node"), n_salts)
    )
    replicated = groups.join(hot_keys, "shingle", "left").withColumn(
        "part", explode(sequence(lit(0), n_salts - 1))
    )
    return join_summary(
        salted.drop("n_parts"), replicated.drop("n_parts"), ["shingle", "part"]
    )


def _single_value_or_null(name: str) -> Column:
    """Aggregate a column to its value if it is the same in all rows, otherwise null."""
    return when((count(name) == count("*")) & (F.min(name) == F.max(name)), F.min(name))


def _build_parity_bitmaps(shingles: DataFrame) -> DataFrame:
    """Build each node's `parity` bitmap, in which every shingle flips one bit (Sandes et al., "Bitmap Filter", 2017).

    The Hamming distance between two bitmaps is a lower bound on the number of shingles in which their bags differ.
    """
    word = f"pmod(shiftright(shingle, 6), {len(_PARITY_WORDS)})"
    bit = "shiftleft(1L, int(shingle & 63))"
    xor_exprs = (expr(f"bit_xor(IF({word} = {i}, {bit}, 0))") for i in _PARITY_WORDS)
    return shingles.groupBy("node").agg(array(*xor_exprs).alias("parity"))

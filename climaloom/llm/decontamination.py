"""Detect documents that leak benchmark items, even when parts of an item are reordered.

A seed is an n-gram of `min_match` words. The corpus is scanned once, and a Bloom filter of the benchmark's seeds
reduces each document to an excerpt: the spans that may also occur in an item. Excerpts are joined to items on seeds,
and each candidate pair is aligned by greedy string tiling. A document leaks an item if the tiles cover at least
`min_coverage` of the item's words.

Excerpts and items are both deduplicated by word sequence. Text that is widely quoted in the corpus or repeated in the
benchmark is therefore tiled once rather than once per pair of duplicates.

Boilerplate would cause a many-to-many join between all documents and items that contain it, so it is matched
separately. An item's boilerplate is called its passage. Excerpts are joined to the distinct passages on windows of
`long_match` words, and a passage's tiling is reused for all of its items that share no other seed with the excerpt.

Only the Bloom filter is sent to every task, and its size is bounded, so the benchmark can be as large as the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    flatten,
    get,
    isnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from climaloom.llm.batches import to_list_array, apply_text_udf
from climaloom.llm.bloom import BloomFilter
from climaloom.llm.columns import digest, to_keyed_rows, row_key, with_struct_fields
from climaloom.llm.tiling import greedy_tiles
from climaloom.llm.words import split_words
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.ordering import with_row_number
from climaloom.plans.shaping import (
    repartition_for_compute,
    join_summary,
    skew_safe_semi_join,
    skew_safe_anti_join,
)

_BITS_PER_SEED = 64
_GAP_TOKEN = np.uint64(0)
# Differs from the excerpt gap token so that gaps never match each other.
_PASSAGE_GAP_TOKEN = 1

# Seeds that occur more often than this in the benchmark are boilerplate, e.g. "which of the following".
_FREQUENT_SEED_THRESHOLD = 8


@dataclass(frozen=True)
class LeakCriteria:
    """Leak detection thresholds. Matching ignores case and punctuation; items shorter than `min_match` never leak.

    A single tile of at least `long_match` words is a leak regardless of coverage. This catches a paragraph copied from
    a long item, no matter how many items share it.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return (`doc_id`, `item_id`, `coverage`, `longest_tile`, `spans`) per distinct document and leaked item.

    `benchmark` must have `item_id` and `text` columns. `spans` lists the tiles in document order, each with its
    zero-based `start` and `end` code point offsets in the document and `item_word`, its first word's index in the item.
    """
    search = _LeakSearch.of(docs, benchmark, criteria)
    suspects = search.excerpts.where("is_suspect").dropDuplicates(["row_key"])
    leaks = search.all_leaks().drop("item_id")
    pairs = suspects.join(leaks, "excerpt_key").join(
        search.items.select("item_key", "item_id"), "item_key"
    )
    return pairs.selectExpr(
        "doc_id",
        "item_id",
        "coverage",
        "longest_tile",
        """sort_array(transform(tiles, tile -> named_struct(
            'start', starts[tile.in_excerpt], 'end', ends[tile.in_excerpt + tile.n_words - 1], 'item_word', tile.in_item
        ))) AS spans""",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return (`doc_id`, `contaminated`, `n_items`, `item_id`, `coverage`) for each row of `docs`.

    `item_id` and `coverage` describe the leaked item with the highest coverage, with ties broken by lowest id. Both are
    null for clean documents. A document is always clean if it has no words or the benchmark is empty.
    """
    search = _LeakSearch.of(docs, benchmark, criteria)
    leak_summary = (
        search.grouped_leaks()
        .groupBy("excerpt_key")
        .agg(
            F.sum("n_copies").alias("n_items"),
            min_by(
                "item_id", struct(-col("coverage"), isnull("item_id"), "item_id")
            ).alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    scored = join_summary(
        search.excerpts.where("is_suspect"), leak_summary, ["excerpt_key"], "left"
    )
    return scored.unionByName(
        search.excerpts.where("NOT is_suspect"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged."""
    search = _LeakSearch.of(docs, benchmark, criteria)
    contaminated = skew_safe_semi_join(
        search.excerpts.where("is_suspect"), search.leaking_excerpts(), ["excerpt_key"]
    )
    contaminated_keys = write_scratch_table(contaminated.select("row_key").distinct())
    return (
        to_keyed_rows(docs)
        .join(contaminated_keys, "row_key", "left_anti")
        .select("row.*")
    )


@dataclass(frozen=True)
class _LeakSearch:
    """Intermediate results of a leak search.

    `excerpts` has one row per input row, and `suspects` holds the distinct excerpts with a Bloom filter hit. `items`
    holds the distinct benchmark items, and `sharers` holds those with a boilerplate passage.

    `own_leaks` holds the (`excerpt_key`, `item_key`) leaks found by the seed join; all other leaks fall entirely within
    a passage. Each leak row represents `n_copies` duplicate items and carries their lowest `item_id`.
    """

    leak: LeakCriteria
    excerpts: DataFrame
    suspects: DataFrame
    items: DataFrame
    sharers: DataFrame
    own_leaks: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria
    ) -> _LeakSearch:
        items = write_scratch_table(_prepare_items(benchmark, criteria.min_match))
        unique_items = items.groupBy("item_key").agg(
            F.min("item_id").alias("item_id"),
            count("*").alias("n_copies"),
            *(first(name).alias(name) for name in ("item_words", "seeds")),
        )
        unique_items = write_scratch_table(unique_items)
        bloom = BloomFilter.of(unique_items.select(explode("seeds")), _BITS_PER_SEED)
        excerpts = write_scratch_table(
            _extract_excerpts(docs, bloom, criteria.min_match)
        )
        suspects = (
            excerpts.where("is_suspect")
            .select("excerpt_key", "seeds", "words")
            .dropDuplicates(["excerpt_key"])
        )

        item_seeds = write_scratch_table(
            _exclude_frequent_seeds(unique_items, criteria)
        )
        pairs = _find_candidate_pairs(suspects, item_seeds, criteria)
        candidates = pairs.join(suspects.drop("seeds"), "excerpt_key").join(
            unique_items.drop("seeds"), "item_key"
        )
        is_leak = (col("coverage") >= criteria.min_coverage) | (
            col("longest_tile") >= criteria.long_match
        )
        seed_leaks = write_scratch_table(
            _with_coverage(_compute_tiles(candidates, criteria.min_match)).where(
                is_leak
            )
        )
        return cls(
            criteria,
            excerpts,
            suspects.drop("seeds"),
            items,
            _extract_shared_passages(unique_items, item_seeds, criteria),
            seed_leaks,
        )

    def leaking_excerpts(self) -> DataFrame:
        """Return the `excerpt_key` of every leak. Any passage window match is a leak, so it needs no pair or tiling."""
        excerpt_windows = _hash_windows(
            self.suspects, "excerpt_key", "words", self.leak
        )
        passage_windows = (
            _hash_windows(self._passages(), "passage_key", "item_words", self.leak)
            .select("window")
            .distinct()
        )
        return (
            skew_safe_semi_join(excerpt_windows, passage_windows, ["window"])
            .select("excerpt_key")
            .union(self.own_leaks.select("excerpt_key"))
        )

    def all_leaks(self) -> DataFrame:
        """Return one row per excerpt and distinct leaked item."""
        pairs = self._quotes().join(self.sharers.drop("item_words"), "passage_key")
        passage_leaks = skew_safe_anti_join(
            pairs, self.own_leaks, ["excerpt_key", "item_key"]
        )
        tiles = transform(
            "tiles",
            lambda tile: tile.withField("in_item", get("places", tile["in_item"])),
        )
        return self.own_leaks.unionByName(
            _with_coverage(passage_leaks)
            .withColumn("tiles", tiles)
            .drop("passage_key", "places")
        )

    def grouped_leaks(self) -> DataFrame:
        """Return (`excerpt_key`, `n_copies`, `item_id`, `coverage`), counting each leaked item once per excerpt.

        Items leaked only through the same passage are aggregated into one row. Their tiles are identical, so the row
        reports the shortest item, which has the highest coverage.
        """
        passage_items = self.sharers.drop("item_words", "places").withColumn(
            "lacks_id", isnull("item_id")
        )
        ranked = with_row_number(
            passage_items,
            ["passage_key"],
            ["n_words", "lacks_id", "item_id", "item_key"],
            "rank",
        )
        totals = ranked.groupBy("passage_key").agg(F.sum("n_copies").alias("n_members"))
        already_counted = (
            self.own_leaks.join(
                ranked.select("item_key", "passage_key", "rank"), "item_key"
            )
            .groupBy("excerpt_key", "passage_key")
            .agg(
                F.sum("n_copies").alias("n_taken"), collect_list("rank").alias("ranks")
            )
        )
        passage_matches = join_summary(self._quotes(), totals, ["passage_key"])
        passage_leaks = passage_matches.join(
            already_counted, ["excerpt_key", "passage_key"], "left"
        ).selectExpr(
            "excerpt_key",
            "passage_key",
            "n_tiled",
            "n_members - coalesce(n_taken, 0) AS n_copies",
            "coalesce(array_min(array_except(sequence(1L, array_size(ranks) + 1), ranks)), 1) AS rank",
        )
        shortest_items = _with_coverage(
            join_summary(
                passage_leaks, ranked.drop("n_copies"), ["passage_key", "rank"]
            )
        )
        columns = ["excerpt_key", "n_copies", "item_id", "coverage"]
        return self.own_leaks.select(columns).union(shortest_items.select(columns))

    def _passages(self) -> DataFrame:
        return self.sharers.select("passage_key", "item_words").dropDuplicates(
            ["passage_key"]
        )

    def _quotes(self) -> DataFrame:
        """Compute tiles for each (`excerpt_key`, `passage_key`) pair that shares a window."""
        passages = self._passages()
        excerpt_windows = _hash_windows(
            self.suspects, "excerpt_key", "words", self.leak
        )
        passage_windows = _hash_windows(
            passages, "passage_key", "item_words", self.leak
        )
        pairs = (
            join_summary(excerpt_windows, passage_windows, ["window"])
            .select("excerpt_key", "passage_key")
            .distinct()
        )
        candidates = join_summary(pairs, passages, ["passage_key"]).join(
            self.suspects, "excerpt_key"
        )
        return _compute_tiles(
            repartition_for_compute(candidates, "excerpt_key", "passage_key"),
            self.leak.min_match,
        )


def _prepare_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Tokenize each distinct item into ordered `item_words` and `seeds`, and hash its words into `item_key`."""

    def tokenize(texts: pa.Array) -> dict:
        words = split_words(texts)
        seed_starts, seeds = words.ngrams(min_match)
        return {
            "item_words": to_list_array(words.hashes, words.offsets),
            "seeds": to_list_array(seeds, np.searchsorted(seed_starts, words.offsets)),
        }

    texts = benchmark.select("item_id", "text").distinct()
    items = with_struct_fields(
        texts, apply_text_udf(tokenize, "item_words array<bigint>, seeds array<bigint>")
    ).drop("text")
    return items.withColumn("item_key", digest(col("item_words")))


def _extract_excerpts(docs: DataFrame, bloom: BloomFilter, min_match: int) -> DataFrame:
    """Extract each row's `seeds` that pass the Bloom filter, plus the covered `words` and their `starts` and `ends`.

    Tiles consist only of such seeds, so tiling the excerpt is equivalent to tiling the full text. `is_suspect` marks
    rows with at least one such seed, and rows with identical `words` share an `excerpt_key`.
    """

    def extract_chunk_excerpts(texts: pa.Array) -> dict:
        words = split_words(texts)
        seed_starts, seeds = words.ngrams(min_match)
        is_hit = bloom.admits(seeds)
        covered = (seed_starts[is_hit, None] + np.arange(min_match)).ravel()
        # Keep the word after each span as a gap token that never matches.
        indices = np.union1d(
            covered, np.minimum(seed_starts[is_hit] + min_match, len(words.hashes) - 1)
        )
        offsets = np.searchsorted(indices, words.offsets)
        return {
            "seeds": to_list_array(
                seeds[is_hit], np.searchsorted(seed_starts[is_hit], words.offsets)
            ),
            "words": to_list_array(
                np.where(np.isin(indices, covered), words.hashes[indices], _GAP_TOKEN),
                offsets,
            ),
            "starts": to_list_array(words.starts[indices], offsets),
            "ends": to_list_array(words.ends[indices], offsets),
        }

    schema = "seeds array<bigint>, words array<bigint>, starts array<bigint>, ends array<bigint>"
    texts = docs.select(row_key().alias("row_key"), "doc_id", "text")
    excerpts = with_struct_fields(
        texts, apply_text_udf(extract_chunk_excerpts, schema)
    ).drop("text")
    return excerpts.withColumns(
        {"is_suspect": size("seeds") > 0, "excerpt_key": digest(col("words"))}
    )


def _exclude_frequent_seeds(items: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Return (`item_key`, `n_words`, `seeds`, `granted`): the seeds to join on and word positions assumed to match.

    An item's frequent seeds are excluded and the positions they cover go in `granted`, unless those positions alone
    reach `min_coverage`.
    """
    seeds = items.selectExpr(
        "item_key", "size(item_words) AS n_words", "posexplode(seeds) AS (place, seed)"
    )
    is_frequent = col("count") > _FREQUENT_SEED_THRESHOLD
    covered = sequence("place", col("place") + criteria.min_match - 1)
    item_seeds = (
        join_summary(seeds, seeds.groupBy("seed").count(), ["seed"])
        .groupBy("item_key", "n_words")
        .agg(
            collect_list("seed").alias("all_seeds"),
            collect_list(when(~is_frequent, col("seed"))).alias("own_seeds"),
            sort_array(
                array_distinct(flatten(collect_list(when(is_frequent, covered))))
            ).alias("stock_places"),
        )
    )
    needs_rare_seeds = size("stock_places") / col("n_words") < criteria.min_coverage
    return item_seeds.select(
        "item_key",
        "n_words",
        when(needs_rare_seeds, col("own_seeds"))
        .otherwise(col("all_seeds"))
        .alias("seeds"),
        when(needs_rare_seeds, col("stock_places")).otherwise(array()).alias("granted"),
    )


def _extract_shared_passages(
    items: DataFrame, item_seeds: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Select items with at least `long_match` positions in `granted` and reduce their `item_words` to that passage.

    A gap token follows each span. `places` maps passage positions back to item positions, and identical passages share
    a `passage_key`.
    """
    eligible_items = item_seeds.where(size("granted") >= criteria.long_match).drop(
        "seeds"
    )
    positions_sql = "flatten(transform(granted, (at, i) -> if(get(granted, i + 1) = at + 1, array(at), array(at, -1))))"
    words = transform(
        "places", lambda pos: coalesce(get("item_words", pos), lit(_PASSAGE_GAP_TOKEN))
    )
    return (
        eligible_items.join(items.drop("seeds"), "item_key")
        .withColumn("places", expr(positions_sql))
        .withColumn("item_words", words)
        .withColumn("passage_key", digest(col("item_words")))
        .drop("granted")
    )


def _hash_windows(
    df: DataFrame, key: str, words: str, criteria: LeakCriteria
) -> DataFrame:
    """Return distinct (`key`, `window`) rows, hashing each gap-free window of `words` that would be a long match."""
    length = max(criteria.long_match, criteria.min_match)

    def hash_window(start: Column) -> Column:
        window = F.slice(words, start, length)
        return when(
            ~arrays_overlap(window, lit([int(_GAP_TOKEN), _PASSAGE_GAP_TOKEN])),
            digest(window),
        )

    windows = array_compact(
        transform(sequence(lit(1), size(words) - length + 1), hash_window)
    )
    return (
        df.where(size(words) >= length)
        .select(key, explode(windows).alias("window"))
        .distinct()
    )


def _find_candidate_pairs(
    suspects: DataFrame, item_seeds: DataFrame, criteria: LeakCriteria
) -> DataFrame:
    """Return (`excerpt_key`, `item_key`, `n_words`) for pairs whose shared seeds and `granted` words may be a leak."""
    index = item_seeds.selectExpr(
        "item_key", "n_words", "size(granted) AS n_granted", "seeds"
    )
    index = index.withColumn("seed", explode("seeds")).drop("seeds")
    excerpt_seeds = suspects.select(
        "excerpt_key", explode(array_distinct("seeds")).alias("seed")
    )
    match_counts = (
        excerpt_seeds.join(index, "seed")
        .groupBy("excerpt_key", "item_key", "n_words", "n_granted")
        .count()
    )
    max_matched = col("n_granted") + col("count") * criteria.min_match
    may_leak = (max_matched / col("n_words") >= criteria.min_coverage) | (
        max_matched >= criteria.long_match
    )
    return match_counts.where(may_leak).select("excerpt_key", "item_key", "n_words")


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    """Replace each pair's word arrays with its `tiles`, `n_tiled` (the number of words covered) and `longest_tile`."""
    tiles_type = DataType.fromDDL(
        "array<struct<in_item: int, in_excerpt: int, n_words: int>>"
    )
    arrow_type = to_arrow_type(tiles_type)

    def iter_hashes(list_array: pa.Array) -> Iterator[np.ndarray]:
        return (row.values.to_numpy().view(np.uint64) for row in list_array)

    @arrow_udf(tiles_type)
    def tile(items: pa.Array, excerpts: pa.Array) -> pa.Array:
        hash_pairs = zip(iter_hashes(items), iter_hashes(excerpts), strict=True)
        return pa.array(
            [greedy_tiles(item, excerpt, min_match) for item, excerpt in hash_pairs],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't duplicate it into downstream filters.
    return pairs.withColumn(
        "tiles", tile.asNondeterministic()("item_words", "words")
    ).selectExpr(
        *pairs.drop("item_words", "words").columns,
        "tiles",
        "aggregate(tiles, 0, (total, tile) -> total + tile.n_words) AS n_tiled",
        "array_max(tiles.n_words) AS longest_tile",
    )


def _with_coverage(tiled: DataFrame) -> DataFrame:
    return tiled.withColumn("coverage", col("n_tiled") / col("n_words"))

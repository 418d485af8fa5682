"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023).

Two bag-of-n-grams models are fitted, one on the target corpus and one on the raw corpus. A document's weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement, in proportion to their weights.

Case and punctuation are preserved because they are strong signals of low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, log, shiftrightunsigned, xxhash64

from climaloom.llm.batches import iter_chunks, apply_text_udf
from climaloom.llm.columns import sanitize_text, with_struct_fields
from climaloom.llm.words import split_words
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.ordering import with_row_number


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios for each hash bucket of word unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        n_buckets: int = 2**17,
        smoothing: float = 5.0,
    ) -> ImportanceModel:
        """Fit on all texts in both DataFrames. Counts are aggregated per task, so only bucket totals are shuffled.

        The raw counts are scaled to the size of the target, then `smoothing` is added to every bucket of both. A small
        target therefore gives ratios near 1 for sparse buckets, and an empty target gives a uniform sample.
        """
        target_counts = _count_buckets(target, n_buckets)
        raw_counts = _count_buckets(raw, n_buckets)
        target_model = target_counts + smoothing
        raw_model = (
            raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1)) + smoothing
        )
        return cls(
            np.log(target_model / target_model.sum())
            - np.log(raw_model / raw_model.sum())
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Add `log_weight` and `quality`, the mean log weight per n-gram, which does not grow with text length.

        Positive values mean a text is closer to the target than to the raw corpus. Both are 0 for a text without words.
        """

        def score_chunk(texts: pa.Array) -> dict:
            text_indices, buckets = _hash_features(texts, len(self.log_ratios))
            log_weight = np.bincount(
                text_indices, self.log_ratios[buckets], len(texts)
            ).astype(float)
            n_features = np.bincount(text_indices, minlength=len(texts))
            return {
                "log_weight": log_weight,
                "quality": log_weight / np.maximum(n_features, 1),
            }

        return with_struct_fields(
            docs, apply_text_udf(score_chunk, "log_weight double, quality double")
        )


def resample(scored_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return (`doc_id`, `log_weight`, `quality`, `draw`, `selected`) for every row, marking the top k as selected.

    `draw` is the sampling rank. The noise is a hash of the id and the seed, so the sample is deterministic across
    retries and partitionings. Ties go to the lower id, and duplicate rows get consecutive ranks. With fewer than k
    rows, all are selected.
    """
    sort_key = -(col("log_weight") + _gumbel_noise(seed))
    keyed = write_scratch_table(
        scored_docs.select("doc_id", "log_weight", "quality", sort_key.alias("key"))
    )
    return (
        with_row_number(keyed, [], ["key", "doc_id"], "draw")
        .drop("key")
        .withColumn("selected", col("draw") <= k)
    )


def sample_labelled_docs(
    docs: DataFrame, ids: DataFrame, max_docs: int = 200_000
) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, for use as the target corpus.

    At most `max_docs` ids are sampled by hash. The limit allows them to be broadcast, so no text is shuffled.
    """
    sampled_ids = (
        ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _hash_features(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word unigram and bigram."""
    words = split_words(texts, as_written=True)
    bigram_starts, bigram_hashes = words.ngrams(2)
    buckets = (
        (np.concatenate([words.hashes, bigram_hashes]) >> 32) * np.uint64(n_buckets)
    ) >> 32
    return np.concatenate([words.owner, words.owner[bigram_starts]]), buckets.view(
        np.int64
    )


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch[0]):
                counts += np.bincount(
                    _hash_features(texts, n_buckets)[1], minlength=n_buckets
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    totals = (
        docs.select(sanitize_text())
        .mapInArrow(count_partition, "bucket bigint, n bigint")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_buckets)

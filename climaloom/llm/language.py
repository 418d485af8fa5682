"""Language identification using prediction by partial matching (PPM, escape method C, with exclusions).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which it
was observed, at the cost of an escape from each longer context. The counts are not updated during encoding, and the
language with the shortest code length is predicted.

An n-gram of up to seven bytes is packed into one integer, with the most recent byte least significant. The context at
the start of a text is padded with zero bytes.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct

from climaloom.llm.batches import (
    iter_chunks,
    apply_text_udf,
    concat_utf8,
    lengths_to_offsets,
    iter_with_memory_release,
)
from climaloom.llm.columns import sanitize_text, with_struct_fields
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.ordering import with_row_number

UNDETERMINED = "und"

_MAX_ORDER = 6


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to `order` bytes."""

    order: int
    trees: dict[str, ContextTree]

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, order: int = 4, max_nodes: int | None = None
    ) -> LanguageModel:
        """Fit the model on byte n-gram counts from every `text` with a non-null `lang`.

        The model grows with the number of distinct n-grams and is sent to every task. Set `max_nodes` to bound its
        size. Pruning only happens above that limit: the largest trees drop their least frequent nodes and back off to
        shorter contexts, so code lengths become approximate.
        """
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
        nodes = write_scratch_table(_count_nodes(labelled_docs, order))
        tree_sizes = dict(nodes.groupBy("lang").count().collect())
        if max_nodes is not None and sum(tree_sizes.values()) > max_nodes:
            node_limit = _max_nodes_per_tree(list(tree_sizes.values()), max_nodes)
            # An n-gram is at least as frequent as any longer one it is a suffix of, so pruning leaves a valid tree.
            ranked = with_row_number(
                nodes.withColumn("rarity", -col("n")),
                ["lang"],
                ["rarity", "depth", "gram"],
                "rank",
            )
            nodes = write_scratch_table(ranked.filter(col("rank") <= node_limit))
        languages = sorted(tree_sizes)
        tables = (
            nodes.filter(nodes["lang"] == lang).select("depth", "gram", "n").toArrow()
            for lang in languages
        )
        return cls(order, dict(zip(languages, map(ContextTree, tables), strict=True)))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, its posterior probability `score`, and its `bits_per_byte`, without a shuffle.

        Prediction uses only the text, assumes a uniform prior, and breaks ties by language name. The result is
        (`und`, 0, null) if the text is null or has no letters, or if the model is empty.
        """
        schema = "lang_pred string, score double, bits_per_byte double"
        return with_struct_fields(docs, apply_text_udf(self._identify_chunk, schema))

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Return the rows identified as one of the model's languages, unchanged.

        Drops texts with no letters, texts that are ambiguous between languages, and texts that even the best tree
        can't compress, which indicates an unknown language.
        """
        predictions = self.identify(docs.select(struct("*").alias("row"), "text"))
        is_identified = (col("score") >= min_score) & (
            col("bits_per_byte") <= max_bits_per_byte
        )
        return predictions.filter(is_identified).select("row.*")

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with shape (languages, texts). Each distinct n-gram is scored once."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pc.dictionary_encode(ngrams)
        unique_ngrams, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        inverse = inverse.take(encoded.indices.to_numpy())
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(self.trees), len(texts)))
        for row, tree in zip(bits, self.trees.values(), strict=True):
            row[non_empty] = np.add.reduceat(
                tree.bits(unique_ngrams).take(inverse), offsets[non_empty]
            )
        return bits

    def _identify_chunk(self, texts: pa.Array) -> dict:
        if not self.trees:
            n = len(texts)
            return {
                "lang_pred": [UNDETERMINED] * n,
                "score": [0.0] * n,
                "bits_per_byte": [None] * n,
            }
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letter,
                np.array(list(self.trees), object)[bits.argmin(axis=0)],
                UNDETERMINED,
            ),
            "score": has_letter / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": pa.array(
                min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
                mask=~has_letter,
            ),
        }


class ContextTree:
    """N-gram counts for one language, stored as sorted arrays per context depth."""

    def __init__(self, nodes: pa.Table):
        depths, ngrams, counts = (
            column.to_numpy() for column in nodes.sort_by("gram").columns
        )
        self._levels: list[_ContextLevel] = []
        for depth in range(depths.max() + 1):
            parent = self._levels[-1] if depth else None
            self._levels.append(
                _ContextLevel(
                    depth, ngrams[depths == depth], counts[depths == depth], parent
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, given the preceding bytes."""
        probability = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams), np.int64)
        for level in reversed(self._levels):
            suffixes = ngrams[pending] & level.mask
            context, has_context = _search_sorted(level.contexts, suffixes >> 8)
            node, has_byte = _search_sorted(level.grams, suffixes)
            counts = np.where(has_byte, level.counts[node], level.escapes[context])
            probability[pending[has_context]] *= (
                counts[has_context] / (level.totals[context] - excluded)[has_context]
            )
            pending = pending[~has_byte]
            excluded = (level.excludes[context] * has_context)[~has_byte]
        # Fall back to a uniform distribution over the bytes never observed in this language.
        probability[pending] /= max(256 - len(self._levels[0].grams), 1)
        return -np.log2(probability)


class _ContextLevel:
    """All contexts of one length. A context's escape count is the number of distinct bytes observed after it.

    Those bytes are excluded after an escape; `excludes` holds their total count in the next shorter context.
    """

    def __init__(
        self,
        depth: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        parent: _ContextLevel | None,
    ):
        self.mask = _context_mask(depth)
        self.grams = ngrams
        self.counts = counts
        self.contexts, starts, self.escapes = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(counts, starts) + self.escapes
        parent_counts = (
            parent.counts[_search_sorted(parent.grams, ngrams & parent.mask)[0]]
            if parent
            else np.zeros_like(counts)
        )
        self.excludes = np.add.reduceat(parent_counts, starts)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def _context_mask(depth: int) -> int:
    """Return a bitmask that selects the last byte and the `depth` bytes before it."""
    return (1 << 8 * (depth + 1)) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte (the byte and its context), and each text's offset into that array."""
    sizes = pc.binary_length(texts).to_numpy()
    offsets = lengths_to_offsets(sizes)
    ngrams = np.ndarray(
        offsets[-1], ">i8", bytes(7) + concat_utf8(texts), strides=1
    ) & _context_mask(order)
    for pos in range(order):
        ngrams[offsets[:-1][sizes > pos] + pos] &= _context_mask(pos)
    return ngrams, offsets


def _max_nodes_per_tree(tree_sizes: list[int], max_nodes: int) -> int:
    """Return the largest per-tree node limit within `max_nodes`, redistributing smaller trees' unused budget."""
    limits = range(1, max(tree_sizes) + 1)
    return bisect.bisect_right(
        limits,
        max_nodes,
        key=lambda limit: sum(min(size, limit) for size in tree_sizes),
    )


def _count_nodes(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Return (`lang`, `depth`, `gram`, `n`) by counting the longest n-grams and rolling them up by suffix."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for lang in pc.unique(batch["lang"]):
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    ngrams, counts = np.unique(
                        _extract_ngrams(texts, order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_ngrams, "lang string, gram bigint, n bigint"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = array(
        *(col("gram").bitwiseAND(_context_mask(depth)) for depth in range(order + 1))
    )
    nodes = max_order_counts.select(
        "lang", posexplode(suffixes).alias("depth", "gram"), "n"
    )
    return nodes.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))

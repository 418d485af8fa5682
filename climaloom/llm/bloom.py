"""Bloom filters built with Spark from a key column, and filter cascades for exact membership tests."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from climaloom.llm.hashing import GOLDEN_GAMMA, mix
from climaloom.plans.lineage import write_scratch_table

# Cap each filter at 32 MB regardless of key count. Additional keys only raise the false positive rate.
MAX_BITS = 1 << 28
_MAX_PROBES = 8


class BloomFilter:
    """Probabilistic set of strings or 64-bit integers, with possible false positives but no false negatives."""

    def __init__(self, n_keys: int, bits_per_key: int, salt: int):
        self._n_bits = min(
            1 << max(n_keys * bits_per_key - 1, 63).bit_length(), MAX_BITS
        )
        self._n_probes = min(
            math.ceil(math.log(2) * self._n_bits / max(n_keys, 1)), _MAX_PROBES
        )
        self._salt = salt
        self._words = np.zeros(0, np.int64)

    @classmethod
    def of(cls, keys: DataFrame, bits_per_key: int, salt: int = 0) -> BloomFilter:
        """Build a filter from a single-column DataFrame of non-null keys. The input is scanned twice."""
        bloom = cls(keys.count(), bits_per_key, salt)
        bits = keys.mapInArrow(bloom._bits_to_set, "bit bigint")
        words = (
            bits.groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
            .toArrow()
        )
        bloom._words = np.zeros(bloom._n_bits // 64, np.int64)
        bloom._words[words[0].to_numpy()] = words[1].to_numpy()
        return bloom

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        candidates = np.arange(len(keys))
        state = self._hash(keys)
        for _ in range(self._n_probes):
            state, bit = self._probe(state)
            hits = np.flatnonzero((self._words[bit >> 6] >> (bit & 63)) & 1)
            candidates, state = candidates[hits], state[hits]
        might_contain = np.zeros(len(keys), bool)
        might_contain[candidates] = True
        return might_contain

    def sift(self, keys: DataFrame) -> DataFrame:
        """Filter a single-column DataFrame to the keys that might be members."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(self.admits(batch[0].to_numpy(zero_copy_only=False)))

        return keys.mapInArrow(filter_batches, keys.schema)

    def _bits_to_set(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = self._hash(batch[0].to_numpy(zero_copy_only=False))
            for _ in range(self._n_probes):
                state, bit = self._probe(state)
                yield pa.record_batch({"bit": bit})

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        if keys.dtype == object:
            return pd.util.hash_array(
                keys, hash_key=f"{self._salt:016d}", categorize=False
            )
        return keys.view(np.uint64) + np.uint64(self._salt)

    def _probe(self, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state = mix(state + GOLDEN_GAMMA)
        return state, state.view(np.int64) & (self._n_bits - 1)


@dataclass(frozen=True)
class BloomCascade:
    """Exact membership test for keys from a known universe (Larisch et al., "CRLite", 2017).

    The first level encodes the members, the second the false positives of the first, the third the members that pass
    the second, and so on until a level has no false positives. A key is a member if it passes an odd number
    of levels. Keys from outside the universe may be misclassified.
    """

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members: DataFrame, universe: DataFrame, bits_per_key: int = 16
    ) -> BloomCascade:
        """Build a cascade from single-column, non-null inputs, scanning `universe` once and shuffling only filter hits."""
        levels = [BloomFilter.of(members, bits_per_key)]
        encoded = members
        false_positives = write_scratch_table(
            levels[0].sift(universe).distinct().subtract(members)
        )
        while not false_positives.isEmpty():
            levels.append(
                BloomFilter.of(false_positives, bits_per_key, salt=len(levels))
            )
            encoded, false_positives = false_positives, write_scratch_table(
                levels[-1].sift(encoded)
            )
        return cls(tuple(levels))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that are members."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.admits(keys[candidates])]
            is_member[candidates] ^= True
        return is_member

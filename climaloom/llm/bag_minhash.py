"""Bags of word shingles and their signatures (Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018).

Two signatures match in a slot with probability equal to the weighted Jaccard similarity of the bags: the sum of the
minimum weights divided by the sum of the maximum weights. A shingle's weight is its occurrence count.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from climaloom.llm.batches import expand_runs, lengths_to_offsets
from climaloom.llm.hashing import GOLDEN_GAMMA, KarpRabin, mix
from climaloom.llm.words import split_words


@dataclass(frozen=True)
class ShingleBags:
    """Non-empty bags of shingle hashes. Bag i is `shingles[offsets[i]:offsets[i + 1]]`, sorted and with duplicates."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Build one bag per text. A text with too few words gets one shingle: all its words, or the raw text if none."""
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        bag_sizes = np.maximum(n_words - shingle_words + 1, 1)
        bag_ids, positions = expand_runs(bag_sizes)
        starts = words.offsets[bag_ids] + positions
        shingles = KarpRabin(words.hashes).spans(
            starts, starts + np.minimum(n_words, shingle_words)[bag_ids]
        )
        offsets = lengths_to_offsets(bag_sizes)
        for text_idx in np.flatnonzero(n_words == 0):
            shingles[offsets[text_idx]] = int.from_bytes(
                _digest(texts[text_idx].as_py().encode())[:8]
            )
        for start, end in itertools.pairwise(offsets.tolist()):
            shingles[start:end].sort()
        return cls(shingles, offsets)

    def digests(self) -> list[bytes]:
        """Return a 16-byte digest per bag that identifies identical bags."""
        return [
            _digest(self.shingles[start:end])
            for start, end in itertools.pairwise(self.offsets.tolist())
        ]

    def occurrences(self) -> np.ndarray:
        """Return the shingles made unique by occurrence number. The resulting sets have the same overlap as the bags."""
        _, occurrence_idx = expand_runs(np.diff(self._run_offsets()))
        return self.shingles + occurrence_idx.view(np.uint64) * GOLDEN_GAMMA

    def signatures(self, n_slots: int) -> np.ndarray:
        """Compute a signature with `n_slots` slots for each bag, one per row.

        Each unit of a shingle's weight has a Poisson process whose points are assigned to random slots, and each slot
        keeps its earliest point. To avoid iterating over units, they are grouped into the ranges (0, 1], (1, 2], (2, 4]
        and so on, each with a single process at the combined rate of its units. A point is mapped to one unit in its
        range using a random bit per bisection, and is accepted if that unit is within the weight. A process stops once
        its time exceeds every slot value of its bag, which for most shingles happens at the first point.
        """
        run_offsets = self._run_offsets()
        weights = np.diff(run_offsets)
        run_bag_ids = np.repeat(
            np.arange(len(self.offsets) - 1),
            np.diff(np.searchsorted(run_offsets, self.offsets)),
        )
        run_ids, levels = expand_runs(np.frexp(weights - 1)[1] + 1)
        lower_bounds = (1 << levels) >> 1
        seeds = mix(self.shingles[run_offsets[run_ids]] + levels.view(np.uint64))
        bag_ids, widths, residual_weights = (
            run_bag_ids[run_ids],
            np.maximum(lower_bounds, 1),
            weights[run_ids] - lower_bounds,
        )

        slots = np.full((len(self.offsets) - 1, n_slots), np.inf)
        last_times, n_points = np.zeros(len(seeds)), 1
        while len(seeds):
            # Generate one row per point. Doubling the point count each time limits the iterations for small bags.
            random_bits = mix(
                seeds
                + np.arange(n_points, 2 * n_points, dtype=np.uint64)[:, None]
                * GOLDEN_GAMMA
            )
            wait_times = (
                -np.log(((random_bits >> 12).view(np.int64) + 0.5) / 2.0**52) / widths
            )
            times = last_times + (
                np.cumsum(wait_times, axis=0) if n_points > 1 else wait_times
            )
            point_hashes = mix(random_bits)
            slot_idx = bag_ids * n_slots + (
                (point_hashes >> 32).view(np.int64) * n_slots >> 32
            )
            is_accepted = (
                point_hashes.view(np.int64) & (widths - 1)
            ) < residual_weights
            np.minimum.at(slots.reshape(-1), slot_idx[is_accepted], times[is_accepted])

            active = np.flatnonzero(times[-1] < slots.max(axis=1)[bag_ids])
            seeds, bag_ids, widths, residual_weights, last_times = (
                arr[active]
                for arr in (seeds, bag_ids, widths, residual_weights, times[-1])
            )
            n_points *= 2
        # Round to single precision because the last bit of a logarithm can differ between platforms.
        return slots.astype(np.float32).view(np.uint32)

    def _run_offsets(self) -> np.ndarray:
        """Return the offsets of the runs of equal shingles within each bag."""
        is_boundary = np.ones(len(self.shingles) + 1, bool)
        is_boundary[1:-1] = self.shingles[1:] != self.shingles[:-1]
        is_boundary[self.offsets] = True
        return np.flatnonzero(is_boundary)


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return the LSH bucket for each signature and band, hashed from the band's index and slots."""
    buckets = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slots in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = mix(buckets + slots)
    return buckets


def _digest(content: bytes | np.ndarray) -> bytes:
    return hashlib.sha256(content).digest()[:16]

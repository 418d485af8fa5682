"""64-bit hash functions for NumPy arrays, deterministic across machines and batches."""

from __future__ import annotations

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


class KarpRabin:
    """A polynomial rolling hash over unsigned integers that hashes any span in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values) + 1, GOLDEN_GAMMA))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        # Multiplying by these two factors cancels the power at a span's start offset.
        self._falling_powers = powers[::-1]
        self._inverse = np.uint64(pow(int(powers[-1]), -1, 2**64))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each [start, end) span. Spans with identical values have the same hash regardless of position."""
        return mix(
            (self._sums[ends] - self._sums[starts])
            * self._falling_powers[starts]
            * self._inverse
        )

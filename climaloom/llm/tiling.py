"""Greedy string tiling (Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993)."""

from __future__ import annotations

import bisect
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from climaloom.llm.batches import lengths_to_offsets
from climaloom.llm.hashing import KarpRabin


class Tile(NamedTuple):
    in_pattern: int
    in_text: int
    length: int


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_match: int) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common run of unmarked tokens, down to `min_match` tokens.

    Tiles never overlap and may appear in any order. Ties are broken by earliest position in the pattern, then in the
    text. The match length is found by binary search, and each step compares the rolling hashes of all windows at once,
    so repetitive sequences take no longer than others.
    """
    pattern_tokens = _Tokens(pattern)
    text_tokens = _Tokens(text)

    def has_match(length: int) -> bool:
        return not set(pattern_tokens.windows(length)[1]).isdisjoint(
            text_tokens.windows(length)[1]
        )

    tiles = []
    lengths = range(min(len(pattern), len(text)), min_match - 1, -1)
    while lengths := lengths[bisect.bisect_left(lengths, True, key=has_match) :]:
        tiles += _mark_matches(pattern_tokens, text_tokens, lengths[0])
        lengths = lengths[1:]
    return tiles


class _Tokens:
    def __init__(self, values: np.ndarray):
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._running_hash = KarpRabin(values)

    def windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start offsets and hashes of all windows that contain no marked token."""
        n_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        return (
            starts.tolist(),
            self._running_hash.spans(starts, starts + length).tolist(),
        )

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window is unmarked. Earlier tiles are at least as long, so checking both ends suffices."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(pattern: _Tokens, text: _Tokens, length: int) -> list[Tile]:
    starts_by_hash = defaultdict(deque)
    for start, window_hash in zip(*text.windows(length), strict=True):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(*pattern.windows(length), strict=True):
        candidates = starts_by_hash[window_hash]
        while candidates and not text.is_free(candidates[0], length):
            candidates.popleft()
        window = pattern.values[start : start + length]
        for text_start in candidates if pattern.is_free(start, length) else ():
            if text.is_free(text_start, length) and np.array_equal(
                window, text.values[text_start : text_start + length]
            ):
                pattern.marked[start : start + length] = text.marked[
                    text_start : text_start + length
                ] = True
                tiles.append(Tile(start, text_start, length))
                break
    return tiles

"""Tokenisation of texts into sequences of hashed words.

A word is a lowercased run of letters, marks and digits. Kana and ideographs are written without spaces, so each of
those characters counts as one word.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from climaloom.llm.batches import (
    to_code_points,
    expand_runs,
    concat_utf8,
    lengths_to_offsets,
)
from climaloom.llm.hashing import KarpRabin

# The same word definition, as a Java regular expression.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\p{L}\p{M}\p{N}]"

_CJK_CODE_POINTS = range(0x3040, 0xA000)
_SEPARATOR, _JOINING, _ALONE = range(3)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as flat arrays. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram. N-grams never cross text boundaries."""
        text_idx, pos = expand_runs(np.maximum(np.diff(self.offsets) - n + 1, 0))
        start_idx = self.offsets[text_idx] + pos
        return start_idx, KarpRabin(self.hashes).spans(start_idx, start_idx + n)


def split_words(texts: pa.Array, as_written: bool = False) -> Words:
    """Split texts into words, each with its hash, text index, and start and end code point offsets in that text.

    With `as_written`, case is preserved and each remaining non-whitespace character also counts as a word.
    """
    characters = to_code_points(
        concat_utf8(texts if as_written else pc.utf8_lower(texts)).decode()
    )
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    char_classes = _classify_characters(characters, as_written)
    continues_word = np.zeros(len(characters) + 1, bool)
    continues_word[1:-1] = (char_classes[1:] == _JOINING) & (
        char_classes[:-1] == _JOINING
    )
    continues_word[text_offsets] = False
    starts = np.flatnonzero((char_classes != _SEPARATOR) & ~continues_word[:-1])
    ends = np.flatnonzero((char_classes != _SEPARATOR) & ~continues_word[1:]) + 1

    offsets = np.searchsorted(starts, text_offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    text_starts = text_offsets[text_idx]
    return Words(
        KarpRabin(characters).spans(starts, ends),
        offsets,
        text_idx,
        starts - text_starts,
        ends - text_starts,
    )


def _classify_characters(characters: np.ndarray, include_symbols: bool) -> np.ndarray:
    counts = np.bincount(characters)
    char_classes = np.full(len(counts), _SEPARATOR, np.uint8)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            char_classes[code_point] = (
                _ALONE if code_point in _CJK_CODE_POINTS else _JOINING
            )
        elif include_symbols and not chr(code_point).isspace():
            char_classes[code_point] = _ALONE
    return char_classes.take(characters)

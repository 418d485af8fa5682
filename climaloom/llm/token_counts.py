"""Count WordPiece tokens with the LinMaxMatch automaton (Song et al., "Fast WordPiece Tokenization", 2021).

Greedy matching takes the longest piece at the start of a word, then the longest continuation, and so on. A naive
implementation rescans characters after every match. The automaton never backtracks: when the trie has no transition
for a character, it follows a failure link to the state for the unmatched suffix and adds a precomputed count of popped
tokens. The tokens themselves are never materialised.
"""

from __future__ import annotations

import string
import unicodedata
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from climaloom.llm.batches import WordCache, apply_text_udf
from climaloom.llm.columns import with_struct_fields
from climaloom.llm.piece_model import NORMAL, SPACE, PieceModel

_WORD_START, _CONTINUATION, _DEAD_END = 0, 1, -1

# Counts are bit-packed so that one sum gives both: all tokens in the low 32 bits, unknown tokens in the high bits.
_UNKNOWN_TOKEN_INCREMENT = 1 + (1 << 32)


@dataclass(frozen=True)
class Vocabulary:
    """A WordPiece vocabulary, split into word-initial and continuation pieces."""

    starting: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def of(cls, entries: Iterable[str], prefix: str = "##") -> Vocabulary:
        """Build a vocabulary from WordPiece entries, where continuation pieces start with `prefix`."""
        entries = set(entries) - {""}
        prefixed = {
            entry for entry in entries if entry.startswith(prefix) and entry != prefix
        }
        return cls(
            frozenset(entries - prefixed),
            frozenset(entry.removeprefix(prefix) for entry in prefixed),
        )

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a text file with one entry per line, or from a SentencePiece `.model` file.

        In a SentencePiece model, pieces prefixed with the space marker are word-initial and the rest are continuations.
        The marker is also a standalone piece, so any single-character piece can start a word too.
        """
        if Path(path).suffix != ".model":
            return cls.of(Path(path).read_text(encoding="utf-8").split("\n"))
        pieces = PieceModel.load(path).ids(NORMAL)
        continuing = frozenset(piece for piece in pieces if SPACE not in piece)
        starting = {
            piece[1:] for piece in pieces if piece.rfind(SPACE) == 0 and piece != SPACE
        }
        return cls(
            frozenset(starting | {piece for piece in continuing if len(piece) == 1}),
            continuing,
        )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_words` (whitespace-delimited), `n_tokens` and `n_unknown`, without a shuffle.

    Each punctuation mark is tokenised separately. A word that can't be fully matched counts as one unknown token, and
    there is no maximum word length. Matching is case-sensitive. All counts are 0 for a null or empty text.
    """
    cache = WordCache(LongestMatchAutomaton(vocabulary).count)

    def count_chunk(texts: pa.Array) -> dict:
        word_lists = map(str.split, texts.to_pylist())
        n_words, totals = np.array(
            [(len(words), sum(map(cache.__getitem__, words))) for words in word_lists]
        ).T
        return {
            "n_words": n_words,
            "n_tokens": totals & 0xFFFFFFFF,
            "n_unknown": totals >> 32,
        }

    return with_struct_fields(
        docs,
        apply_text_udf(
            count_chunk, "n_words bigint, n_tokens bigint, n_unknown bigint"
        ),
    )


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a count of popped tokens for each state."""

    def __init__(self, vocabulary: Vocabulary):
        self._arcs: list[dict[str, int]] = [{}, {}]
        terminal_states = {
            self._insert(_WORD_START, piece) for piece in vocabulary.starting
        }
        terminal_states |= {
            self._insert(_CONTINUATION, piece) for piece in vocabulary.continuing
        }
        self._failure = [_DEAD_END] * len(self._arcs)
        self._popped = [0] * len(self._arcs)

        # Traverse breadth-first, because a failure link always points to a shallower state.
        queue = deque([_WORD_START, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, state in self._arcs[parent].items():
                if state in terminal_states:
                    link = _CONTINUATION, 1
                else:
                    link = self._step(
                        self._failure[parent], self._popped[parent], character
                    )
                self._failure[state], self._popped[state] = link
                queue.append(state)

    def count(self, text: str) -> int:
        """Return the bit-packed token counts for a string that contains no whitespace."""
        if text.isalnum():
            return self._count_word(text)
        padded = "".join(
            f" {character} " if _is_punctuation(character) else character
            for character in text
        )
        return sum(map(self._count_word, padded.split()))

    def _count_word(self, word: str) -> int:
        state, n_tokens = _WORD_START, 0
        for character in word:
            state, n_tokens = self._step(state, n_tokens, character)
        while state not in (_CONTINUATION, _DEAD_END):
            state, n_tokens = self._failure[state], n_tokens + self._popped[state]
        return _UNKNOWN_TOKEN_INCREMENT if state == _DEAD_END else n_tokens

    def _step(self, state: int, n_tokens: int, character: str) -> tuple[int, int]:
        while state != _DEAD_END:
            if next_state := self._arcs[state].get(character):
                return next_state, n_tokens
            state, n_tokens = self._failure[state], n_tokens + self._popped[state]
        return _DEAD_END, 0

    def _insert(self, state: int, piece: str) -> int:
        for character in piece:
            state = self._arcs[state].setdefault(character, len(self._arcs))
            if state == len(self._arcs):
                self._arcs.append({})
        return state


def _is_punctuation(character: str) -> bool:
    return not character.isalnum() and (
        character in string.punctuation or unicodedata.category(character)[0] == "P"
    )

"""A SentencePiece model compiled into a weighted finite-state transducer from characters to piece ids.

The transducer composes three stages. The normaliser deterministically rewrites the text. The lexicon is a trie of
pieces that returns to its root after each piece, with a byte-fallback arc for out-of-vocabulary characters. The
weighting assigns each piece a cost in the tropical semiring: weights add along a path and the shortest path is chosen.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from climaloom.llm.batches import (
    to_list_array,
    to_code_points,
    expand_runs,
    concat_utf8,
    lengths_to_offsets,
)
from climaloom.llm.hashing import GOLDEN_GAMMA
from climaloom.llm.piece_model import BPE, NORMAL, SPACE, UNKNOWN, PieceModel

# Log-probability penalty for an unknown character in a unigram model, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0

# Sentinel symbols that never occur in text: start of sequence and out-of-vocabulary character.
_START, _FOREIGN = range(2)
_SPECIAL_SYMBOLS = ("", "\ud800")

_WEIGHT_CACHE_BITS = 21
_PAIR_SLOTS = 1 << 20

# One vectorised step costs about as much as this many scalar steps.
_FEW_SEGMENTS = 16


class Normaliser:
    """Applies leftmost-longest rewrite rules, then the model's whitespace handling."""

    def __init__(self, model: PieceModel):
        self._rules = model.rewrites
        self._longest = max(map(len, self._rules), default=0)
        self._prefix = SPACE if model.add_dummy_prefix else ""
        self._collapse = model.collapse_spaces
        # Rules can only match around a character that is itself a rule or continues one; other text is copied as is.
        triggers = "".join(
            sorted({char for rule in self._rules for char in rule[1:] or rule})
        )
        self._stretch = (
            re.compile(f"(?s).?[{re.escape(triggers)}]+") if triggers else None
        )

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        if self._stretch:
            text = self._stretch.sub(self._rewrite, text)
        if self._collapse:
            return (self._prefix + SPACE.join(filter(None, text.split(" ")))).rstrip(
                SPACE
            )
        return self._prefix + text.replace(" ", SPACE)

    def _rewrite(self, match: re.Match) -> str:
        text, pos, output = match[0], 0, []
        while pos < len(text):
            candidates = (
                text[pos : pos + size] for size in range(self._longest, 1, -1)
            )
            source = next(
                (source for source in candidates if source in self._rules), text[pos]
            )
            output.append(self._rules.get(source, source))
            pos += len(source)
        return "".join(output)


class BpeWeighting:
    """Arc weights for a BPE model, whose scores are merge priorities rather than additive log-probabilities.

    A sequence of pieces is a valid BPE tokenisation if and only if every adjacent pair is (Berglund, Martens and
    van der Merwe, "Constructing a BPE Tokenization DFA", 2024). The state is therefore the previous piece, and the
    arc to the next piece has weight 1 if BPE would reproduce the pair, and infinity otherwise.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {
            "": [("", "", -math.inf)]
        }

    def weight(self, previous: str, piece: str) -> float:
        left = self._history(previous)
        right = self._history(piece)
        if right[-1][0] != piece:
            return math.inf
        left_idx = right_idx = 0
        while previous:
            (_, last, left_score), (first, _, right_score) = (
                left[left_idx],
                right[right_idx],
            )
            boundary_score = self._scores.get(last + first, -math.inf)
            # Ties between merges are broken in favour of the leftmost.
            if boundary_score > left_score and boundary_score >= right_score:
                return math.inf
            if left_score == right_score == -math.inf:
                break
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_score >= right_score
                else (left_idx, right_idx + 1)
            )
        return 1.0

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) before each merge in the piece and after the last."""
        if piece not in self._histories:
            symbols, history = list(piece), []
            while True:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in itertools.pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                history.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece] = history
        return self._histories[piece]


class UnigramWeighting:
    """Arc weights for a unigram model: each piece's negative log-probability, independent of the previous piece."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def weight(self, previous: str, piece: str) -> float:
        return -self._scores.get(piece, self._unknown)


class Lexicon:
    """A reversed trie of the pieces as numbered symbols, used to find the incoming arcs at a position.

    Characters that occur only inside longer pieces are also symbols, so that they have a fallback arc.
    """

    def __init__(self, pieces: Sequence[str]):
        self.symbols = [*_SPECIAL_SYMBOLS, *dict.fromkeys([*pieces, *"".join(pieces)])]
        self.lengths = np.array(list(map(len, self.symbols)))
        symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(self.symbols)
        }

        states = {"": 0}
        suffix_lists = [
            [symbol[start:] for start in range(len(symbol))] for symbol in self.symbols
        ]
        for suffix in itertools.chain.from_iterable(suffix_lists):
            states.setdefault(suffix, len(states))
        self._arcs = pd.Index(
            [
                states[suffix[1:]] << 21 | ord(suffix[0]) if suffix else -1
                for suffix in states
            ]
        )
        self._accepted = np.array([symbol_ids.get(suffix, _START) for suffix in states])

        suffix_ids = [
            [symbol_ids[suffix] for suffix in suffixes if suffix in symbol_ids]
            for suffixes in suffix_lists
        ]
        self._shorter = np.array(list(itertools.chain.from_iterable(suffix_ids)))
        self._n_shorter = np.array(list(map(len, suffix_ids)))
        self._first_shorter = lengths_to_offsets(self._n_shorter)

        pairs = {
            left + right
            for piece in pieces
            for left, right in itertools.pairwise(piece)
        }
        self._is_apart = np.ones(_PAIR_SLOTS, bool)
        self._is_apart[_hash_character_pairs(to_code_points("".join(pairs)))[::2]] = (
            False
        )

    def separates(self, characters: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent character pairs that are guaranteed not to occur within any piece."""
        return self._is_apart.take(_hash_character_pairs(characters))

    def longest_endings(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the longest symbol that ends at each character and lies within its segment."""
        longest = np.full(len(characters), _FOREIGN, np.int32)
        is_segment_start = np.zeros(len(characters), bool)
        is_segment_start[offsets[:-1]] = True
        pos = np.arange(len(characters))
        state = np.zeros(len(characters), np.int64)
        depth = 0
        while len(pos):
            state = self._arcs.get_indexer(state << 21 | characters[pos]).clip(0)
            accepted = self._accepted[state]
            matches = np.flatnonzero(accepted)
            longest[pos[matches] + depth] = accepted[matches]
            active = np.flatnonzero((state > 0) & ~is_segment_start[pos])
            pos = pos[active] - 1
            state = state[active]
            depth = depth + 1
        return longest

    def arcs_into(self, longest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (input indices, symbol ids) for all symbols that are suffixes of the given ones, longest first."""
        input_idx, rank = expand_runs(self._n_shorter[longest])
        return input_idx, self._shorter[self._first_shorter[longest][input_idx] + rank]

    def endings(self, longest: int) -> list[int]:
        """Return the suffix symbol ids of a single symbol. Scalar version of `arcs_into`."""
        return self._shorter[
            self._first_shorter[longest] : self._first_shorter[longest + 1]
        ].tolist()


def _hash_character_pairs(characters: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent characters. The hash is collision-free for pairs of Latin characters."""
    return (characters[:-1] * 1031 + characters[1:]) & (_PAIR_SLOTS - 1)


class Transducer:
    """Composes the normaliser, lexicon and weighting. Arc weights are computed lazily, on first use."""

    def __init__(self, model: PieceModel):
        ids = model.ids(NORMAL)
        scores = {text: model.pieces[piece_id].score for text, piece_id in ids.items()}
        self._normalise = Normaliser(model)
        self._lexicon = Lexicon(list(ids))
        self._weighting = (
            BpeWeighting(scores) if model.algorithm == BPE else UnigramWeighting(scores)
        )
        self._cache: tuple[np.ndarray, np.ndarray] | None = None

        (self._unknown,) = model.ids(UNKNOWN).values()
        self._outputs = np.array(
            [ids.get(symbol, self._unknown) for symbol in self._lexicon.symbols],
            np.int32,
        )
        self._byte_outputs = np.array(
            [piece_id for _, piece_id in sorted(model.byte_ids().items())], np.int32
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as the piece ids along its shortest path.

        Every path passes through the positions that no piece can span: word starts, and most positions in scripts
        without spaces. Texts are split there and the segments deduplicated, so each distinct segment is encoded once.
        """
        normalised = list(map(self._normalise, texts))
        characters = to_code_points("".join(normalised))
        text_offsets = lengths_to_offsets(list(map(len, normalised)))
        is_split = np.zeros(len(characters) + 1, bool)
        is_split[1:-1] = self._lexicon.separates(characters)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)

        buffers = [
            None,
            pa.py_buffer(splits * characters.itemsize),
            pa.py_buffer(characters),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        lengths = (
            pc.binary_length(segments.dictionary).to_numpy() // characters.itemsize
        )
        dict_chars = np.frombuffer(concat_utf8(segments.dictionary), np.uint32)
        offsets = lengths_to_offsets(lengths)
        paths = self._outputs_along(
            dict_chars, offsets, self._shortest_paths(dict_chars, offsets)
        ).take(segments.indices)
        encoded = pa.ListArray.from_arrays(
            paths.offsets.take(np.searchsorted(splits, text_offsets)), paths.values
        )
        return encoded if len(self._byte_outputs) else self._merge_unknown(encoded)

    def _shortest_paths(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the last symbol on the shortest path to each character, using Viterbi vectorised across segments.

        One state per position is enough: unigram weights ignore the previous piece, and under BPE only one path to a
        position has a finite weight.
        """
        longest = self._lexicon.longest_endings(characters, offsets)
        # The extra trailing entry is a sentinel for the start of every segment.
        distance = np.zeros(len(characters) + 1)
        last_symbol = np.full(len(characters) + 1, _START)
        pos, end, n_read = offsets[:-1], offsets[1:], 1
        while len(pos) > _FEW_SEGMENTS:
            segment_idx, symbol = self._lexicon.arcs_into(longest[pos])
            length = self._lexicon.lengths[symbol]
            prev_pos = np.where(length < n_read, pos[segment_idx] - length, -1)
            cost = distance[prev_pos] + self._weights(last_symbol[prev_pos], symbol)
            min_cost = np.full(len(pos), np.inf)
            np.minimum.at(min_cost, segment_idx, cost)
            best_arcs = np.flatnonzero(cost == min_cost[segment_idx])
            distance[pos], last_symbol[pos] = (
                min_cost,
                symbol[best_arcs[np.diff(segment_idx[best_arcs], prepend=-1) > 0]],
            )
            active = pos + 1 < end
            pos = pos[active] + 1
            end = end[active]
            n_read = n_read + 1
        for segment in map(slice, pos - (n_read - 1), end):
            self._finish_alone(
                longest[segment].data,
                distance[segment].data,
                last_symbol[segment].data,
                n_read - 1,
            )
        return last_symbol

    def _finish_alone(
        self,
        longest: memoryview,
        distance: memoryview,
        last_symbol: memoryview,
        start: int,
    ) -> None:
        """Finish the search for one segment in a scalar loop, so that a very long word doesn't stall its task."""
        symbols = self._lexicon.symbols
        get_suffixes = functools.cache(self._lexicon.endings)
        get_weight = functools.lru_cache(1 << 16)(self._weighting.weight)
        for pos in range(start, len(longest)):
            arcs = []
            for symbol in get_suffixes(longest[pos]):
                prev_pos = pos - len(symbols[symbol])
                prev_cost, prev_symbol = (
                    (distance[prev_pos], last_symbol[prev_pos])
                    if prev_pos >= 0
                    else (0.0, _START)
                )
                arcs.append(
                    (
                        prev_cost + get_weight(symbols[prev_symbol], symbols[symbol]),
                        prev_pos,
                        symbol,
                    )
                )
            distance[pos], _, last_symbol[pos] = min(arcs)

    def _weights(self, prev_symbol: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Look up arc weights in a fixed-size, direct-mapped cache, computing them on a miss."""
        self._cache = self._cache or (
            np.zeros(1 << _WEIGHT_CACHE_BITS, np.int64),
            np.zeros(1 << _WEIGHT_CACHE_BITS),
        )
        cached_arcs, cached_weights = self._cache
        arcs = prev_symbol << 32 | symbol
        slots = (arcs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _WEIGHT_CACHE_BITS).view(
            np.int64
        )
        weights = cached_weights[slots]
        misses = np.flatnonzero(cached_arcs[slots] != arcs)
        if len(misses):
            symbols, (new_arcs, inverse) = self._lexicon.symbols, np.unique(
                arcs[misses], return_inverse=True
            )
            computed = [
                self._weighting.weight(symbols[arc >> 32], symbols[arc & 0xFFFFFFFF])
                for arc in new_arcs.tolist()
            ]
            weights[misses] = np.array(computed)[inverse]
            cached_arcs[slots[misses]], cached_weights[slots[misses]] = (
                arcs[misses],
                weights[misses],
            )
        return weights

    def _outputs_along(
        self, characters: np.ndarray, offsets: np.ndarray, last_symbol: np.ndarray
    ) -> pa.ListArray:
        """Backtrack from the end of each segment and return the piece ids emitted along its path."""
        is_on_path = np.zeros(len(characters), bool)
        start, pos = offsets[:-1], offsets[1:] - 1
        while len(pos):
            is_on_path[pos] = True
            pos = pos - self._lexicon.lengths[last_symbol[pos]]
            start, pos = start[pos >= start], pos[pos >= start]

        ends = np.flatnonzero(is_on_path)
        ids = self._outputs[last_symbol[ends]]
        piece_offsets = np.searchsorted(ends, offsets)
        if not len(self._byte_outputs):
            return to_list_array(ids, piece_offsets)
        needs_fallback = ids == self._unknown
        n_ids = np.ones(len(ids), np.int64)
        unknown_chars = characters[ends[needs_fallback]]
        n_ids[needs_fallback] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        ids = np.repeat(ids, n_ids)
        utf8 = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._unknown] = self._byte_outputs[utf8]
        return to_list_array(ids, lengths_to_offsets(n_ids)[piece_offsets])

    def _merge_unknown(self, encoded: pa.ListArray) -> pa.ListArray:
        """Collapse each run of unknown characters into one unknown piece, for models without byte fallback."""
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return to_list_array(
            ids[keep_mask[:-1]], lengths_to_offsets(keep_mask[:-1])[offsets]
        )

"""Parse the pieces, scores and normalisation rules of a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np

SPACE = "▁"

# Enum values for piece types and model types, as defined by the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers for the model, piece, trainer spec and normaliser spec messages.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_COLLAPSE_SPACES = 4
_ESCAPE_SPACES = 5


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in `pieces`."""

    pieces: tuple[Piece, ...]
    algorithm: int
    rewrites: dict[str, str]
    add_dummy_prefix: bool
    collapse_spaces: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file. Raises ValueError for unsupported models, which would encode text incorrectly."""
        fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
        entries = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        )
        pieces = tuple(
            Piece(
                entry[_TEXT].decode(),
                *struct.unpack("<f", entry.get(_SCORE, bytes(4))),
                entry.get(_KIND, NORMAL),
            )
            for entry in entries
        )
        trainer, normaliser = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALISER)
        )
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE) or any(
            piece.kind in (USER_DEFINED, UNUSED) for piece in pieces
        ):
            raise ValueError(
                f"{path}: only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if trainer.get(_SPACE_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                f"{path}: only models that write {SPACE} before a word are supported"
            )
        return cls(
            pieces,
            algorithm,
            rewrites=(
                _decode_normalisation_rules(normaliser[_CHARACTER_MAP])
                if normaliser.get(_CHARACTER_MAP)
                else {}
            ),
            add_dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            collapse_spaces=bool(normaliser.get(_COLLAPSE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids(self, kind: int) -> dict[str, int]:
        """Map piece text to id for all pieces of the given kind."""
        return {
            piece.text: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == kind
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the id of its piece, such as <0x41>. Empty if the model has no byte fallback."""
        return {
            int(text[1:-1], 16): piece_id for text, piece_id in self.ids(BYTE).items()
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _decode_normalisation_rules(character_map: bytes) -> dict[str, str]:
    """Decode the character map, a double-array trie over UTF-8 whose leaves point into a pool of replacements."""
    (trie_bytes,) = struct.unpack_from("<I", character_map)
    units = np.frombuffer(character_map, "<u4", trie_bytes // 4, offset=4).astype(
        np.int64
    )
    pool = character_map[4 + trie_bytes :]
    bases = (np.arange(len(units)) ^ ((units >> 10) << ((units & 0x200) >> 6))).tolist()
    children: dict[int, list[tuple[int, int]]] = {}
    for node, unit in enumerate(units.tolist()):
        if unit & 0xFF and not unit >> 31:
            children.setdefault(node ^ (unit & 0xFF), []).append((node, unit))

    rules = {}
    stack = [(0, b"")]
    while stack:
        parent, prefix = stack.pop()
        for node, unit in children.get(bases[parent], ()):
            source = prefix + bytes([unit & 0xFF])
            stack.append((node, source))
            if unit & 0x100:
                start = int(units[bases[node]]) & 0x7FFFFFFF
                rules[source.decode()] = pool[start : pool.index(0, start)].decode()
    return rules

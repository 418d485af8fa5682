"""Hand-encoded SentencePiece model files with synthetic pieces and scores."""

from __future__ import annotations

import struct
from pathlib import Path

from climaloom.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN

ALGORITHMS = {"unigram": 1, "bpe": 2, "word": 3}


def write_model_file(
    folder: Path,
    scores: dict,
    algorithm: str,
    byte_fallback: bool,
    collapse_spaces: bool,
    base_model: bytes = b"",
) -> Path:
    """Write a SentencePiece model protobuf, merging its settings into those of the serialised `base_model`."""
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256) if byte_fallback]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    entries = (
        _encode_field(1, text.encode())
        + _encode_field(2, float(score))
        + _encode_field(3, kind)
        for text, score, kind in pieces
    )
    trainer_spec = _encode_field(
        2, _encode_field(3, ALGORITHMS[algorithm]) + _encode_field(35, byte_fallback)
    )
    normalizer_spec = _encode_field(
        3,
        _encode_field(3, True)
        + _encode_field(4, collapse_spaces)
        + _encode_field(5, True),
    )
    path = folder / "made_up.model"
    path.write_bytes(
        base_model
        + b"".join(_encode_field(1, entry) for entry in entries)
        + trainer_spec
        + normalizer_spec
    )
    return path


def _encode_field(field_number: int, value: bytes | float | int) -> bytes:
    if isinstance(value, bytes):
        return _encode_varint(8 * field_number + 2) + _encode_varint(len(value)) + value
    if isinstance(value, float):
        return _encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return _encode_varint(8 * field_number) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )

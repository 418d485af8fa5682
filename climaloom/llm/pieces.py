"""SentencePiece encoding and decoding. Both are narrow transformations and need no shuffle."""

from __future__ import annotations

import itertools
import operator
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from climaloom.llm.batches import apply_text_udf, lengths_to_offsets
from climaloom.llm.columns import with_struct_fields
from climaloom.llm.piece_model import CONTROL, SPACE, UNKNOWN, PieceModel
from climaloom.llm.transducer import Transducer

_DECODE_BATCH_SIZE = 256

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip`, which is true if the ids decode to the original text.

    The ids come from the shortest path through the model's transducer. Null and empty texts produce no tokens. Strings
    like `<s>` are treated as plain text. The round trip fails where the model is lossy, such as on a literal U+2581.
    """
    transducer = Transducer(model)
    decoder = _Decoder(model)

    def encode_chunk(chunk: pa.Array) -> dict:
        texts = chunk.to_pylist()
        ids = transducer.encode(texts)
        round_trip = list(map(operator.eq, decoder(ids), texts))
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": round_trip,
        }

    schema = "token_ids array<int>, n_tokens bigint, round_trip boolean"
    return with_struct_fields(docs, apply_text_udf(encode_chunk, schema))


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column. A null list decodes to null.

    Control pieces produce no output, null or out-of-range ids decode as the unknown piece, and each invalid UTF-8 byte
    is replaced with U+FFFD.
    """
    decoder = _Decoder(model)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        batches = (
            id_lists[start : start + _DECODE_BATCH_SIZE]
            for start in range(0, len(id_lists), _DECODE_BATCH_SIZE)
        )
        texts = [text for batch in batches for text in decoder(batch)]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    return df.withColumn("text", decode_ids("token_ids"))


class _Decoder:
    """Decodes token ids to text using an id-to-bytes lookup table."""

    def __init__(self, model: PieceModel):
        (self._unknown,) = model.ids(UNKNOWN).values()
        surfaces = [piece.text.replace(SPACE, " ").encode() for piece in model.pieces]
        surfaces[self._unknown] = model.unknown_surface.encode()
        for byte, piece_id in model.byte_ids().items():
            surfaces[piece_id] = bytes([byte])
        self._spellings = np.frombuffer(b"".join(surfaces), np.uint8)
        self._starts = lengths_to_offsets(list(map(len, surfaces)))
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._sizes = np.where(self._is_control, 0, np.diff(self._starts))
        strip_leading_space = model.add_dummy_prefix or model.collapse_spaces
        self._has_dummy_prefix = [
            strip_leading_space and piece.text.startswith(SPACE)
            for piece in model.pieces
        ]

    def __call__(self, id_lists: pa.ListArray) -> Iterator[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._sizes)), ids, self._unknown
        ).astype(np.intp)
        sizes = self._sizes[ids]
        offsets = lengths_to_offsets(sizes)
        buffer = self._spellings[
            np.repeat(self._starts[ids] - offsets[:-1], sizes) + np.arange(offsets[-1])
        ].tobytes()
        is_control = self._is_control[ids]
        for start, end in itertools.pairwise(
            lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            ).tolist()
        ):
            boundaries = [
                start - 1,
                *(start + np.flatnonzero(is_control[start:end])),
                end,
            ]
            runs = [
                (left + 1, right)
                for left, right in itertools.pairwise(boundaries)
                if right > left + 1
            ]
            text = "".join(
                _decode_utf8(buffer[offsets[run_start] : offsets[run_end]])
                for run_start, run_end in runs
            )
            yield text[1:] if runs and self._has_dummy_prefix[ids[runs[0][0]]] else text


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )

"""Split UTF-8 streams into line-aligned blocks. A line ends with LF, CRLF, CR or the end of the stream."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

# Spark reads stored rows in batches of 4,096, so blocks must be small.
BLOCK_BYTES = 32 << 10

_FIRST_LINE_PATTERN = re.compile(rb"[^\r\n]*\r?\n?")


def iter_line_blocks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield all bytes of the stream in blocks that end on a line boundary."""
    pending_chunks = []
    while chunk := stream.read(BLOCK_BYTES):
        # Don't split on a trailing CR, which may be the first byte of a CRLF.
        split_offset = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if split_offset:
            yield b"".join([*pending_chunks, chunk[:split_offset]])
            pending_chunks.clear()
        pending_chunks.append(chunk[split_offset:])
    if remainder := b"".join(pending_chunks):
        yield remainder


def decode_block(block: bytes) -> str:
    """Decode a block into LF-separated lines, dropping the final line ending. Invalid bytes become U+FFFD."""
    text = block.decode(errors="replace")
    if "\r" in text:
        text = text.replace("\r\n", "\n").replace("\r", "\n")
    return text.removesuffix("\n")


def find_line_start(file: BinaryIO, offset: int) -> int:
    """Return the byte offset of the first line starting at or after `offset`, or the end of the file if none does."""
    if offset == 0:
        return 0
    file.seek(offset - 1)
    return (
        offset - 1 + _FIRST_LINE_PATTERN.match(next(iter_line_blocks(file), b"")).end()
    )

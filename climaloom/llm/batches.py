"""Helpers for processing text in Python UDFs in chunks of bounded size."""

from __future__ import annotations

import gc
import itertools
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from climaloom.llm.columns import sanitize_text

# NumPy allocates several arrays of eight bytes per character, so a full Arrow batch would use too much memory.
_CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 1000


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly `chunk_bytes` bytes without splitting any text."""
    cumulative_bytes = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), chunk_bytes // _CHUNK_ROWS)
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // chunk_bytes, prepend=-1))
    for start, end in itertools.pairwise([*starts, len(texts)]):
        yield texts[start:end]


def iter_with_memory_release(batches: Iterator[Any]) -> Iterator[Any]:
    """Yield a task's batches, releasing unused memory to the OS before each batch and after the last.

    Python workers are reused across tasks and would otherwise retain their peak memory until the application ends.
    """

    def release_memory() -> None:
        # The system pool shares its heap with NumPy.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    gc.collect()
    for batch in batches:
        release_memory()
        yield batch
    release_memory()


def apply_text_udf(
    function: Callable[[pa.Array], dict], schema: str, chunk_bytes: int = _CHUNK_BYTES
) -> Column:
    """Compute a struct column from `text`. `function` receives chunks without nulls and returns an array per field."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    @arrow_udf(struct)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk
            for batch in iter_with_memory_release(batches)
            for chunk in iter_chunks(batch, chunk_bytes)
        ):
            result = function(texts)
            yield pa.StructArray.from_arrays(
                [pa.array(result[f.name], f.type) for f in fields], fields=fields
            )

    return text_udf(sanitize_text())


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build one list per run. Spark has no unsigned integers, so uint64 hashes are reinterpreted as int64."""
    return pa.ListArray.from_arrays(
        offsets, values.view(np.int64) if values.dtype == np.uint64 else values
    )


def concat_utf8(texts: pa.Array) -> bytes:
    """Concatenate the UTF-8 bytes of all texts without a separator."""
    return pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )[0].as_py()


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordCache(dict):
    """Memoization cache for a per-word function. It is cleared when it reaches about 64 MB."""

    _LIMIT_BYTES = 64 << 20
    _ENTRY_BYTES = 128

    def __init__(self, function: Callable[[str], Any]):
        super().__init__()
        self._function = function
        self._bytes = 0

    def __missing__(self, word: str) -> Any:
        if self._bytes > self._LIMIT_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += self._ENTRY_BYTES + 4 * len(word)
        result = self[word] = self._function(word)
        return result

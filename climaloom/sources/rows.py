"""Tasks whose rows are whole files or blocks of them, and so are best taken one at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[dict[str, Any]]

_ROWS_PER_BATCH = 128


def map_rows(
    source: DataFrame, produce: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """`mapInArrow` for a generator of dictionaries. A field that a dictionary lacks is null."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = produce(
            batch.slice(place, 1).to_pylist()[0]
            for batch in batches
            for place in range(batch.num_rows)
        )
        while some := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(some, arrow_schema)

    return source.mapInArrow(in_batches, struct)
